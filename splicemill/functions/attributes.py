"""Expressions for parsing the ``key=value;...`` attribute column of GFF3."""

from splicemill.functions.text import percent_decode


def normalize_attributes(attributes: str) -> str:
    """Put a semicolon directly before every attribute key, to allow a fast literal search."""
    return f"regexp_replace(concat(';', ifnull({attributes}, '')), '; +', ';')"


def extract_raw_attribute(normalized_attributes: str, key: str) -> str:
    """Extract the first undecoded value of ``key``, or an empty string if it is missing."""
    return f"regexp_extract({normalized_attributes}, ';{key} *=([^;]*)', 1)"


def decode_attribute_value(raw_value: str) -> str:
    """Percent-decode a raw value without splitting it; an empty value becomes null."""
    return f"IF({raw_value} = '', NULL, {percent_decode(raw_value)})"


def split_raw_items(raw_value: str) -> str:
    """Split a raw comma-separated value into its non-empty items, without decoding them."""
    return f"array_remove(split({raw_value}, ','), '')"


def decode_items(items: str) -> str:
    """Decode array items individually, so that an escaped comma never splits an item."""
    return f"transform({items}, item -> {percent_decode('item')})"


def parse_attribute_items(raw_value: str) -> str:
    """Split a raw comma-separated value into its non-empty items and decode them."""
    return decode_items(split_raw_items(raw_value))
