"""Expressions for serializing and parsing tab-separated records.

A field containing a tab, double quote or line break is enclosed in double quotes, and embedded
quotes are escaped by doubling. A quote anywhere but at the start of a field is a literal character.
"""

import re

_NEEDS_QUOTES_PATTERN = r'["\t\n\r]'
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^\t]*+'


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def format_header(names: list[str]) -> bytes:
    """Return the encoded header line for the given column names."""
    quoted = {name: '"' + name.replace('"', '""') + '"' for name in names}
    fields = (
        quoted[name] if re.search(_NEEDS_QUOTES_PATTERN, name) else name
        for name in names
    )
    return "\t".join(fields).encode() + b"\n"


def record(column_types: dict[str, str], quote_empty: bool = False) -> str:
    """Serialize a row. Nulls become empty fields, as do empty strings unless ``quote_empty``."""
    pattern = _NEEDS_QUOTES_PATTERN + r"|\A\z" * quote_empty

    def format_field(column: str, sql_type: str) -> str:
        if sql_type != "string":
            return f"string({column})"
        quoted = f"""concat('"', replace({column}, '"', '""'), '"')"""
        return f"IF({column} RLIKE r'{pattern}', {quoted}, {column})"

    values = (
        f"ifnull({format_field(identifier(name), dtype)}, '')"
        for name, dtype in column_types.items()
    )
    return rf"concat_ws('\t', {', '.join(values)})"


def records(text: str) -> str:
    """Split text into newline-terminated records, as serialized by ``record``."""
    return rf"""regexp_extract_all({text}, r'((?:[^"\n]++|"[^"]*+")*+)\n')"""


def split_fields(text: str) -> str:
    """Split a record into raw fields, keeping their quotes."""
    quote_aware_split = (
        rf"regexp_extract_all(concat({text}, '\t'), r'\G({_FIELD_PATTERN})\t')"
    )
    return (
        rf"""IF(contains({text}, '"'), {quote_aware_split}, split({text}, '\t', -1))"""
    )


def unquote_field(field: str) -> str:
    """Unquote a field. A field with characters after its closing quote is left unchanged."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return rf"""IF(startswith({field}, '"') AND {field} RLIKE r'\A{_QUOTED_PATTERN}\z', {unquoted}, {field})"""


def ends_within_quotes(line: str, starts_within: bool = False) -> str:
    """Check whether a line ends inside a quoted field, so its record continues on the next line."""
    text = f"""concat('"', {line})""" if starts_within else line
    return rf"{text} NOT RLIKE r'\A{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+\z'"
