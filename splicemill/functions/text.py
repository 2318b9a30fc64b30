"""Expressions for parsing values from strings."""


def parse_unsigned_int(text: str, sql_type: str = "bigint") -> str:
    """Parse ASCII digits as an integer; null if invalid or long enough to risk overflow."""
    max_digits = {"int": 9, "bigint": 18}[sql_type]
    return rf"IF({text} RLIKE r'^[0-9]{{1,{max_digits}}}\z', try_cast({text} AS {sql_type}), NULL)"


def parse_double(text: str) -> str:
    """Parse ``text`` as a double with an optional sign and exponent; null if invalid."""
    pattern = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS double), NULL)"


def split_tabs(line: str) -> str:
    """Split a line on tabs, keeping empty fields."""
    return rf"split({line}, '\t', -1)"


def percent_decode(text: str) -> str:
    """Decode %XX escapes once. Plus signs and text with a malformed escape are left unchanged."""
    return (
        f"IF(contains({text}, '%') AND {text} NOT RLIKE '%(?![0-9A-Fa-f]{{2}})', "
        f"try_url_decode(replace({text}, '+', '%2B')), {text})"
    )


def strip_chr_prefix(seqname: str) -> str:
    """Strip a sequence name's ``chr`` prefix, which only some naming conventions use."""
    return f"IF(startswith({seqname}, 'chr'), substr({seqname}, 4), {seqname})"


def strip_id_version(transcript_id: str) -> str:
    """Strip a transcript id's version suffix, which changes between annotation versions."""
    return f"substring_index({transcript_id}, '.', 1)"
