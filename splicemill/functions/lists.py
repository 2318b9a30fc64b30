"""Expressions for arrays with one entry per sample or tissue index."""


def index_range(count: int) -> str:
    """Build an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return f"slice(sequence(0, {count}), 1, {count})"


def fill_missing_indices(entries: str, count: int, **defaults: str) -> str:
    """Add a default struct for each missing index, and sort by the leading ``place`` field."""
    default_fields = ", ".join(f"{sql} AS {name}" for name, sql in defaults.items())
    missing_indices = f"array_except({index_range(count)}, {entries}.place)"
    return f"sort_array(concat({entries}, transform({missing_indices}, n -> struct(n AS place, {default_fields}))))"
