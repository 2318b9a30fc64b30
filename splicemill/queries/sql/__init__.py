"""Reference implementations of the exact (non-approximate) queries in plain DuckDB SQL.

The SQL files favour readability over performance, and the tests compare the Spark queries against
them. A file may select from the landing tables, and from any other file by name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def get_defined_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_sources())


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for ``name``, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        source = _load_sql_sources()[cte_name]
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", source):
            if table in _load_sql_sources() and table not in ctes:
                add_cte(table)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{source})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
