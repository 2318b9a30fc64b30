"""Test that the query guide stays in sync with the query catalog."""

import re
from pathlib import Path

from splicemill.queries.catalog import QUERIES


def test_documented_queries_match_catalog():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"\*\*(\w+)\*\*", guide)) == sorted(QUERIES)
