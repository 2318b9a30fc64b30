"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from splicemill.queries import (
    annotation,
    expression,
    models,
    parsing,
    publishing,
    quality,
    releases,
    scoring,
    splicing,
    steps,
    transcripts,
    updates,
)

_MODULES = (
    parsing,
    annotation,
    scoring,
    steps,
    updates,
    releases,
    publishing,
    quality,
    transcripts,
    expression,
    splicing,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
