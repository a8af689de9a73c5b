"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodline.plans import (
    corpus,
    diagnostics,
    estimates,
    evaluation,
    features,
    feeds,
    models,
    reports,
    snapshots,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    corpus,
    text,
    features,
    models,
    diagnostics,
    evaluation,
    reports,
    estimates,
    feeds,
    snapshots,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def find_query(name: str) -> Query:
    """Look up a query by name, raising `ValueError` if it does not exist."""
    if name not in QUERIES:
        raise ValueError(f"there is no query {name}; choose from {', '.join(QUERIES)}")
    return QUERIES[name]
