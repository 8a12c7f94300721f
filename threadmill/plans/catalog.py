"""Registry of the named queries that the CLI can list and run."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans import (
    archives,
    dumps,
    estimates,
    keyword_depth,
    keyword_studies,
    ratings,
    recommendations,
    replies,
    streams,
    timing,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    dumps,
    archives,
    timing,
    keyword_depth,
    keyword_studies,
    replies,
    ratings,
    recommendations,
    training,
    estimates,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _TOPICS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
