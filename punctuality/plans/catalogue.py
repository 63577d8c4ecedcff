"""Registry of built-in queries, looked up by name from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from punctuality.plans import (
    airports,
    alerts,
    application,
    estimates,
    feed_health,
    flights,
    ingestion,
    network,
    predictions,
    quality,
    reports,
    serving,
    statistics,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    application,
    serving,
    ingestion,
    statistics,
    alerts,
    airports,
    quality,
    feed_health,
    reports,
    flights,
    traffic,
    network,
    estimates,
    predictions,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
