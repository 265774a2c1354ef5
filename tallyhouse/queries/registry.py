"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    curation,
    customers,
    history,
    inventory,
    loading,
    quality,
    reports,
    streams,
)

_QUERY_MODULES = (
    loading,
    quality,
    curation,
    history,
    reports,
    inventory,
    customers,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
