"""Registry of the public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    estimates,
    mart_builds,
    mart_reports,
    network,
    quality,
    store_loads,
    store_reports,
    streams,
)

_QUERY_MODULES = (
    mart_builds,
    mart_reports,
    quality,
    store_loads,
    store_reports,
    network,
    estimates,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
