"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stopclock.plans import (
    feeds,
    learned,
    network,
    operations,
    punctuality,
    quality,
    steps,
    streams,
    summaries,
    timetables,
)

QUERY_MODULES = (
    feeds,
    summaries,
    timetables,
    quality,
    punctuality,
    operations,
    network,
    learned,
    streams,
    steps,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
