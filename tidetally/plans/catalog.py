"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidetally.plans import (
    conversations,
    estimates,
    feeds,
    keywords,
    learning,
    numbers,
    payloads,
    restarts,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    numbers,
    feeds,
    words,
    keywords,
    payloads,
    restarts,
    conversations,
    estimates,
    learning,
)
QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
