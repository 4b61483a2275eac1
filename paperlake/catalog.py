"""Registry of built-in queries. Each takes a SparkSession and a capture directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "ingest",
    "bronze",
    "silver",
    "gold",
    "plans",
    "streaming",
    "monitoring",
    "analytics",
    "network",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"paperlake.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
