"""Discover predefined queries: functions that take a session and a directory of Parquet tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "warehouse",
    "reports",
    "plans",
    "exports",
    "quality",
    "incremental",
    "analytics",
    "streaming",
    "learning",
)


def discover_queries(*areas: str) -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"tillstar.{area}.queries") for area in areas]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
