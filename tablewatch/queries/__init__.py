"""Predefined jobs for the shop warehouse.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains one ``<table>.parquet`` per table.
Jobs that produce output tables write them to a new folder under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = "monitoring reading profiling saved_profiles volumes row_checks messages audit_log streams".split()


def discover_queries() -> dict[str, Query]:
    """Return every query function in this package, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
