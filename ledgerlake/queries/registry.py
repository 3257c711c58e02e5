"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import queries
from ledgerlake.queries import tables


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Collect the query modules' public ``(spark, data_dir)`` functions and their SQL, if any."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_defined_in_query_module = (
                module is not tables and function.__module__ == module.__name__
            )
            parameters = list(inspect.signature(function).parameters)
            if (
                is_defined_in_query_module
                and not name.startswith("_")
                and parameters == ["spark", "data_dir"]
            ):
                registry[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return registry
