"""Helpers that make Spark evaluate an expensive expression only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters read the column instead of recomputing it.

    Spark pushes a predicate through a projection by inlining the projected expression into it.
    It can't do that with a generator, and a single-row generator has negligible overhead.
    """
    return explode(array(value))
