"""Running aggregates and medians over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    rint,
    spark_partition_id,
    when,
)

from ledgerlake.functions.evaluation import with_pushdown_barrier
from ledgerlake.operators.joins import LookupTable
from ledgerlake.scratch import materialize


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


# Maps each name to its aggregate function and the function that merges two partial results.
_AGGREGATES = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def with_running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregate: Literal["sum", "min", "max"],
    value: Column,
    into: str,
    total_into: str | None = None,
) -> DataFrame:
    """Aggregate ``value`` from the start of each group up to and including each row.

    A plain window sends a whole group to one task. Instead, rows are range-partitioned, the window
    runs within each partition, and the result is merged with the aggregate of preceding partitions.
    ``order_by`` must be unique within a group. If set, ``total_into`` names an additional column
    holding the aggregate of the whole group.
    """
    agg_func, merge_func = _AGGREGATES[aggregate]
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_value": value}
        )
    )
    partition_keys = ["_slice", *by]
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(agg_func("_value").alias("_value"))
        .select(
            *(col(name).alias(f"_of_{name}") for name in partition_keys),
            agg_func("_value").over(preceding_window).alias("_before"),
            *(
                [agg_func("_value").over(group_window).alias(total_into)]
                if total_into
                else []
            ),
        )
    )
    join_condition = [
        col(name).eqNullSafe(col(f"_of_{name}")) for name in partition_keys
    ]
    running_window = (
        Window.partitionBy(*reversed(partition_keys))
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.withColumn("_value", agg_func("_value").over(running_window))
        .join(offsets_df, join_condition, "left")
        .select(
            *df.columns,
            *([total_into] if total_into else []),
            merge_func(col("_before"), col("_value")).alias(into),
        )
    )


def exact_medians(
    df: DataFrame, histogram_df: DataFrame, by: Sequence[str], value_col: str, into: str
) -> DataFrame:
    """Compute each group's exact median, averaging the two middle values for an even count.

    Spark's built-in median collects a group's values in one task, whereas this ranks only the
    values in the median bins. ``df`` must have a ``bin`` column of bounded cardinality that is
    non-decreasing in the value, and ``histogram_df`` must have the ``row_count`` per group and bin.
    """
    group_window = Window.partitionBy(*by)
    contains_median = "2 * _upto >= _all AND 2 * (_upto - row_count) <= _all"
    median_bins_df = (
        histogram_df.where("bin IS NOT NULL")
        .withColumn("_upto", F.sum("row_count").over(group_window.orderBy("bin")))
        .withColumn("_all", F.sum("row_count").over(group_window))
        .where(contains_median)
        .select(
            *by,
            "bin",
            "_all",
            F.min(expr("_upto - row_count")).over(group_window).alias("_below"),
        )
    )
    candidates_df = (
        LookupTable.of(median_bins_df, [*by, "bin"])
        .join(df, "inner")
        .groupBy(*by, value_col, "_all", "_below")
        .agg(count("*").alias("row_count"))
    )
    return (
        with_running_aggregate(
            candidates_df, by, [value_col], "sum", col("row_count"), "_upto"
        )
        .withColumn("_upto", expr("_below + _upto"))
        .where(contains_median)
        .groupBy(*by)
        .agg(avg(value_col).alias(into))
    )


def binned_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    bin_width: float,
    **probabilities: float,
) -> DataFrame:
    """Compute per-group ``row_count`` and named quantiles of ``value``, to the nearest ``bin_width``.

    Unlike a sketch, a histogram gives the same result regardless of partitioning. The number of
    rows per group in the window is bounded by the range of ``value`` divided by ``bin_width``.
    """
    histogram_df = (
        df.withColumn("_bin", with_pushdown_barrier(rint(value / bin_width)))
        .where("_bin IS NOT NULL")
        .groupBy(*by, "_bin")
        .agg(count("*").alias("_rows"))
    )
    group_window = Window.partitionBy(*by)
    cumulative_fraction = F.sum("_rows").over(group_window.orderBy("_bin")) / F.sum(
        "_rows"
    ).over(group_window)
    quantiles = [
        (F.min(when(col("_reached") >= probability, col("_bin"))) * bin_width).alias(
            name
        )
        for name, probability in probabilities.items()
    ]
    return (
        histogram_df.withColumn("_reached", cumulative_fraction)
        .groupBy(*by)
        .agg(F.sum("_rows").alias("row_count"), *quantiles)
    )
