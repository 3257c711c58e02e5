"""Identify and drop unwanted leading rows from a raw table or file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from ledgerlake.functions.text import column
from ledgerlake.operators.joins import LookupTable

TENANT_KEY = ("client_id",)
POSITION_COLUMNS = ("file_name", "line_no")
SCAN_POSITION_COLUMNS = ("_file", "_block", "_row")


def with_scan_position(df: DataFrame) -> DataFrame:
    """Add columns that order rows by file path, then by position within the file.

    ``df`` must be a plain file scan, so that its row order is deterministic.
    """
    path = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    position_exprs = (
        path,
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    return df.select(
        "*",
        *(
            expr.alias(name)
            for expr, name in zip(position_exprs, SCAN_POSITION_COLUMNS)
        ),
    )


def _cutoffs(rows: DataFrame, by: list[str], order_by: list[str], n: int) -> DataFrame:
    """Return each group's row count, n-th row position and maximum line number in its first n rows."""
    *file_cols, line_col = order_by
    # Pre-aggregate only numeric values per file and partition, so Spark uses a hash aggregate
    # rather than a sort aggregate.
    partition_stats_df = rows.groupBy(
        *by, *file_cols, spark_partition_id().alias("_partition")
    ).agg(F.min(line_col).alias(line_col), count("*").alias("_rows"))
    group_stats_df = partition_stats_df.groupBy(*by).agg(
        F.sum("_rows").alias("row_count"),
        approx_count_distinct("_partition", 0.2).alias("_stretches"),
        F.min(struct(*order_by)).alias("_cutoff"),
    )
    if n == 1:
        return group_stats_df.withColumn("_deepest", col("_cutoff")[line_col])

    # Spark applies a rank limit before the shuffle, so a task receives n rows per input partition.
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    leading_df = rows.select(*by, *order_by, rank.alias("_rank")).where(
        col("_rank") <= n
    )
    cutoffs_df = leading_df.groupBy(*by).agg(
        F.max(struct(*order_by)).alias("_cutoff"), F.max(line_col).alias("_deepest")
    )
    return group_stats_df.drop("_cutoff").join(cutoffs_df, by, "left")


class LeadingRows:
    """Identifies the first ``n`` rows of each group with one aggregation over the position columns.

    The full table is neither sorted nor shuffled, so very large tenants don't cause skew. ``by``
    and ``order_by`` together must uniquely identify a row and contain no nulls.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str] = TENANT_KEY,
        order_by: Sequence[str] = POSITION_COLUMNS,
        n: int = 1,
    ):
        if n < 0:
            raise ValueError("the number of leading rows can't be negative")
        self._rows, self._order_by = rows, list(order_by)
        self._remaining = greatest(col("row_count") - n, lit(0))
        self._cutoffs = LookupTable.of(
            _cutoffs(rows, list(by), self._order_by, n),
            by,
            deepest=F.max("_deepest"),
            remaining=F.sum(self._remaining),
            stretch=F.sum("row_count") / F.sum("_stretches"),
        )

    @property
    def groups(self) -> LookupTable:
        """One row per group, with its ``row_count`` and the ``remaining_rows`` after the drop."""
        columns = [
            *self._cutoffs.on,
            "row_count",
            self._remaining.alias("remaining_rows"),
        ]
        return self._cutoffs.transform(lambda df: df.select(*columns))

    @property
    def remaining_rows(self) -> int:
        return self._cutoffs.totals["remaining"] or 0

    @property
    def rows_per_stretch(self) -> float:
        """The approximate average row count per non-empty (group, input partition) pair."""
        return self._cutoffs.totals["stretch"] or 0.0

    def marked(self) -> DataFrame:
        """Return all rows with an ``is_leading`` flag."""
        cutoffs = self._cutoffs.transform(
            lambda df: df.select(*self._cutoffs.on, "_cutoff")
        )
        max_leading_line = cutoffs.totals["deepest"]

        def flag_leading_rows(df: DataFrame) -> DataFrame:
            is_leading = (struct(*self._order_by) <= col("_cutoff")).alias("is_leading")
            return cutoffs.join(df).select(*map(column, df.columns), is_leading)

        unflagged_df = self._rows.withColumn("is_leading", lit(False))
        if max_leading_line is None:
            return unflagged_df
        if cutoffs.small:
            return flag_leading_rows(self._rows)
        # Too many groups to broadcast, so shuffle only the rows near the start of a file.
        is_candidate = col(self._order_by[-1]) <= max_leading_line
        return flag_leading_rows(self._rows.where(is_candidate)).unionByName(
            unflagged_df.where(~is_candidate)
        )

    def dropped(self) -> DataFrame:
        """Return all rows except the leading ones."""
        return self.marked().where("NOT is_leading").drop("is_leading")


def drop_leading_rows(
    rows: DataFrame,
    by: Sequence[str] = TENANT_KEY,
    order_by: Sequence[str] = POSITION_COLUMNS,
    n: int = 1,
) -> DataFrame:
    """Drop the first ``n`` rows of each group (per tenant by default), regardless of content."""
    return LeadingRows(rows, by, order_by, n).dropped() if n else rows


def drop_leading_rows_per_file(rows: DataFrame, n: int = 1) -> DataFrame:
    """Drop the first ``n`` rows of each file, for sources where every file starts with junk rows."""
    return drop_leading_rows(rows, ("client_id", "file_name"), ("line_no",), n)
