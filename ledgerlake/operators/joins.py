"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ledgerlake.scratch import materialize_with_metrics

BROADCAST_SETTING = "spark.ledgerlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Maximum number of rows per key in a single task before the key is split.
HOT_KEY_SETTING = "spark.ledgerlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000

_FIELD_BYTES = 16


def get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size in bytes, without significantly underestimating it."""
    size = lit(_FIELD_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, StructType, ArrayType, MapType)
        ):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per join key and a measured size.

    Uses a broadcast join if the size is within the threshold, and a salted join otherwise.
    """

    table: DataFrame
    on: list[str]
    small: bool
    totals: dict[str, Any]

    @classmethod
    def of(cls, table: DataFrame, on: Sequence[str], **totals: Column) -> LookupTable:
        """Eagerly materialize the table, computing the extra ``totals`` metrics in the same pass."""
        broadcast_threshold = broadcast_bytes(table.sparkSession)
        table, metrics = materialize_with_metrics(
            table,
            rows=count("*"),
            bytes=F.sum(estimate_row_bytes(table.schema)),
            **totals,
        )
        return cls(
            table, list(on), (metrics["bytes"] or 0) <= broadcast_threshold, metrics
        )

    def transform(
        self, func: Callable[[DataFrame], DataFrame], on: Sequence[str] = ()
    ) -> LookupTable:
        """Apply ``func`` to the table and optionally change the join keys.

        The size is not measured again, so ``func`` must add no rows and at most a few small columns.
        """
        return replace(self, table=func(self.table), on=list(on or self.on))

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to this table, with this table on the right side."""
        if self.small:
            return df.join(broadcast(self.table), self.on, how)
        return salted_join(df, self.table, self.on, how)


def _stripes(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Compute the number of left and right salt buckets (stripes) for each hot key."""
    keys_df = left.select(*on, lit(True).alias("_left")).unionByName(
        right.select(*on, lit(False).alias("_left"))
    )
    key_counts_df = keys_df.groupBy(*on).agg(
        greatest(count_if("_left"), lit(1)).cast("double").alias("_l"),
        greatest(count_if(~col("_left")), lit(1)).cast("double").alias("_r"),
    )
    num_splits = ceil(col("_l") * col("_r") / get_hot_key_threshold(left))
    # Splitting each side in proportion to its size minimizes row replication.
    num_left_buckets = least(ceil(sqrt(num_splits * col("_l") / col("_r"))), num_splits)
    return key_counts_df.where(num_splits > 1).select(
        struct(*on).alias("_key"),
        num_left_buckets.alias("_left_stripes"),
        ceil(num_splits / num_left_buckets).alias("_right_stripes"),
    )


def _add_salt(
    df: DataFrame, hot_keys_df: DataFrame, on: list[str], side: str, other_side: str
) -> DataFrame:
    """Assign each row one salt bucket on its side and replicate it across the other side's buckets."""
    # The salt is independent of row order, so it is stable when a partition is recomputed.
    # Including the partition id spreads exact duplicates across buckets.
    salt = xxhash64(spark_partition_id(), *df.columns)
    return (
        df.join(hot_keys_df, struct(*on) == col("_key"), "left")
        .fillna(1, ["_left_stripes", "_right_stripes"])
        .withColumn(f"_{side}_stripe", pmod(salt, col(f"_{side}_stripes")))
        .withColumn(
            f"_{other_side}_stripe",
            explode(expr(f"sequence(0, _{other_side}_stripes - 1)")),
        )
        .drop("_key", "_left_stripes")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    may_broadcast: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that handles skew on either or both sides.

    Adaptive query execution splits only the left side of a left join, and neither side if an
    aggregation on the same key follows. Instead, each hot key is salted across a grid of tasks so
    that every pair of left and right rows is joined exactly once. Without hot keys this falls back
    to a plain join, where ``may_broadcast`` lets Spark choose a strategy from its size estimates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    on = list(on)
    for key in on:
        right = right.where(col(key).isNotNull())
    if how in ("left_semi", "left_anti"):
        right = right.select(*on).distinct()

    hot_keys = LookupTable.of(_stripes(left, right, on), ["_key"])
    if not hot_keys.totals["rows"]:
        return left.join(right if may_broadcast else right.hint("merge"), on, how)

    hot_keys_df = broadcast(hot_keys.table) if hot_keys.small else hot_keys.table
    salt_cols = ["_left_stripe", "_right_stripe"]
    salted_right_df = _add_salt(
        right, hot_keys_df, on, "right", "left"
    ).withColumnRenamed("_right_stripes", "_matched")
    joined_df = _add_salt(left, hot_keys_df, on, "left", "right").join(
        salted_right_df.hint("merge"), on + salt_cols, how
    )
    if how == "left":
        # A replicated left row always matches in some bucket, so drop its unmatched replicas.
        joined_df = joined_df.where("_matched IS NOT NULL OR _right_stripes = 1")
    return joined_df.drop("_matched", "_right_stripes", *salt_cols)


def left_join_extract(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffix: str = "_right"
) -> DataFrame:
    """Left join, keeping all columns from both sides, including the join keys.

    Right column names that collide with left ones get ``suffix``, which may be empty. Null keys
    never match, and duplicate keys produce one row per match.
    """
    left_names = {name.lower() for name in left.columns}
    right_output_names = [
        name + suffix if name.lower() in left_names else name for name in right.columns
    ]
    temp_aliases = {name: f"_right_{index}" for index, name in enumerate(right.columns)}
    aliased_right_df = right.select(
        *on, *(col(name).alias(alias) for name, alias in temp_aliases.items())
    )
    joined_df = salted_join(left, aliased_right_df, on, "left", may_broadcast=True)
    return joined_df.select(*left.columns, *temp_aliases.values()).toDF(
        *left.columns, *right_output_names
    )
