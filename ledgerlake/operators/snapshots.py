"""Derive order history from successive full snapshots of each tenant's raw table.

Window functions run after aggregation and are partitioned by tenant or by order. Their size is
therefore bounded by the number of snapshots, however many rows a tenant or an order id has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from ledgerlake.functions.amounts import AmountType, total
from ledgerlake.operators.cleaning import (
    ORDER_ID,
    QUOTE_COLUMN,
    VALUE_COLUMN,
    is_positive,
    keep_positive,
    parse_amounts,
)
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.leading_rows import POSITION_COLUMNS, LeadingRows

SNAPSHOT_KEY = ["client_id", "snapshot_hour"]
ORDER = ["client_id", ORDER_ID]


def _tenant_window() -> WindowSpec:
    return Window.partitionBy("client_id").orderBy("snapshot_hour")


def _order_window() -> WindowSpec:
    return Window.partitionBy(*ORDER).orderBy("snapshot_hour")


class OrderSnapshots:
    """Raw order rows with a ``snapshot_hour``. Each snapshot is cleaned independently."""

    def __init__(self, history_df: DataFrame):
        self._leading = LeadingRows(history_df, by=SNAPSHOT_KEY)

    @property
    def checked_rows(self) -> int:
        """The total row count across all snapshots, excluding leading rows."""
        return self._leading.remaining_rows

    @property
    def calendar(self) -> LookupTable:
        """All snapshots, even those with no clean rows, with the tenant's previous and next hour."""
        return self._leading.groups.transform(
            lambda snapshots_df: snapshots_df.select(
                *SNAPSHOT_KEY,
                lag("snapshot_hour").over(_tenant_window()).alias("previous_hour"),
                lead("snapshot_hour").over(_tenant_window()).alias("next_hour"),
            )
        )

    def clean_rows(self, amount_type: AmountType = "decimal") -> DataFrame:
        """Return the cleaned rows with both amounts parsed. Orders are not deduplicated."""
        return keep_positive(parse_amounts(self._leading.dropped(), amount_type))

    def latest(self) -> DataFrame:
        """Return the clean rows of each tenant's latest snapshot."""
        latest_snapshots = self.calendar.transform(
            lambda snapshots_df: snapshots_df.where("next_hour IS NULL")
        )
        return latest_snapshots.join(self.clean_rows(), "left_semi").select(
            *SNAPSHOT_KEY, ORDER_ID, VALUE_COLUMN, QUOTE_COLUMN
        )

    def _timeline(self) -> DataFrame:
        """Return each order's ``amounts`` per snapshot, with the amounts ``before`` and ``after``.

        Orders are deduplicated within a snapshot, keeping the last row. ``before`` or ``after`` is
        null if the order is missing from the tenant's previous or next snapshot, respectively.
        """
        orders_df = (
            self.clean_rows()
            .where(col(ORDER_ID).isNotNull())
            .groupBy(*SNAPSHOT_KEY, ORDER_ID)
            .agg(
                max_by(
                    struct(VALUE_COLUMN, QUOTE_COLUMN), struct(*POSITION_COLUMNS)
                ).alias("amounts")
            )
        )
        adjacent_amounts = {
            name: when(
                offset_func("snapshot_hour").over(_order_window()) == col(hour_col),
                offset_func("amounts").over(_order_window()),
            )
            for name, offset_func, hour_col in [
                ("before", lag, "previous_hour"),
                ("after", lead, "next_hour"),
            ]
        }
        return self.calendar.join(orders_df).withColumns(adjacent_amounts)

    def changes(self) -> DataFrame:
        """Return the inserts, updates and deletes between each tenant's consecutive snapshots."""
        # Each row emits an insert or update if it differs from the previous snapshot, and a delete
        # if the order is missing from the next one.
        change_events = expr("""inline(array(
                IF(previous_hour IS NOT NULL AND NOT amounts <=> before,
                   struct(snapshot_hour AS hour, before AS old, amounts AS new), NULL),
                IF(after IS NULL, struct(next_hour AS hour, amounts AS old, after AS new), NULL)
            ))""")
        return (
            self._timeline()
            .select(*ORDER, change_events)
            .where("hour IS NOT NULL")
            .selectExpr(
                "client_id",
                "hour AS snapshot_hour",
                ORDER_ID,
                "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' "
                "ELSE 'update' END AS change_type",
                f"old.{VALUE_COLUMN} AS old_value",
                f"new.{VALUE_COLUMN} AS new_value",
                f"old.{QUOTE_COLUMN} AS old_quote",
                f"new.{QUOTE_COLUMN} AS new_quote",
            )
        )

    def versions(self) -> DataFrame:
        """Return SCD Type 2 history: one row per order and run of snapshots with unchanged amounts.

        ``valid_to`` is the first snapshot after the consecutive run, or null for a current version.
        """
        boundaries_df = self._timeline().withColumns(
            {
                "starts": expr("NOT amounts <=> before"),
                "ends": expr("NOT amounts <=> after"),
            }
        )
        valid_to = when(col("ends"), col("next_hour")).otherwise(
            lead("next_hour").over(_order_window())
        )
        return (
            boundaries_df.where("starts OR ends")
            .withColumn("valid_to", valid_to)
            .where("starts")
            .selectExpr(*ORDER, "snapshot_hour AS valid_from", "valid_to", "amounts.*")
        )

    def control_totals(self, min_row_ratio: float = 0.5) -> DataFrame:
        """Return row counts and total value per snapshot, compared with the previous snapshot.

        A snapshot is flagged ``cut_short`` if its raw row count is less than ``min_row_ratio``
        times that of the previous snapshot.
        """
        clean_value = when(~col("is_leading") & is_positive(), col(VALUE_COLUMN))
        totals_df = (
            parse_amounts(self._leading.marked())
            .groupBy(*SNAPSHOT_KEY)
            .agg(
                count("*").alias("raw_rows"),
                count(clean_value).alias("clean_rows"),
                total(clean_value).alias("total_value"),
            )
        )
        previous_raw_rows = lag("raw_rows").over(_tenant_window())
        return totals_df.withColumns(
            {
                "previous_raw_rows": previous_raw_rows,
                "value_change": col("total_value")
                - lag("total_value").over(_tenant_window()),
                "cut_short": col("raw_rows")
                < coalesce(previous_raw_rows, lit(0)) * min_row_ratio,
            }
        )


def get_orders_as_of(history_df: DataFrame, hour: str) -> DataFrame:
    """Return each tenant's clean orders from its latest snapshot at or before ``hour``."""
    return OrderSnapshots(history_df.where(col("snapshot_hour") <= hour)).latest()
