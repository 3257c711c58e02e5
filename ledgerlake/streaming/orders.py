"""Streaming jobs that clean incoming order rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions import keys
from ledgerlake.functions.amounts import MONEY_TYPE
from ledgerlake.functions.text import now
from ledgerlake.operators.cleaning import (
    ORDER_ID,
    QUOTE_COLUMN,
    RAW_QUOTE_COLUMN,
    RAW_VALUE_COLUMN,
    VALUE_COLUMN,
    clean_financials,
    clean_schema,
    is_positive,
    parse_amounts,
    with_dropped_row_count,
)
from ledgerlake.operators.leading_rows import POSITION_COLUMNS
from ledgerlake.operators.snapshots import ORDER
from ledgerlake.scratch import materialize_with_metrics
from ledgerlake.sources.datasets import RowLayout
from ledgerlake.sources.store import Store
from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.sources.tenant_tables import write_clean_parquet
from ledgerlake.streaming import micro_batches

_POSITION_SCHEMA = "file_name string, line_no bigint"


def _drop_first_row_per_file(df: DataFrame) -> DataFrame:
    """Drop each file's first row. A stream has no first row, so each file is treated as a table."""
    return df.where(col("line_no") != 1)


class CleanOrderStream:
    """Appends each valid row to the clean zone exactly once, with its source file and line number.

    Output file names include the batch ID, so a replayed batch overwrites its own output. Use a
    unique ``name`` for each stream that writes to a store and for each new checkpoint.
    """

    def __init__(
        self, clean: Store, name: str = "stream", clock: Callable[[], datetime] = now
    ):
        self._clean = clean
        self._name = name
        self._clock = clock
        self._counts = StoredTable(
            clean,
            f"{name}_validation",
            "client_id string, batch_id bigint, rows_in bigint, rows_valid bigint",
            ["client_id", "batch_id"],
        )

    def start(
        self, stream: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        projected_df = stream.select(
            "client_id", *POSITION_COLUMNS, ORDER_ID, RAW_VALUE_COLUMN, RAW_QUOTE_COLUMN
        )
        return micro_batches.start(
            _drop_first_row_per_file(projected_df), self.write, checkpoint, every
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        input_counts, metrics = materialize_with_metrics(
            batch.groupBy("client_id").agg(count("*").alias("rows_in")),
            rows=F.sum("rows_in"),
        )
        orders = clean_financials(
            batch, self._clock(), "decimal", skip_rows=0, keep=POSITION_COLUMNS
        )
        label = keys.batch_label(self._name, batch_id)
        layout = RowLayout(metrics["rows"] or 0)
        part_files, _ = write_clean_parquet(
            orders, self._clean, input_counts, label, layout
        )
        valid_counts = part_files.groupBy("client_id").agg(
            F.sum("row_count").alias("rows_valid")
        )
        counts = input_counts.join(valid_counts, "client_id", "left").fillna(0)
        self._counts.upsert(counts.withColumn("batch_id", lit(batch_id)))

    def read(self) -> DataFrame:
        schema = f"{clean_schema('decimal').lower()}, {_POSITION_SCHEMA}"
        return self._clean.read_parquet(f"{keys.CLEAN}/", schema)

    def audit(self) -> DataFrame:
        """Return input, valid and dropped row counts per tenant and batch."""
        return with_dropped_row_count(self._counts.read())


class LatestOrderValues:
    """Maintains the latest value of each order from snapshot rows that may arrive out of order.

    Each batch is deduplicated to the latest row per order, and the stored table resolves the latest
    row across batches. This needs no streaming state and makes replays idempotent. The latest row
    is stored even when invalid, so that an older valid row cannot restore the order.
    """

    _RECENCY = ("snapshot_hour", *POSITION_COLUMNS)

    def __init__(self, store: Store):
        schema = (
            f"client_id string, {ORDER_ID} string, snapshot_hour string, {_POSITION_SCHEMA}, "
            f"{VALUE_COLUMN} {MONEY_TYPE}, {QUOTE_COLUMN} {MONEY_TYPE}"
        )
        self._table = StoredTable(
            store, "latest_order_values", schema, ORDER, self._RECENCY
        )

    def start(
        self, stream: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        orders_with_id = _drop_first_row_per_file(stream).where(
            col(ORDER_ID).isNotNull()
        )
        return micro_batches.start(orders_with_id, self.write, checkpoint, every)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        latest = F.max(
            struct(*self._RECENCY, RAW_VALUE_COLUMN, RAW_QUOTE_COLUMN)
        ).alias("latest")
        orders = batch.groupBy(*ORDER).agg(latest).select(*ORDER, "latest.*")
        self._table.upsert(parse_amounts(orders))

    def read(self) -> DataFrame:
        return self._table.read().where(is_positive()).drop(*POSITION_COLUMNS)
