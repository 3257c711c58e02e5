"""Build and maintain tables from the archived snapshots of the raw order table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, substring, translate

from ledgerlake.functions import keys
from ledgerlake.functions.amounts import MONEY_TYPE, AmountType
from ledgerlake.operators.cleaning import (
    AMOUNT_COLUMNS,
    ORDER_ID,
    ORDER_TABLE,
    QUOTE_COLUMN,
    VALUE_COLUMN,
    conform_columns,
    stamp_lineage,
)
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.routing import select_archived_files
from ledgerlake.operators.snapshots import ORDER, SNAPSHOT_KEY, OrderSnapshots
from ledgerlake.operators.tenants import Tenants
from ledgerlake.scratch import materialize_with_metrics
from ledgerlake.sources.archive_lists import reconstruct_snapshots
from ledgerlake.sources.csv_blocks import read_blocks
from ledgerlake.sources.csv_records import read_records
from ledgerlake.sources.datasets import DATASET, RowLayout, write_datasets
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.store import Store
from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.sources.zones import list_zones

log = logging.getLogger(__name__)

_KEY_FIELDS = f"client_id string, {ORDER_ID} string"
_AMOUNT_FIELDS = f"{VALUE_COLUMN} {MONEY_TYPE}, {QUOTE_COLUMN} {MONEY_TYPE}"


def read_archived_orders(raw: Store, tenants: Tenants = None) -> DataFrame:
    """Read the order files in raw history as snapshot rows for the jobs in this module.

    Malformed records are dropped, as in the workflow. Each hour is a full snapshot: if only
    changed files were archived, the unchanged ones are read from their latest earlier copy.
    """
    listing = list_zones(raw, tenants, keys.RAW_HISTORY)
    files_df = select_archived_files(listing.files).where(
        col("table_name") == ORDER_TABLE
    )
    blocks = read_blocks(raw, Manifest.of(reconstruct_snapshots(raw, files_df)))
    records_df = read_records(
        blocks, [*SNAPSHOT_KEY, "file_name"], [ORDER_ID, *AMOUNT_COLUMNS.values()]
    )
    records_df, metrics = materialize_with_metrics(
        records_df, skipped=count_if("malformed")
    )
    if metrics["skipped"]:
        log.warning(
            "%(skipped)d records with a wrong number of fields were skipped", metrics
        )
    well_formed_df = records_df.where("NOT malformed").drop("malformed")
    return well_formed_df.withColumnRenamed("record_no", "line_no")


def backfill_clean_history(
    history_df: DataFrame, clean: Store, amount_type: AmountType = "decimal"
) -> DataFrame:
    """Clean each snapshot into its hourly partition of clean history, stamped with its own date.

    Only the snapshots in ``history_df`` are overwritten, so filter it to reprocess a subset. The
    files have the five clean columns. Returns the written part files.
    """
    snapshots = OrderSnapshots(history_df)
    client_id = col("client_id")
    hour = col("snapshot_hour")
    dataset = keys.join(hour, client_id)
    orders_df = (
        snapshots.clean_rows(amount_type)
        .withColumn(DATASET, dataset)
        .transform(stamp_lineage, translate(substring(hour, 1, 10), "_", "-"))
        .transform(conform_columns, [DATASET])
    )
    prefix = keys.tenant_file_prefix(
        keys.clean_history_key(client_id, hour, ""), client_id
    )
    datasets_df = snapshots.calendar.table.withColumns(
        {DATASET: dataset, "prefix": prefix}
    )
    input_count = snapshots.checked_rows
    parts_df, valid_count = write_datasets(
        clean, orders_df, datasets_df, layout=RowLayout(input_count)
    )
    if valid_count < input_count:
        log.warning(
            "%d of %d rows failed validation", input_count - valid_count, input_count
        )
    return parts_df.drop(DATASET)


def write_order_versions(history_df: DataFrame, store: Store) -> DataFrame:
    """Rebuild the stored table of all order versions, and return it."""
    schema = f"{_KEY_FIELDS}, valid_from string, valid_to string, {_AMOUNT_FIELDS}"
    table = StoredTable(store, "order_versions", schema, [*ORDER, "valid_from"])
    table.replace(OrderSnapshots(history_df).versions())
    return table.read()


class OrderBook:
    """A stored table of every order ever seen, with its latest amounts and a soft-delete flag."""

    def __init__(self, store: Store):
        tracking_fields = (
            "first_seen_hour string, last_seen_hour string, is_deleted boolean"
        )
        self._orders = StoredTable(
            store,
            "orders",
            f"{_KEY_FIELDS}, {_AMOUNT_FIELDS}, {tracking_fields}",
            ORDER,
        )
        self._merged = StoredTable(
            store,
            "merged_snapshots",
            "client_id string, snapshot_hour string",
            SNAPSHOT_KEY,
        )

    def read(self) -> DataFrame:
        return self._orders.read()

    def merge(self, history_df: DataFrame) -> None:
        """Upsert orders from the unmerged snapshots in ``history_df``, which may be out of order.

        Only tenants with a new snapshot are rewritten. Snapshots are marked as merged last and
        merging is idempotent, so an interrupted merge can safely be rerun.
        """
        snapshots = OrderSnapshots(history_df)
        merged_df = self._merged.read()
        new_snapshots = LookupTable.of(
            snapshots.calendar.table.select(*SNAPSHOT_KEY).subtract(merged_df),
            SNAPSHOT_KEY,
        )
        if not new_snapshots.totals["rows"]:
            return

        latest_hours = LookupTable.of(
            merged_df.join(new_snapshots.table, "client_id", "left_semi")
            .unionByName(new_snapshots.table)
            .groupBy("client_id")
            .agg(F.max("snapshot_hour").alias("newest_hour")),
            ["client_id"],
        )
        hour = col("snapshot_hour")
        incoming_df = (
            new_snapshots.join(snapshots.clean_rows(), "left_semi")
            .where(col(ORDER_ID).isNotNull())
            .withColumns({"first_seen_hour": hour, "last_seen_hour": hour})
        )
        combined_df = latest_hours.join(self.read(), "left_semi").unionByName(
            incoming_df, allowMissingColumns=True
        )
        orders_df = combined_df.groupBy(*ORDER).agg(
            F.min("first_seen_hour").alias("first_seen_hour"),
            F.max(
                struct(
                    "last_seen_hour", "file_name", "line_no", VALUE_COLUMN, QUOTE_COLUMN
                )
            ).alias("last"),
        )
        orders_df = latest_hours.join(
            orders_df.select(*ORDER, "first_seen_hour", "last.*")
        )
        self._orders.upsert(
            orders_df.withColumn("is_deleted", expr("last_seen_hour < newest_hour"))
        )
        self._merged.upsert(new_snapshots.table)
