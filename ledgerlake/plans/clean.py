"""Clean the raw order table and write the result to the clean store."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, row_number

from ledgerlake.concurrency import run_concurrently
from ledgerlake.functions.amounts import AmountType
from ledgerlake.functions.evaluation import with_pushdown_barrier
from ledgerlake.functions.text import day_stamp
from ledgerlake.operators.cleaning import (
    AMOUNT_COLUMNS,
    ORDER_ID,
    ORDER_TABLE,
    as_raw_orders,
    clean_financials,
    parse_amounts,
    rejection_reason,
    with_dropped_row_count,
)
from ledgerlake.operators.leading_rows import POSITION_COLUMNS, LeadingRows
from ledgerlake.operators.tenants import Tenants, filter_tenants, build_tenant_ids_df
from ledgerlake.sources.catalog import RawCatalog
from ledgerlake.sources.csv_blocks import read_blocks
from ledgerlake.sources.csv_records import find_first_valid_records, read_records
from ledgerlake.sources.datasets import RowLayout
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.spark_catalog import read_catalog_table
from ledgerlake.sources.store import Store
from ledgerlake.sources.tenant_tables import write_clean_parquet, write_tenant_table

log = logging.getLogger(__name__)

ORDER_QUARANTINE = "quarantine/orders"


def _tenants_to_write(found_tenants_df: DataFrame, tenants: Tenants) -> DataFrame:
    """Return the tenants whose output is overwritten.

    Requested tenants with no raw rows are included, so their existing clean rows are removed.
    """
    return build_tenant_ids_df(
        found_tenants_df.sparkSession, found_tenants_df if tenants is None else tenants
    )


def _write_orders_and_audit(
    rows: DataFrame,
    checked: DataFrame,
    layout: RowLayout,
    clean: Store,
    run_ts: datetime,
    tenants: Tenants,
    amount_type: AmountType = "float",
    append: bool = False,
) -> DataFrame:
    """Clean and write the orders, and return the audit row counts per tenant.

    ``rows`` must already exclude the leading rows. ``checked`` holds each tenant's ``rows_in``.
    """
    parts_df, valid_count = write_clean_parquet(
        clean_financials(rows, run_ts, amount_type, skip_rows=0),
        clean,
        _tenants_to_write(checked, tenants),
        label=day_stamp(run_ts) if append else "",
        layout=layout,
    )
    if valid_count < layout.rows:
        log.warning(
            "%d of %d rows failed validation", layout.rows - valid_count, layout.rows
        )

    # Input and output counts are already available, so the audit needs no extra scan.
    valid_counts_df = parts_df.groupBy("client_id").agg(
        F.sum("row_count").alias("rows_valid")
    )
    return with_dropped_row_count(
        checked.join(valid_counts_df, "client_id", "left").fillna(0)
    )


def clean_orders(
    raw_orders: DataFrame,
    clean: Store,
    run_ts: datetime,
    tenants: Tenants = None,
    amount_type: AmountType = "float",
    skip_rows: int = 1,
    append: bool = False,
    order_by: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """Write the tenants' clean orders, and return input and valid row counts per tenant.

    The raw table is a full snapshot, so a run overwrites a tenant's existing rows. With ``append``
    it overwrites only the same day's rows and preserves those of other days.
    """
    leading_rows = LeadingRows(
        filter_tenants(raw_orders, tenants), order_by=order_by, n=skip_rows
    )
    input_counts_df = leading_rows.groups.table.selectExpr(
        "client_id", "remaining_rows AS rows_in"
    )
    layout = RowLayout(leading_rows.remaining_rows, leading_rows.rows_per_stretch)
    return _write_orders_and_audit(
        leading_rows.dropped(),
        input_counts_df,
        layout,
        clean,
        run_ts,
        tenants,
        amount_type,
        append,
    )


def run_clean_job(
    database: str,
    clean: Store,
    run_ts: datetime,
    tenants: Tenants = None,
    table: str = ORDER_TABLE,
    mapping: Mapping[str, str] | None = None,
    **options,
) -> DataFrame:
    """Run ``clean_orders`` with ``options`` on a table in the Spark catalog.

    The table needs only the three data columns, under their default names or those in ``mapping``.
    If it has no ``client_id`` column, ``tenants`` must specify exactly one tenant for all its rows.
    """
    orders_df = read_catalog_table(clean.spark, database, table)
    client_id = None
    if "client_id" not in map(str.lower, orders_df.columns):
        tenant_rows = (
            [] if tenants is None else build_tenant_ids_df(clean.spark, tenants).take(2)
        )
        if len(tenant_rows) != 1:
            raise ValueError(
                f"{database}.{table} has no client_id, so name exactly one tenant"
            )
        client_id = tenant_rows[0].client_id
    orders_df, order_by = as_raw_orders(orders_df, client_id, mapping)
    return clean_orders(orders_df, clean, run_ts, tenants, order_by=order_by, **options)


def _with_leading_record_bounds(
    raw: Store, files: Manifest, skip_rows: int
) -> Manifest:
    """Add ``junk_until``, the record number of the last leading row to skip in each file."""
    first_records_df = find_first_valid_records(
        raw, files, skip_rows, ["client_id", "file_name", "object_key"]
    )
    rank = row_number().over(
        Window.partitionBy("client_id").orderBy("file_name", "record_no")
    )
    leading_df = first_records_df.withColumn("rank", rank).where(
        col("rank") <= skip_rows
    )
    join_keys = ["client_id", "object_key"]
    bounds_df = leading_df.groupBy(*join_keys).agg(
        F.max("record_no").alias("junk_until")
    )
    return files.with_files(
        files.files.join(bounds_df, join_keys, "left").fillna(0, "junk_until")
    )


def clean_staged_orders(
    raw: Store,
    clean: Store,
    run_ts: datetime,
    tenants: Tenants = None,
    skip_rows: int = 1,
    staged: Manifest | None = None,
    **options,
) -> DataFrame:
    """Clean the order tables registered by a crawl of the raw store, as ``clean_orders`` does.

    Leading rows are found from the start of each file and counts come from the catalog, so the
    rows are parsed, cleaned and written in one pass. Pass ``staged`` to avoid relisting the files.
    """
    rows_in = greatest(col("row_count") - skip_rows, lit(0))
    files, tables = RawCatalog(raw).look_up(
        ORDER_TABLE,
        tenants,
        staged,
        checked=F.sum(rows_in),
        skipped=F.sum("skipped_records"),
    )
    if tables.totals["skipped"]:
        log.warning(
            "%(skipped)d records with a wrong number of fields were skipped",
            tables.totals,
        )

    blocks = read_blocks(raw, _with_leading_record_bounds(raw, files, skip_rows))
    records_df = read_records(
        blocks, ["client_id", "junk_until"], [ORDER_ID, *AMOUNT_COLUMNS.values()]
    )
    return _write_orders_and_audit(
        records_df.where("NOT malformed AND record_no > junk_until"),
        tables.table.where("row_count > 0").select(
            "client_id", rows_in.alias("rows_in")
        ),
        RowLayout(tables.totals["checked"] or 0),
        clean,
        run_ts,
        tenants,
        **options,
    )


def clean_with_quarantine(
    raw_orders: DataFrame,
    clean: Store,
    run_ts: datetime,
    tenants: Tenants = None,
    amount_type: AmountType = "decimal",
) -> None:
    """Write valid rows to the clean zone and all other rows to quarantine with a ``reason``."""
    leading_rows = LeadingRows(filter_tenants(raw_orders, tenants))
    tenants_df = _tenants_to_write(leading_rows.groups.table, tenants)
    valid_df = clean_financials(
        leading_rows.dropped(), run_ts, amount_type, skip_rows=0
    )
    rejected_df = (
        parse_amounts(leading_rows.marked(), amount_type)
        .select(
            *raw_orders.columns,
            with_pushdown_barrier(rejection_reason()).alias("reason"),
        )
        .where("reason IS NOT NULL")
    )
    layout = RowLayout(leading_rows.remaining_rows, leading_rows.rows_per_stretch)
    quarantine_layout = RowLayout(layout.rows)
    _, (_, quarantined_count) = run_concurrently(
        clean.spark,
        lambda: write_clean_parquet(valid_df, clean, tenants_df, layout=layout),
        lambda: write_tenant_table(
            rejected_df, clean, ORDER_QUARANTINE, tenants_df, layout=quarantine_layout
        ),
    )
    if quarantined_count:
        log.warning("%d rows were set aside in %s", quarantined_count, ORDER_QUARANTINE)
