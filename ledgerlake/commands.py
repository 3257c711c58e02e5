"""Jobs exposed as CLI commands. Each returns a DataFrame that reports on the run."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions import keys
from ledgerlake.functions.amounts import AmountType
from ledgerlake.functions.text import now
from ledgerlake.operators.cleaning import ORDER_TABLE, clean_schema
from ledgerlake.operators.requests import REQUEST_SCHEMA
from ledgerlake.operators.tenants import Tenants, filter_tenants
from ledgerlake.plans import compaction, history, landed, raw_zone, retention
from ledgerlake.plans import extract as extraction
from ledgerlake.plans.clean import clean_staged_orders, run_clean_job
from ledgerlake.plans.conversion import convert_uploads
from ledgerlake.plans.export import export_clean_files, resume_export, verify_exports
from ledgerlake.plans.triggers import TriggerLog
from ledgerlake.plans.upload import land_files
from ledgerlake.plans.workflow import (
    Lake,
    run_tenants_concurrently,
    run_workflow,
    upload_and_run,
)
from ledgerlake.queries.registry import discover_queries
from ledgerlake.reports.contents import validate_clean_files
from ledgerlake.reports.formats import classify_formats
from ledgerlake.reports.inventory import build_lake_manifest, landing_file_counts
from ledgerlake.scratch import literal_frame
from ledgerlake.sources.arrivals import ArrivalLog
from ledgerlake.sources.catalog import tenant_database_name
from ledgerlake.sources.jdbc import Database
from ledgerlake.sources.parquet_files import decode_files
from ledgerlake.sources.store import Store
from ledgerlake.sources.stored_table import find_unused_table_folders
from ledgerlake.sources.unpacking import unpack_files
from ledgerlake.sources.zones import list_zones
from ledgerlake.streaming.requests import (
    HourlyIngestHealth,
    OpenBatches,
    process_completed_batches,
)


def _read_tenant_registry(
    spark: SparkSession, registry: str, tenants: Tenants = None
) -> DataFrame:
    return filter_tenants(spark.read.parquet(registry), tenants)


def _parse_extract_specs(
    specs: Sequence[str],
    default: Sequence[extraction.Extract] = extraction.ERP_EXTRACTS,
) -> Sequence[extraction.Extract]:
    def parse_spec(spec: str) -> extraction.Extract:
        label, _, sql = spec.partition("=")
        name, _, split_by = label.partition(":")
        if join_match := re.fullmatch(
            r"(\S+) LEFT JOIN (\S+) USING (\S+)", sql, re.IGNORECASE
        ):
            *tables, join_keys = join_match.groups()
            join_sides = (
                extraction.Extract.of(name, table, split_by or None) for table in tables
            )
            return extraction.Extract.left_join(
                name, *join_sides, join_keys.split(","), suffix=""
            )
        return extraction.Extract.of(name, sql, split_by or None)

    return list(map(parse_spec, specs)) or default


def extract(
    spark: SparkSession, output: Store, extracts: Sequence[str] = ()
) -> DataFrame:
    """Snapshot the source database as raw CSV."""
    return extraction.extract_tables(
        Database.from_settings(spark), _parse_extract_specs(extracts), output
    )


def check_extract(
    spark: SparkSession, output: Store, extracts: Sequence[str] = ()
) -> DataFrame:
    """Verify that a snapshot's rows exactly match the source database."""
    return extraction.verify_extracts(
        Database.from_settings(spark), _parse_extract_specs(extracts), output
    )


def extract_and_land(
    spark: SparkSession,
    raw: Store,
    registry: str,
    run_time: datetime,
    tenants: Tenants = None,
    extracts: Sequence[str] = (),
) -> DataFrame:
    """Extract the tenants' tables directly into the landing zone."""
    source_db = Database.from_settings(spark)
    registry_df = _read_tenant_registry(spark, registry, tenants)
    return extraction.extract_and_land(
        source_db, registry_df, raw, run_time, _parse_extract_specs(extracts)
    )


def extract_tenant(
    spark: SparkSession,
    raw: Store,
    tenant: str,
    source_system: str,
    run_time: datetime,
    extracts: Sequence[str] = (),
) -> DataFrame:
    """Extract a single tenant's database directly into the landing zone."""
    source_db = Database.from_settings(spark)
    specs = _parse_extract_specs(extracts, extraction.TENANT_EXTRACTS)
    return extraction.extract_tenant(
        source_db, tenant, source_system, raw, run_time, specs
    )


def extract_changes(
    spark: SparkSession,
    raw: Store,
    table: str,
    key: Sequence[str],
    split_by: str | None = None,
) -> DataFrame:
    """Merge source table rows that changed since the last run into the lake."""
    source_df = Database.from_settings(spark).table(table, split_by)
    return extraction.extract_changes(source_df, raw, table, key).read()


def upload(
    spark: SparkSession, outbox: Store, raw: Store, run_time: datetime
) -> DataFrame:
    """Upload pending outbox files to the landing zone."""
    return land_files(outbox, raw, run_time).files


def waiting(spark: SparkSession, raw: Store, registry: str) -> DataFrame:
    """Count the pending files in each tenant's landing zone."""
    files_df = list_zones(raw, None, keys.LANDING).files
    return landing_file_counts(files_df, _read_tenant_registry(spark, registry))


def classify(spark: SparkSession, raw: Store, tenants: Tenants = None) -> DataFrame:
    """Detect the format of each landed file."""
    return classify_formats(unpack_files(raw, raw_zone.list_landed_files(raw, tenants)))


def convert(
    spark: SparkSession, uploads: Store, raw: Store, tenants: Tenants = None
) -> DataFrame:
    """Convert orders uploaded by other tools to raw CSV in the landing zone."""
    return convert_uploads(uploads, raw, tenants)


def check_landed(spark: SparkSession, raw: Store, tenants: Tenants = None) -> DataFrame:
    """Validate landed files against the CSV dialect and quarantine invalid ones."""
    return landed.validate_landed_files(raw, tenants)


def organize(
    spark: SparkSession, raw: Store, run_time: datetime, tenants: Tenants = None
) -> DataFrame:
    """Archive and stage every landed file."""
    return raw_zone.organize_raw_zone(raw, run_time, tenants).files


def archive_changed(
    spark: SparkSession, raw: Store, run_time: datetime, tenants: Tenants = None
) -> DataFrame:
    """Archive only the landed files that are new or changed."""
    return raw_zone.archive_changed_files(raw, run_time, tenants).files


def restore(
    spark: SparkSession, raw: Store, as_of: datetime, tenants: Tenants = None
) -> DataFrame:
    """Restore the staging table folders to an earlier hourly snapshot."""
    return raw_zone.restore_staging(raw, as_of, tenants).files


def crawl(spark: SparkSession, raw: Store, tenants: Tenants = None) -> DataFrame:
    """Stage the landed files and register their tables."""
    return raw_zone.crawl_raw_catalog(raw, tenants).columns(tenants)


def publish(
    spark: SparkSession, raw: Store, tenant: str, database: str | None = None
) -> DataFrame:
    """Crawl a tenant's tables and publish them to a database in the Spark catalog."""
    database = database or tenant_database_name(tenant)
    table_names = raw_zone.crawl_raw_catalog(raw, [tenant]).publish(tenant, database)
    tables = [(database, name) for name in table_names]
    return literal_frame(spark, tables, "database string, name string")


def load_ledger(
    spark: SparkSession, raw: Store, clean: Store, tenants: Tenants = None
) -> DataFrame:
    """Load the landed ledger extracts as a typed table."""
    return landed.load_landed_table(raw, clean, tenants=tenants)


def clean(
    spark: SparkSession,
    clean: Store,
    run_time: datetime,
    raw: Store | None = None,
    database: str | None = None,
    tenants: Tenants = None,
    table: str = ORDER_TABLE,
    columns: Sequence[str] = (),
    amount_type: AmountType = "float",
    skip_rows: int = 1,
    append: bool = False,
) -> DataFrame:
    """Clean the order tables registered by a crawl, or a table in the Spark catalog."""
    options = {"amount_type": amount_type, "skip_rows": skip_rows, "append": append}
    if (raw is None) == (database is None):
        raise SystemExit("give either --raw or --database")
    if raw:
        return clean_staged_orders(raw, clean, run_time, tenants, **options)
    column_mapping = dict(pair.split("=", 1) for pair in columns)
    return run_clean_job(
        database, clean, run_time, tenants, table, column_mapping, **options
    )


def check_clean(
    spark: SparkSession,
    clean: Store,
    tenants: Tenants = None,
    amount_type: AmountType = "float",
) -> DataFrame:
    """Validate the clean files before export."""
    files_df = compaction.list_clean_parquet(clean, tenants)
    return validate_clean_files(
        decode_files(clean, files_df, clean_schema(amount_type))
    )


def export(
    spark: SparkSession,
    clean: Store,
    drive: Store,
    registry: str,
    run_time: datetime,
    tenants: Tenants = None,
    resume: bool = False,
    own_only: bool = False,
) -> DataFrame:
    """Export the clean files and archive those that were delivered."""
    args = clean, drive, _read_tenant_registry(spark, registry, tenants), run_time
    if resume:
        return resume_export(*args, own_only=own_only)
    return export_clean_files(*args, own_only=own_only).files


def check_export(
    spark: SparkSession,
    clean: Store,
    drive: Store,
    registry: str,
    tenants: Tenants = None,
    own_only: bool = False,
) -> DataFrame:
    """Reconcile each tenant's folder on the drive with its clean folder."""
    return verify_exports(
        clean, drive, _read_tenant_registry(spark, registry, tenants), own_only
    )


def workflow(
    spark: SparkSession,
    raw: Store,
    clean: Store,
    drive: Store,
    registry: str,
    run_time: datetime,
    tenants: Tenants = None,
    amount_type: AmountType = "float",
    skip_rows: int = 1,
    side_by_side: bool = False,
) -> DataFrame:
    """Run the full workflow: archive, stage, catalog, clean and export."""
    args = (
        Lake(raw, clean, drive),
        _read_tenant_registry(spark, registry, tenants),
        run_time,
    )
    options = {"amount_type": amount_type, "skip_rows": skip_rows}
    if side_by_side:
        return run_tenants_concurrently(*args, **options)
    result = run_workflow(*args, **options)
    undelivered_counts = (
        result.undelivered.groupBy("client_id").count().toDF("client_id", "undelivered")
    )
    return result.audit.join(undelivered_counts, "client_id", "full").fillna(0)


def upload_and_export(
    spark: SparkSession,
    outbox: Store,
    raw: Store,
    clean: Store,
    drive: Store,
    registry: str,
    run_time: datetime,
) -> DataFrame:
    """Upload, then run the workflow for the tenants that have a complete batch."""
    return upload_and_run(
        outbox,
        Lake(raw, clean, drive),
        run_time,
        _read_tenant_registry(spark, registry),
    )


def watch(
    spark: SparkSession,
    raw: Store,
    clean: Store,
    drive: Store,
    registry: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Stream the arrival log and run the workflow whenever a batch is complete."""
    lake = Lake(raw, clean, drive)
    trigger_log = TriggerLog(clean)
    process_completed_batches(
        ArrivalLog(raw).stream(),
        lambda ready_tenants: run_workflow(lake, ready_tenants, now()).undelivered,
        trigger_log,
        drive,
        checkpoint,
        _read_tenant_registry(spark, registry),
        every,
    ).awaitTermination()
    return trigger_log.read()


def monitor(
    spark: SparkSession,
    requests: str,
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Track hourly metrics and open batches from a request log, and show the open batches."""
    requests_df = spark.readStream.schema(REQUEST_SCHEMA).parquet(
        requests, recursiveFileLookup=True
    )
    open_batches = OpenBatches(store)
    streams = [
        HourlyIngestHealth(store).start(requests_df, f"{checkpoint}/health", every),
        open_batches.start(requests_df, f"{checkpoint}/batches", every),
    ]
    # Poll the streams in turn so that a failure in either one terminates the command.
    while streams:
        streams = [stream for stream in streams if not stream.awaitTermination(1)]
    return open_batches.read(as_of=now())


def backfill(
    spark: SparkSession,
    raw: Store,
    clean: Store,
    tenants: Tenants = None,
    amount_type: AmountType = "decimal",
) -> DataFrame:
    """Backfill clean history from every raw history snapshot."""
    snapshots = history.read_archived_orders(raw, tenants)
    return history.backfill_clean_history(snapshots, clean, amount_type)


def merge_orders(
    spark: SparkSession, raw: Store, clean: Store, tenants: Tenants = None
) -> DataFrame:
    """Merge new raw history snapshots into the stored table of all orders."""
    order_book = history.OrderBook(clean)
    order_book.merge(history.read_archived_orders(raw, tenants))
    return order_book.read()


def compact(
    spark: SparkSession,
    clean: Store,
    target: Store,
    run_time: datetime,
    tenants: Tenants = None,
    amount_type: AmountType = "float",
) -> DataFrame:
    """Write a compacted copy of the clean zone and report files that can't be merged."""
    return compaction.compact_clean_files(clean, run_time, tenants, amount_type, target)


def expire(
    spark: SparkSession,
    raw: Store,
    clean: Store,
    run_time: datetime,
    days: int = retention.DEFAULT_RETENTION.days,
) -> DataFrame:
    """Expire raw and clean history snapshots past the retention period."""
    return retention.expire_history(raw, clean, run_time, timedelta(days=days))


def inventory(spark: SparkSession, raw: Store, clean: Store) -> DataFrame:
    """List every file in the raw and clean stores with its zone, size and checksum."""
    return build_lake_manifest(raw, clean)


def removal_list(spark: SparkSession, store: Store) -> DataFrame:
    """List obsolete files and folders for the store's owner to delete."""
    unused_folders_df = literal_frame(
        spark, zip(find_unused_table_folders(store)), "object_key string"
    )
    return store.removal_list().unionByName(unused_folders_df, allowMissingColumns=True)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a report or simulate a job on a folder of Parquet tables."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    return queries[name].run(spark, data_dir)


ALL_COMMANDS = (
    extract,
    check_extract,
    extract_and_land,
    extract_tenant,
    extract_changes,
    upload,
    waiting,
    classify,
    convert,
    check_landed,
    organize,
    archive_changed,
    restore,
    crawl,
    publish,
    load_ledger,
    clean,
    check_clean,
    export,
    check_export,
    workflow,
    upload_and_export,
    watch,
    monitor,
    backfill,
    merge_orders,
    compact,
    expire,
    inventory,
    removal_list,
    query,
)
