"""Queries that archive, stage, catalog and read the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions import keys
from ledgerlake.operators.cleaning import ORDER_TABLE, RAW_COLUMNS
from ledgerlake.operators.routing import landed_files
from ledgerlake.plans import landed, raw_zone
from ledgerlake.plans.conversion import convert_uploads
from ledgerlake.queries.sql_parts import ARCHIVED, LANDED
from ledgerlake.queries.tables import AUDIT_TIME, RUN_TIME, TableFolder, load_raw_store
from ledgerlake.reports import contents
from ledgerlake.reports.formats import classify_formats
from ledgerlake.sources.csv_blocks import read_blocks, blocks_from_bodies
from ledgerlake.sources.store import WorkingCopy
from ledgerlake.sources.unpacking import unpack_bodies
from ledgerlake.sources.zones import list_zones


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_files(TableFolder(spark, data_dir).objects("raw_objects"))


def organize_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and stage every landed file, and checksum both copies."""
    raw_store = load_raw_store(spark, data_dir)
    files_df = raw_zone.organize_raw_zone(raw_store, RUN_TIME).spread("object_key")
    id_columns = ("object_key", "client_id", "file_name", "table_name")
    files_df = files_df.select(*id_columns, "history_key", "catalog_key", "overwritten")
    return raw_store.with_md5(
        files_df, history_md5="history_key", catalog_md5="catalog_key"
    )


ORGANIZE_RAW_ZONE_SQL = f"""
    SELECT object_key, client_id, file_name, table_name, history_key, catalog_key, overwritten,
           surviving_md5 AS history_md5, surviving_md5 AS catalog_md5
    FROM {LANDED}
"""


def crawl_raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl every tenant's raw tables and return the registered columns."""
    columns_df = raw_zone.crawl_raw_catalog(load_raw_store(spark, data_dir)).columns()
    return columns_df.select(
        "client_id",
        "table_name",
        "column_name",
        "file_count",
        "row_count",
        "filled_count",
    )


def archive_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive only the landed files that differ from their last archived copy."""
    raw_store = load_raw_store(spark, data_dir)
    files_df = raw_zone.archive_changed_files(raw_store, RUN_TIME).spread("object_key")
    return raw_store.with_md5(files_df, history_md5="history_key")


ARCHIVE_CHANGED_FILES_SQL = f"""
    SELECT client_id, file_name, l.object_key, snapshot_hour AS previous_hour,
           CASE WHEN p.body IS NULL THEN 'new' WHEN p.body = l.body THEN 'unchanged'
                ELSE 'changed' END AS state,
           IF(state = 'unchanged', NULL, history_key) AS history_key,
           IF(state = 'unchanged', NULL, md5(l.body)) AS history_md5
    FROM {LANDED} l
    LEFT JOIN (SELECT * FROM {ARCHIVED} WHERE snapshot_hour < '2024_01_02_15'
               QUALIFY snapshot_hour = max(snapshot_hour)
                   OVER (PARTITION BY client_id, file_name)) p
        USING (client_id, file_name)
    WHERE NOT overwritten
"""


def restore_staging_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the staging zone as of an earlier hour and list all its files with checksums."""
    raw_store = load_raw_store(spark, data_dir)
    restored_df = raw_zone.restore_staging(raw_store, AUDIT_TIME).files.drop(
        "size_bytes"
    )
    manifest = list_zones(raw_store, None, keys.STAGING)
    staged_df = manifest.files.withColumnRenamed("object_key", "catalog_key")
    staged_df = staged_df.join(restored_df, "catalog_key", "left").select(
        "client_id", "file_name", "snapshot_hour", "catalog_key", "size_bytes"
    )
    return raw_store.with_md5(
        manifest.with_files(staged_df).spread("catalog_key"), restored_md5="catalog_key"
    )


RESTORE_STAGING_AS_OF_SQL = f"""
    SELECT client_id, file_name, snapshot_hour,
           client_id || '/data_catalog/' || table_name || '/' || file_name AS catalog_key,
           size_bytes, md5(body) AS restored_md5
    FROM {ARCHIVED} WHERE snapshot_hour <= '2023_12_15_00'
    QUALIFY snapshot_hour = max(snapshot_hour) OVER (PARTITION BY client_id, file_name)
"""


def read_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed order files into one table of strings, matching columns by header name."""
    return landed.read_landed_table(
        load_raw_store(spark, data_dir), ORDER_TABLE, RAW_COLUMNS
    )


def load_landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed extracts into a typed ledger table."""
    return landed.load_landed_table(load_raw_store(spark, data_dir), WorkingCopy(spark))


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed file against the CSV dialect and quarantine invalid files."""
    return landed.validate_landed_files(load_raw_store(spark, data_dir))


def infer_raw_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of every column in each landed table."""
    raw_store = load_raw_store(spark, data_dir)
    return contents.infer_raw_column_types(
        read_blocks(raw_store, raw_zone.list_landed_files(raw_store))
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: landed files whose header differs from their table's usual header."""
    return contents.header_drift_report(
        blocks_from_bodies(_read_landed_files(spark, data_dir))
    )


def classify_landed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the format, compression, encoding, delimiter and header of every landed file."""
    return classify_formats(unpack_bodies(_read_landed_files(spark, data_dir)))


def convert_mixed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert order files uploaded by other tools to raw CSV and read them back."""
    raw_store = WorkingCopy(spark, "raw")
    convert_uploads(TableFolder(spark, data_dir).store("mixed_uploads"), raw_store)
    columns = ["upload_key", "upload_record_no", *RAW_COLUMNS]
    return landed.read_landed_table(raw_store, ORDER_TABLE, columns).selectExpr(
        "upload_key AS object_key",
        "bigint(upload_record_no) AS record_no",
        "client_id",
        *RAW_COLUMNS,
    )
