"""Inventory, audit, retention and compaction queries for the raw and clean stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.concurrency import run_concurrently
from ledgerlake.functions import keys
from ledgerlake.operators.cleaning import clean_schema
from ledgerlake.operators.routing import select_clean_files
from ledgerlake.plans import compaction
from ledgerlake.plans.retention import expire_history
from ledgerlake.queries.sql_parts import FILES, LANDED
from ledgerlake.queries.tables import RUN_TIME, TableFolder
from ledgerlake.reports import contents, inventory
from ledgerlake.sources import parquet_files
from ledgerlake.sources.store import WorkingCopy


def _load_stores(spark: SparkSession, data_dir: str) -> list[WorkingCopy]:
    tables = TableFolder(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: tables.store("raw_objects"),
        lambda: tables.store("clean_objects"),
    )


def _list_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    return inventory.build_file_inventory(
        tables.inventory("raw_objects"), tables.inventory("clean_objects")
    )


def list_lake_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in both stores with its zone, tenant folder, size and checksum."""
    files = inventory.build_lake_manifest(*_load_stores(spark, data_dir))
    location_columns = (
        "store",
        "object_key",
        "zone_name",
        "tenant_folder",
        "file_name",
    )
    return files.select(
        *location_columns, "size_bytes", col("checksum").alias("body_md5")
    )


LIST_LAKE_MANIFEST_SQL = f"""
    SELECT store, object_key, zone_name, tenant_folder, file_name, size_bytes, md5(body) AS body_md5
    FROM {FILES}
"""


def landing_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and bytes in each tenant's landing zone."""
    tables = TableFolder(spark, data_dir)
    return inventory.landing_file_counts(
        tables.inventory("raw_objects"), tables.table("tenants")
    )


LANDING_FILE_COUNTS_SQL = f"""
    SELECT client_id, count(export_root) > 0 AS registered, count(object_key) AS file_count,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(last_modified) AS newest_at
    FROM tenants FULL JOIN {LANDED} USING (client_id) GROUP BY ALL
"""


def lake_storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate storage usage by zone and tenant."""
    return inventory.lake_storage_usage(_list_all_files(spark, data_dir))


LAKE_STORAGE_USAGE_SQL = f"""
    SELECT zone_name, tenant_folder, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
           (sum(size_bytes) FILTER (copy_no = 1))::BIGINT AS distinct_bytes,
           min(last_modified) AS oldest_at, max(last_modified) AS newest_at
    FROM (SELECT *, row_number() OVER (PARTITION BY zone_name, tenant_folder, body) AS copy_no
          FROM {FILES})
    GROUP BY ALL
"""


def destination_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that would overwrite each other when staged or exported."""
    return inventory.destination_collisions(_list_all_files(spark, data_dir))


DESTINATION_COLLISIONS_SQL = f"""
    SELECT zone_name, tenant_folder, file_name, count(*) AS file_count,
           count(DISTINCT body) AS distinct_bodies, max(object_key) AS winner_key,
           sum(IF(body = winner, 0, size_bytes))::BIGINT AS lost_bytes
    FROM (SELECT *, arg_max(body, object_key) OVER (
                        PARTITION BY zone_name, tenant_folder, file_name) AS winner
          FROM {FILES} WHERE zone_name IN ('landing', 'clean'))
    GROUP BY ALL HAVING file_count > 1
"""


def staging_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files that are missing, outdated or orphaned."""
    return inventory.staging_drift(
        TableFolder(spark, data_dir).inventory("raw_objects")
    )


STAGING_DRIFT_SQL = f"""
    SELECT client_id, catalog_key, object_key,
           CASE WHEN body IS NULL THEN 'surplus' WHEN staged IS NULL THEN 'missing'
                ELSE 'outdated' END AS finding
    FROM (SELECT * FROM {LANDED} WHERE NOT overwritten)
    FULL JOIN (SELECT tenant_folder AS client_id, object_key AS catalog_key, body AS staged
               FROM {FILES} WHERE zone_name = 'staging') USING (client_id, catalog_key)
    WHERE body IS DISTINCT FROM staged
"""


def tenant_isolation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean files that a prefix-based export would expose to another tenant."""
    tables = TableFolder(spark, data_dir)
    clean_objects = tables.inventory("clean_objects")
    return inventory.tenant_isolation_audit(clean_objects, tables.table("tenants"))


TENANT_ISOLATION_AUDIT_SQL = """
    SELECT client_id, object_key,
           IF(starts_with(object_key, prefix || '/'), 'shared_folder', 'prefix_overlap') AS reason,
           octet_length(body) AS size_bytes
    FROM (SELECT client_id, 'clean_data/' || lower(client_id) AS prefix,
                 count(*) OVER (PARTITION BY lower(client_id)) AS owners FROM tenants)
    JOIN clean_objects ON starts_with(object_key, prefix) AND NOT ends_with(object_key, '/')
    WHERE reason = 'prefix_overlap' OR owners > 1
"""


def validate_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each clean Parquet file for export."""
    files = select_clean_files(TableFolder(spark, data_dir).objects("clean_objects"))
    files = files.where(col("file_name").endswith(".parquet"))
    return contents.validate_clean_files(
        parquet_files.decode_bodies(files, clean_schema())
    )


def expire_lake_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy to raw and clean history; report remaining files per snapshot."""
    return expire_history(*_load_stores(spark, data_dir), RUN_TIME)


EXPIRE_LAKE_HISTORY_SQL = rf"""
    SELECT zone_name, tenant_folder, split_part(object_key, '/', 3) AS snapshot_hour,
           count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
           snapshot_hour < least('2023_12_03_15',
               max(snapshot_hour) OVER (PARTITION BY zone_name, tenant_folder)) AS expired,
           IF(expired, 0, file_count) AS files_left
    FROM {FILES}
    WHERE zone_name IN ('raw_history', 'clean_history')
      AND regexp_matches(object_key, '^[^/]*/[^/]*/\d{{4}}(_\d\d){{3}}/')
    GROUP BY 1, 2, 3
"""


def compact_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each folder's small files and return the rows of all readable clean files."""
    clean_store = TableFolder(spark, data_dir).store("clean_objects")
    unreadable = compaction.compact_clean_files(clean_store, RUN_TIME).where(
        "NOT readable"
    )
    manifest = compaction.list_clean_parquet(clean_store)
    readable = manifest.with_files(
        manifest.files.join(unreadable, "object_key", "left_anti")
    )
    rows = parquet_files.read_rows(
        clean_store, readable, clean_schema().lower(), nearest=True
    )
    tenant_folder = keys.segment(col("object_key"), 2).alias("tenant_folder")
    return rows.select(tenant_folder, "*").drop("object_key")
