"""Export jobs and the end-to-end workflows that finish with an export."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ledgerlake.functions import keys
from ledgerlake.operators.cleaning import ORDER_TABLE, clean_schema
from ledgerlake.plans import export, workflow
from ledgerlake.plans.raw_zone import list_landed_files
from ledgerlake.plans.triggers import TriggerLog, count_exported_rows
from ledgerlake.queries.sql_parts import EXPORTS
from ledgerlake.queries.tables import RUN_TIME, TableFolder
from ledgerlake.scratch import materialize
from ledgerlake.sources.catalog import RawCatalog
from ledgerlake.sources.csv_blocks import read_blocks
from ledgerlake.sources.csv_records import count_records
from ledgerlake.sources.parquet_files import read_rows
from ledgerlake.sources.store import Store, WorkingCopy


def create_lake_from_raw_store(raw: Store) -> workflow.Lake:
    """Create a lake with the given raw store, an empty clean store and an empty drive."""
    return workflow.Lake(
        raw, WorkingCopy(raw.spark, "clean"), WorkingCopy(raw.spark, "drive")
    )


def export_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and archive every tenant's clean files, and checksum the copies."""
    tables = TableFolder(spark, data_dir)
    clean = tables.store("clean_objects")
    drive = WorkingCopy(spark, "drive")
    results = export.export_clean_files(
        clean, drive, tables.table("tenants"), RUN_TIME, tables.drive_answers
    )
    files = results.spread("client_id", "object_key").selectExpr(
        "client_id",
        "object_key",
        "export_key",
        "delivered",
        "history_key",
        "IF(delivered, export_key, NULL) AS delivered_key",
    )
    files = drive.with_md5(files, export_md5="delivered_key")
    return clean.with_md5(files, history_md5="history_key").drop("delivered_key")


EXPORT_CLEAN_FILES_SQL = f"""
    SELECT client_id, object_key, export_key, delivered,
           IF(delivered, history_key, NULL) AS history_key,
           IF(delivered, arg_max(md5(body), object_key) OVER (PARTITION BY delivered, export_key),
              NULL) AS export_md5,
           IF(delivered, arg_max(md5(body), object_key) OVER (PARTITION BY delivered, history_key),
              NULL) AS history_md5
    FROM {EXPORTS}
"""


def retry_failed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery log after three hourly runs, each attempting the undelivered files."""
    tables = TableFolder(spark, data_dir)
    clean = tables.store("clean_objects")
    drive = WorkingCopy(spark, "drive")
    tenants = tables.table("tenants")
    for hour_offset in range(3):
        run_ts = RUN_TIME + timedelta(hours=hour_offset)
        delivery_log = export.resume_export(
            clean, drive, tenants, run_ts, tables.drive_answers
        )
    return delivery_log.drop("version", "withheld").withColumnRenamed(
        "status", "last_status"
    )


RETRY_FAILED_EXPORTS_SQL = f"""
    SELECT client_id, object_key, tries, drive_statuses[tries] AS last_status,
           coalesce(last_status IN (200, 201), false) AS delivered,
           IF(delivered, 'historical_clean_data/' || tenant_folder || '/2024_01_02_' || (14 + tries)
                         || '/' || file_name, NULL) AS history_key
    FROM (SELECT * EXCLUDE (delivered, history_key),
                 CASE WHEN drive_statuses[1] IN (200, 201) THEN 1
                      WHEN drive_statuses[2] IN (200, 201) THEN 2 ELSE 3 END AS tries
          FROM {EXPORTS})
"""


def verify_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one export and report each file on the drive as current, outdated or missing."""
    tables = TableFolder(spark, data_dir)
    clean = tables.store("clean_objects")
    drive = WorkingCopy(spark, "drive")
    tenants = tables.table("tenants")
    plan = export.plan_export(clean, tenants, RUN_TIME)
    export.execute_export_plan(plan, clean, drive, tables.drive_answers)
    return export.verify_exports(clean, drive, tenants)


VERIFY_EXPORTS_SQL = f"""
    SELECT client_id, export_key, max(e.object_key) AS object_key,
           CASE arg_max(body, e.object_key) = arg_max(body, e.object_key) FILTER (delivered)
               WHEN true THEN 'current' WHEN false THEN 'outdated' ELSE 'missing' END AS finding
    FROM {EXPORTS} e GROUP BY client_id, export_key
"""


def audit_drive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the existing drive, including manual changes, with each tenant's clean folder."""
    tables = TableFolder(spark, data_dir)
    clean = tables.store("clean_objects")
    drive = tables.store("drive_objects")
    return export.verify_exports(clean, drive, tables.table("tenants"))


AUDIT_DRIVE_SQL = f"""
    SELECT client_id, export_key, object_key,
           CASE WHEN object_key IS NULL THEN 'surplus' WHEN found IS NULL THEN 'missing'
                WHEN found = wanted THEN 'current' ELSE 'outdated' END AS finding
    FROM (SELECT client_id, export_key, max(e.object_key) AS object_key,
                 arg_max(body, e.object_key) AS wanted
          FROM {EXPORTS} e GROUP BY client_id, export_key)
    FULL JOIN (SELECT client_id, object_key AS export_key, body AS found
               FROM drive_objects
               JOIN tenants ON regexp_extract(object_key, '(?s)^(.*)/[^/]+$', 1) = export_root)
        USING (client_id, export_key)
"""


def landing_to_export_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow for every registered tenant and return the exported orders."""
    tables = TableFolder(spark, data_dir)
    lake = create_lake_from_raw_store(tables.store("raw_objects"))
    workflow.run_workflow(lake, tables.table("tenants"), RUN_TIME)
    return read_rows(lake.drive, lake.drive.list_files(), clean_schema().lower()).drop(
        "object_key"
    )


def parallel_tenant_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run tenant workflows concurrently and return catalog and exported row counts per table."""
    tables = TableFolder(spark, data_dir)
    lake = create_lake_from_raw_store(tables.store("raw_objects"))
    tenants = tables.table("tenants")
    outcomes = workflow.run_tenants_concurrently(lake, tenants, RUN_TIME)
    if failure := outcomes.where("error IS NOT NULL").first():
        raise RuntimeError(
            f"the workflow of {failure.client_id} failed: {failure.error}"
        )

    catalog_entries = materialize(RawCatalog(lake.raw).tables())
    listing = lake.raw.list_files(catalog_entries.select("location"))
    files = listing.files.withColumn("location", keys.parent_folder(col("object_key")))
    record_counts = count_records(
        read_blocks(lake.raw, listing.with_files(files)), ["location"]
    )
    exported_counts = count_exported_rows(lake.drive, tenants)
    return (
        catalog_entries.join(record_counts, "location")
        .join(exported_counts, "client_id", "left")
        .selectExpr(
            "client_id",
            "table_name",
            "record_count - ragged_records AS catalog_rows",
            f"IF(table_name = '{ORDER_TABLE}', coalesce(exported_rows, 0), NULL) AS exported_rows",
        )
    )


def upload_to_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the outbox to an empty lake, run the workflow and report each tenant's progress."""
    tables = TableFolder(spark, data_dir)
    lake = create_lake_from_raw_store(WorkingCopy(spark, "raw"))
    uploads = workflow.upload_and_run(
        tables.outbox(), lake, RUN_TIME, gateway=tables.gateway
    )
    landed = list_landed_files(lake.raw).files.select("client_id", "object_key")
    return (
        uploads.select("client_id")
        .unionByName(landed, allowMissingColumns=True)
        .unionByName(TriggerLog(lake.clean).read(), allowMissingColumns=True)
        .groupBy("client_id")
        .agg(
            count("object_key").alias("landed_files"),
            (count("request_id") > 0).alias("triggered"),
            coalesce(F.max("exported_rows"), lit(0)).alias("exported_rows"),
        )
    )
