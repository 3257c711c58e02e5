"""Streaming queries, each run until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerlake.operators.cleaning import (
    ORDER_ID,
    ORDER_TABLE,
    QUOTE_COLUMN,
    VALUE_COLUMN,
)
from ledgerlake.plans.triggers import TriggerLog
from ledgerlake.plans.workflow import clean_and_export
from ledgerlake.queries.delivery import create_lake_from_raw_store
from ledgerlake.queries.sql_parts import (
    CLEAN_FLOATS,
    LANDED,
    PARSED_HISTORY,
    PARSED_ORDERS,
    REQUESTS,
)
from ledgerlake.queries.tables import RUN_TIME, TableFolder
from ledgerlake.scratch import new_scratch_path
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.store import WorkingCopy
from ledgerlake.streaming.orders import CleanOrderStream, LatestOrderValues
from ledgerlake.streaming.requests import (
    HourlyIngestHealth,
    OpenBatches,
    process_completed_batches,
)
from ledgerlake.streaming.staging import StagedFiles


def _stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, str]:
    """Return a table as a streaming DataFrame, along with a new checkpoint location."""
    return TableFolder(spark, data_dir).stream(table_name), new_scratch_path(
        spark, "checkpoint"
    )


def stream_triggered_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and export a tenant's orders whenever one of its upload batches completes."""
    raw_orders = TableFolder(spark, data_dir).table(ORDER_TABLE)
    lake = create_lake_from_raw_store(WorkingCopy(spark, "raw"))
    requests, checkpoint = _stream(spark, data_dir, "ingest_requests")
    trigger_log = TriggerLog(lake.clean)

    def run_workflow(due_tenants: DataFrame) -> DataFrame:
        return clean_and_export(raw_orders, lake, due_tenants, RUN_TIME).undelivered

    process_completed_batches(
        requests, run_workflow, trigger_log, lake.drive, checkpoint
    ).awaitTermination()
    return trigger_log.read()


STREAM_TRIGGERED_WORKFLOW_SQL = f"""
    SELECT request_id, client_id, received_at, coalesce(kept, 0) AS exported_rows
    FROM {REQUESTS}
    LEFT JOIN (SELECT client_id, count(*) AS kept FROM {CLEAN_FLOATS} GROUP BY ALL)
        USING (client_id)
    WHERE is_trigger
"""


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned orders to the clean table as files arrive, and return the table."""
    job = CleanOrderStream(WorkingCopy(spark), clock=lambda: RUN_TIME)
    job.start(*_stream(spark, data_dir, ORDER_TABLE)).awaitTermination()
    lineage_columns = ("client_id_fk", "file_name", "line_no")
    return job.read().select(
        *lineage_columns, ORDER_ID, VALUE_COLUMN, QUOTE_COLUMN, "processed_date"
    )


STREAM_CLEAN_ORDERS_SQL = f"""
    SELECT client_id AS client_id_fk, file_name, line_no, idcommessa, valore_ordine,
           totale_preventivo_commerciale, '2024-01-02' AS processed_date
    FROM {PARSED_ORDERS} WHERE line_no <> 1 AND valore_ordine > 0
"""


def stream_stage_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally stage landed files in the table folders, and list them with checksums."""
    raw_store = TableFolder(spark, data_dir).store("raw_objects")
    objects, checkpoint = _stream(spark, data_dir, "raw_objects")
    job = StagedFiles(raw_store)
    job.start(
        objects.withColumn("size_bytes", length("body")), checkpoint
    ).awaitTermination()
    staged = Manifest.of(job.read()).spread("catalog_key").drop("size_bytes")
    return raw_store.with_md5(staged, staged_md5="catalog_key")


STREAM_STAGE_LANDED_FILES_SQL = f"""
    SELECT catalog_key, client_id, object_key, last_modified, md5(body) AS staged_md5
    FROM {LANDED}
    QUALIFY row_number() OVER (PARTITION BY catalog_key
                               ORDER BY last_modified DESC, object_key DESC) = 1
"""


def stream_hourly_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate upload request metrics by tenant and hour."""
    job = HourlyIngestHealth(WorkingCopy(spark))
    job.start(*_stream(spark, data_dir, "ingest_requests")).awaitTermination()
    return job.read()


STREAM_HOURLY_INGEST_HEALTH_SQL = f"""
    SELECT client_id, date_trunc('hour', received_at) AS hour_start, count(*) AS requests,
           count(*) FILTER (NOT accepted) AS rejected, count(*) FILTER (is_trigger) AS triggers,
           count(*) FILTER (accepted AND NOT is_stored) AS failed_uploads,
           coalesce(sum(upload_bytes) FILTER (is_stored), 0)::BIGINT AS stored_bytes
    FROM {REQUESTS} GROUP BY ALL
"""


def stream_open_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload batches that have not yet received their last file."""
    job = OpenBatches(WorkingCopy(spark))
    job.start(*_stream(spark, data_dir, "ingest_requests")).awaitTermination()
    return job.read(as_of=RUN_TIME)


STREAM_OPEN_BATCHES_SQL = f"""
    SELECT client_id, source_system, count(*) AS open_requests, min(received_at) AS opened_at,
           max(received_at) AS last_seen_at,
           last_seen_at < TIMESTAMP '2024-01-02 14:59:05' AS stalled
    FROM (SELECT * FROM {REQUESTS} WHERE accepted
          QUALIFY NOT bool_or(is_trigger) OVER (PARTITION BY client_id, source_system
                                                ORDER BY received_at DESC, request_id DESC))
    GROUP BY client_id, source_system
"""


def stream_latest_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each order from a stream of snapshot rows."""
    job = LatestOrderValues(WorkingCopy(spark))
    job.start(*_stream(spark, data_dir, "historical_raw_orders")).awaitTermination()
    return job.read()


STREAM_LATEST_ORDER_VALUES_SQL = f"""
    SELECT client_id, idcommessa, snapshot_hour, valore_ordine, totale_preventivo_commerciale
    FROM {PARSED_HISTORY} WHERE line_no <> 1 AND idcommessa IS NOT NULL
    QUALIFY valore_ordine > 0 AND row_number() OVER (
        PARTITION BY client_id, idcommessa
        ORDER BY snapshot_hour DESC, file_name DESC, line_no DESC) = 1
"""
