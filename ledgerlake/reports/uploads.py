"""Reports on the upload request log: batches, failed uploads and stale tenants."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from ledgerlake.functions import keys
from ledgerlake.functions.text import timestamp_ntz_literal
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.requests import (
    REQUEST_ORDER,
    get_accepted_requests,
    validate_ingest_requests,
)
from ledgerlake.operators.routing import BATCH_KEY, select_clean_files
from ledgerlake.operators.sequences import with_running_aggregate


def assemble_upload_batches(request_log: DataFrame) -> DataFrame:
    """Group requests into batches per tenant and source. A trigger is the last request of its batch."""
    trigger_flag = col("starts_workflow").cast("int")
    requests = get_accepted_requests(
        request_log, "file_name", "stored", "starts_workflow"
    )
    return (
        with_running_aggregate(
            requests, BATCH_KEY, REQUEST_ORDER, "sum", trigger_flag, into="triggers"
        )
        .groupBy(*BATCH_KEY, (col("triggers") - trigger_flag + 1).alias("batch_no"))
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            count("*").alias("request_count"),
            count_distinct("file_name").alias("distinct_files"),
            count_if("stored").alias("stored_count"),
            bool_or("starts_workflow").alias("closed"),
        )
    )


def premature_triggers(request_log: DataFrame) -> DataFrame:
    """Return triggers that fired while their batch had failed or pending uploads."""
    requests = get_accepted_requests(
        request_log, "stored", "uploaded_at", "starts_workflow"
    )
    # In descending log order, the running minimum is the trigger that closes the request's batch.
    trigger = when(col("starts_workflow"), struct(*REQUEST_ORDER))
    descending_order = [desc(column) for column in REQUEST_ORDER]
    finished_in_time = "coalesce(uploaded_at <= trigger.received_at, false)"
    return (
        with_running_aggregate(
            requests, BATCH_KEY, descending_order, "min", trigger, into="trigger"
        )
        .where("trigger IS NOT NULL")
        .groupBy("trigger.request_id", *BATCH_KEY, "trigger.received_at")
        .agg(
            expr("count_if(NOT stored) AS failed_uploads"),
            expr(
                f"count_if(stored AND NOT (starts_workflow OR {finished_in_time}))"
            ).alias("pending_uploads"),
            expr("max(IF(stored, uploaded_at, NULL)) AS settled_at"),
        )
        .where("failed_uploads > 0 OR pending_uploads > 0")
    )


def unrecovered_uploads(request_log: DataFrame) -> DataFrame:
    """Return files whose latest upload failed, with the number of attempts since the last success."""
    file_key_columns = [*BATCH_KEY, "file_name"]
    log_position = struct(*REQUEST_ORDER)
    # Duplicate log rows don't affect a maximum, so only the failures need to be deduplicated.
    failing_files = (
        validate_ingest_requests(request_log)
        .groupBy(*file_key_columns)
        .agg(
            F.max(log_position).alias("last"),
            F.max(when(col("stored"), log_position)).alias("success"),
        )
        .where("NOT last <=> success")
        .drop("last")
    )
    failures = get_accepted_requests(
        request_log, "file_name", "stored", "upload_status"
    ).where("NOT stored")
    return (
        LookupTable.of(failing_files, file_key_columns)
        .join(failures, "inner")
        .where(col("success").isNull() | (log_position > col("success")))
        .groupBy(*file_key_columns)
        .agg(
            count("*").alias("failed_tries"),
            F.min("received_at").alias("failing_since"),
            max_by("upload_status", log_position).alias("last_status"),
            F.max("success.received_at").alias("last_success_at"),
        )
    )


def tenant_freshness(
    tenants: DataFrame,
    request_log: DataFrame,
    clean_objects: DataFrame,
    run_ts: datetime,
    stale_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return each tenant's latest upload, trigger and clean file timestamps, with a staleness flag."""
    latest_activity = (
        validate_ingest_requests(request_log)
        .groupBy(col("s3").alias("client_id"))
        .agg(
            expr("max(IF(stored, uploaded_at, NULL)) AS last_upload_at"),
            expr("max(IF(starts_workflow, received_at, NULL)) AS last_trigger_at"),
        )
    )
    files_by_folder = select_clean_files(clean_objects).groupBy("tenant_folder")
    is_stale = coalesce(
        col("last_trigger_at") < timestamp_ntz_literal(run_ts - stale_after), lit(True)
    )
    return (
        tenants.withColumn("tenant_folder", keys.tenant_folder(col("client_id")))
        .join(latest_activity, "client_id", "left")
        .join(
            files_by_folder.agg(F.max("last_modified").alias("last_clean_at")),
            "tenant_folder",
            "left",
        )
        .withColumn("stale", is_stale)
        .select(
            "client_id", "last_upload_at", "last_trigger_at", "last_clean_at", "stale"
        )
    )
