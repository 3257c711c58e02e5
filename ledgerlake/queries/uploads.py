"""Queries for file uploads and the ingest request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.requests import route_landing_keys, validate_ingest_requests
from ledgerlake.plans.upload import land_files, build_upload_report
from ledgerlake.queries.sql_parts import FILES, OUTBOX, REQUESTS
from ledgerlake.queries.tables import RUN_TIME, TableFolder, read_table
from ledgerlake.reports import uploads
from ledgerlake.sources.store import WorkingCopy

_BATCHED_REQUESTS = f"""(
    SELECT *, 1 + count(*) FILTER (is_trigger) OVER (
               PARTITION BY client_id, source_system ORDER BY received_at, request_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS batch_no
    FROM {REQUESTS} WHERE accepted)"""


def upload_outbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload all pending outbox files to the landing zone and report each file's outcome."""
    tables = TableFolder(spark, data_dir)
    outbox = tables.outbox()
    raw_store = WorkingCopy(spark)
    return build_upload_report(
        land_files(outbox, raw_store, RUN_TIME, tables.gateway), outbox, raw_store
    )


UPLOAD_OUTBOX_FILES_SQL = f"""
    SELECT client_id, source_system, file_name, file_no, total_files,
           file_no = total_files AS last_file, landing_key, outcome,
           IF(outcome = 'landed', md5(body), NULL) AS landed_md5,
           outcome <> 'landed' AS still_in_outbox
    FROM {OUTBOX}
"""


def route_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload request's status, landing key and whether it triggers a workflow run."""
    requests = validate_ingest_requests(read_table(spark, data_dir, "ingest_requests"))
    routed = route_landing_keys(requests).select(
        "request_id",
        "client_id",
        "source_system",
        "status_code",
        "landing_key",
        "starts_workflow",
        "unsafe_path",
    )
    return routed.distinct()


ROUTE_INGEST_REQUESTS_SQL = f"""
    SELECT request_id, client_id, source_system, IF(accepted, 200, 400) AS status_code,
           IF(accepted, client_id || '/raw_data/' || source_system || '/' || file_name, NULL)
               AS landing_key,
           is_trigger AS starts_workflow,
           coalesce(list_contains(string_split(landing_key, '/'), '..'), false) AS unsafe_path
    FROM {REQUESTS}
"""


def assemble_upload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct upload batches from the last-file flags."""
    return uploads.assemble_upload_batches(
        read_table(spark, data_dir, "ingest_requests")
    )


ASSEMBLE_UPLOAD_BATCHES_SQL = f"""
    SELECT client_id, source_system, batch_no, min(received_at) AS started_at,
           max(received_at) AS ended_at, count(*) AS request_count,
           count(DISTINCT file_name) AS distinct_files, count(*) FILTER (is_stored) AS stored_count,
           bool_or(is_trigger) AS closed
    FROM {_BATCHED_REQUESTS} GROUP BY ALL
"""


def premature_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workflow runs that were triggered on an incomplete batch."""
    return uploads.premature_triggers(read_table(spark, data_dir, "ingest_requests"))


PREMATURE_TRIGGERS_SQL = f"""
    WITH batched AS {_BATCHED_REQUESTS}
    SELECT t.request_id, client_id, source_system, t.received_at,
           count(*) FILTER (NOT r.is_stored) AS failed_uploads,
           count(*) FILTER (r.is_stored AND NOT r.is_trigger
               AND (r.uploaded_at IS NULL OR r.uploaded_at > t.received_at)) AS pending_uploads,
           max(r.uploaded_at) FILTER (r.is_stored) AS settled_at
    FROM batched t JOIN batched r USING (client_id, source_system, batch_no)
    WHERE t.is_trigger GROUP BY ALL HAVING failed_uploads + pending_uploads > 0
"""


def unrecovered_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose latest upload attempt failed."""
    return uploads.unrecovered_uploads(read_table(spark, data_dir, "ingest_requests"))


UNRECOVERED_UPLOADS_SQL = f"""
    SELECT client_id, source_system, file_name, count(*) FILTER (NOT made_good) AS failed_tries,
           min(received_at) FILTER (NOT made_good) AS failing_since,
           last(upload_status ORDER BY received_at, request_id) AS last_status,
           max(received_at) FILTER (is_stored) AS last_success_at
    FROM (SELECT *, bool_or(is_stored) OVER (PARTITION BY client_id, source_system, file_name
                                             ORDER BY received_at DESC, request_id DESC)
                                                 AS made_good
          FROM {REQUESTS} WHERE accepted)
    GROUP BY ALL HAVING failed_tries > 0
"""


def tenant_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tenant's latest activity and whether its data is stale."""
    tables = TableFolder(spark, data_dir)
    requests = tables.table("ingest_requests")
    clean_objects = tables.inventory("clean_objects")
    return uploads.tenant_freshness(
        tables.table("tenants"), requests, clean_objects, RUN_TIME
    )


TENANT_FRESHNESS_SQL = f"""
    WITH requests AS {REQUESTS}
    SELECT *, coalesce(last_trigger_at < TIMESTAMP '2023-12-26 15:04:05', true) AS stale
    FROM (SELECT client_id,
                 (SELECT max(uploaded_at) FROM requests WHERE s3 = t.client_id AND is_stored)
                     AS last_upload_at,
                 (SELECT max(received_at) FROM requests WHERE s3 = t.client_id AND is_trigger)
                     AS last_trigger_at,
                 (SELECT max(last_modified) FROM {FILES}
                  WHERE zone_name = 'clean' AND tenant_folder = lower(t.client_id)) AS last_clean_at
          FROM tenants t)
"""
