"""Validation rules for upload requests, for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, lit, split, when

from ledgerlake.functions import keys

# Upload protocol constants: defaults for missing parameters, the end-of-batch flag, HTTP status
# codes for requests and uploads, and the expiry time of an upload authorization.
MISSING_CLIENT_ID = "CLIENT_ID_MISSING"
DEFAULT_SOURCE = "DEFAULT_SOURCE"
LAST_FILE_FLAG = "True"
STATUS_ACCEPTED = 200
STATUS_REJECTED = 400
STATUS_STORED = 204
UPLOAD_EXPIRY_SECONDS = 300

# Request log schema. ``s3`` is the tenant and ``gestionale`` is the source system.
REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, s3 string, gestionale string, "
    "file_name string, last_file string, upload_status int, uploaded_at timestamp_ntz, "
    "upload_bytes bigint"
)
REQUEST_ORDER = ("received_at", "request_id")


def validate_ingest_requests(requests_df: DataFrame) -> DataFrame:
    """Add ``client_id``, ``source_system``, ``status_code``, ``starts_workflow`` and ``stored``.

    Defaults apply only to null parameters; empty strings are preserved. A request without a file
    name is rejected. A batch ends only on an accepted request whose ``last_file`` exactly matches
    ``LAST_FILE_FLAG``.
    """
    is_accepted = coalesce(col("file_name") != "", lit(False))
    return requests_df.withColumns(
        {
            "client_id": coalesce("s3", lit(MISSING_CLIENT_ID)),
            "source_system": coalesce("gestionale", lit(DEFAULT_SOURCE)),
            "status_code": when(is_accepted, STATUS_ACCEPTED).otherwise(
                STATUS_REJECTED
            ),
            "starts_workflow": is_accepted
            & col("last_file").eqNullSafe(LAST_FILE_FLAG),
            "stored": is_accepted & col("upload_status").eqNullSafe(STATUS_STORED),
        }
    )


def get_accepted_requests(requests_df: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated accepted requests with their id, time, tenant, source and ``columns``."""
    accepted_df = validate_ingest_requests(requests_df).where(
        col("status_code") == STATUS_ACCEPTED
    )
    key_cols = ("request_id", "received_at", "client_id", "source_system")
    return accepted_df.select(*key_cols, *columns).distinct()


def route_landing_keys(validated_df: DataFrame) -> DataFrame:
    """Add ``landing_key`` for accepted requests and flag ``..`` segments as ``unsafe_path``."""
    key = keys.landing_key(col("client_id"), col("source_system"), col("file_name"))
    routed_df = validated_df.withColumn(
        "landing_key", when(col("status_code") == STATUS_ACCEPTED, key)
    )
    has_path_traversal = array_contains(split("landing_key", "/"), "..")
    return routed_df.withColumn("unsafe_path", coalesce(has_path_traversal, lit(False)))
