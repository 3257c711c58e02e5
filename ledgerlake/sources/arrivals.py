"""The raw store's log of landed files, used to trigger workflow runs."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from ledgerlake.functions.text import timestamp_ntz_literal
from ledgerlake.operators.requests import LAST_FILE_FLAG, REQUEST_SCHEMA, STATUS_STORED
from ledgerlake.sources.filesystem import INTERNAL_FOLDER
from ledgerlake.sources.store import Store

_ARRIVALS_PREFIX = f"{INTERNAL_FOLDER}arrivals/"


class ArrivalLog:
    """An append-only table with the same schema as the upload request log."""

    def __init__(self, raw: Store):
        self._raw = raw

    def append(self, files: DataFrame, run_ts: datetime) -> None:
        """Log landed files, identified by ``client_id``, ``source_system`` and ``file_name``.

        ``closes_batch`` maps to the last-file flag. Request ids are content hashes, so a rerun
        appends exact duplicates, which all request log readers deduplicate.
        """
        entries = files.select(
            timestamp_ntz_literal(run_ts).alias("received_at"),
            col("client_id").alias("s3"),
            col("source_system").alias("gestionale"),
            "file_name",
            when(col("closes_batch"), LAST_FILE_FLAG)
            .otherwise("False")
            .alias("last_file"),
            lit(STATUS_STORED).alias("upload_status"),
            timestamp_ntz_literal(run_ts).alias("uploaded_at"),
            col("size_bytes").alias("upload_bytes"),
        )
        entries_with_id = entries.select(
            xxhash64(*entries.columns).alias("request_id"), "*"
        )
        # Write to a unique folder so that concurrent uploaders don't conflict.
        entries_with_id.write.parquet(
            self._raw.tree.uri(f"{_ARRIVALS_PREFIX}{uuid.uuid4().hex}/")
        )

    def read(self) -> DataFrame:
        return self._raw.read_parquet(_ARRIVALS_PREFIX, REQUEST_SCHEMA)

    def stream(self) -> DataFrame:
        self._raw.tree.make_folder(_ARRIVALS_PREFIX)
        reader = self._raw.spark.readStream.schema(REQUEST_SCHEMA)
        return reader.parquet(
            self._raw.pattern(_ARRIVALS_PREFIX), recursiveFileLookup=True
        )
