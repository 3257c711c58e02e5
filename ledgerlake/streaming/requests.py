"""Stream the upload request log to trigger workflows, aggregate traffic and track open batches."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    make_dt_interval,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.text import timestamp_ntz_literal
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.requests import (
    STATUS_ACCEPTED,
    UPLOAD_EXPIRY_SECONDS,
    REQUEST_ORDER,
    REQUEST_SCHEMA,
    get_accepted_requests,
    validate_ingest_requests,
)
from ledgerlake.operators.routing import BATCH_KEY
from ledgerlake.plans.triggers import TenantJob, TriggerLog
from ledgerlake.scratch import literal_frame, materialize
from ledgerlake.sources.filesystem import INTERNAL_FOLDER
from ledgerlake.sources.store import Store
from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.streaming import micro_batches


def process_completed_batches(
    requests: DataFrame,
    job: TenantJob,
    trigger_log: TriggerLog,
    drive: Store,
    checkpoint: str,
    tenants: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``job`` for a tenant whenever a request closes one of its batches.

    Triggers in the same micro-batch share a run. Rejected and unflagged requests do not trigger
    one. Incomplete exports are retried at stream startup and on every subsequent micro-batch.
    """
    trigger_log.serve(
        literal_frame(drive.spark, [], REQUEST_SCHEMA), job, drive, tenants
    )
    return micro_batches.start(
        requests,
        lambda batch, _: trigger_log.serve(batch, job, drive, tenants),
        checkpoint,
        every,
    )


class HourlyIngestHealth:
    """Counts requests, rejections, triggers, failed uploads and stored bytes per tenant and hour.

    Each request is counted once, in its event-time hour, even if it arrives late or is duplicated.
    No streaming state is needed: requests are appended to a table partitioned by day, and the hours
    affected by a micro-batch are recomputed from their partitions.
    """

    _HOUR = ["client_id", "hour_start"]
    _SEEN = f"{INTERNAL_FOLDER}hourly_requests/"

    def __init__(self, store: Store):
        schema = (
            "client_id string, hour_start timestamp_ntz, requests bigint, rejected bigint, "
            "triggers bigint, failed_uploads bigint, stored_bytes bigint"
        )
        self._store = store
        self._table = StoredTable(store, "hourly_ingest_health", schema, self._HOUR)

    def start(
        self, requests: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        return micro_batches.start(requests, self.write, checkpoint, every)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        day = col("received_at").cast("date")
        hour = day.cast("timestamp_ntz") + make_dt_interval(hours=F.hour("received_at"))
        incoming_df = validate_ingest_requests(batch).select(
            "request_id",
            "client_id",
            *("status_code", "starts_workflow", "stored", "upload_bytes"),
            hour.alias("hour_start"),
            unix_date(day).alias("day"),
        )
        hours = incoming_df.select(*self._HOUR, "day").distinct()
        affected_hours = LookupTable.of(
            hours, self._HOUR, days=collect_set("day").cast("string")
        )
        if not affected_hours.totals["rows"]:
            return
        writer = incoming_df.hint("rebalance", "day").write.partitionBy("day")
        writer.parquet(self._store.tree.uri(self._SEEN), "append")

        days = json.loads(affected_hours.totals["days"])
        partition_paths = [
            self._store.pattern(f"{self._SEEN}day={epoch_day}/") for epoch_day in days
        ]
        history_df = self._store.spark.read.schema(
            incoming_df.drop("day").schema
        ).parquet(*partition_paths)
        is_accepted = col("status_code") == STATUS_ACCEPTED
        self._table.upsert(
            affected_hours.join(history_df, "left_semi")
            .distinct()
            .groupBy(*self._HOUR)
            .agg(
                count("*").alias("requests"),
                count_if(~is_accepted).alias("rejected"),
                count_if("starts_workflow").alias("triggers"),
                count_if(is_accepted & ~col("stored")).alias("failed_uploads"),
                expr(
                    "coalesce(sum(IF(stored, upload_bytes, NULL)), 0) AS stored_bytes"
                ),
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()


class OpenBatches:
    """Tracks upload batches that are still waiting for their last file.

    A late trigger closes only the requests that precede it, so every open request must be retained.
    Open requests and each source's latest trigger are kept in a stored table. Per-key streaming
    state would cause skew, collecting all requests of a source that never closes in one task.
    """

    def __init__(self, store: Store):
        schema = (
            "request_id bigint, received_at timestamp_ntz, client_id string, source_system string, "
            "starts_workflow boolean, closed boolean"
        )
        key_columns = [*BATCH_KEY, "request_id"]
        self._requests = StoredTable(
            store, "open_requests", schema, key_columns, removed_by="closed"
        )

    def start(
        self, requests: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        return micro_batches.start(requests, self.write, checkpoint, every)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert new open requests and write tombstones for those that are now closed."""
        incoming_df = materialize(get_accepted_requests(batch, "starts_workflow"))
        affected_keys = LookupTable.of(
            incoming_df.select(*BATCH_KEY).distinct(), BATCH_KEY
        )
        existing_df = affected_keys.join(self._requests.read(), "left_semi").select(
            *incoming_df.columns
        )
        combined_df = materialize(
            incoming_df.withColumn("is_new", lit(True)).union(
                existing_df.withColumn("_", lit(False))
            )
        )
        sort_key = struct(*REQUEST_ORDER)
        triggers = combined_df.where("starts_workflow").groupBy(*BATCH_KEY)
        last_triggers = LookupTable.of(
            triggers.agg(F.max(sort_key).alias("last_trigger")), BATCH_KEY
        )
        is_closed = (sort_key < col("last_trigger")).eqNullSafe(True)
        changes_df = (
            last_triggers.join(combined_df)
            .withColumn("closed", is_closed)
            .where("closed != is_new")
        )
        self._requests.upsert(changes_df)

    def read(self, as_of: datetime) -> DataFrame:
        """Return one row per open batch, marked ``stalled`` if its last upload window expired."""
        expiry_cutoff = timestamp_ntz_literal(
            as_of - timedelta(seconds=UPLOAD_EXPIRY_SECONDS)
        )
        return (
            self._requests.read()
            .where("NOT starts_workflow")
            .groupBy(*BATCH_KEY)
            .agg(
                count("*").alias("open_requests"),
                F.min("received_at").alias("opened_at"),
                F.max("received_at").alias("last_seen_at"),
            )
            .withColumn("stalled", col("last_seen_at") < expiry_cutoff)
        )
