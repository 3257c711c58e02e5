"""Trigger a tenant's job when a request completes a batch, and log the processed triggers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ledgerlake.functions import keys
from ledgerlake.operators.requests import validate_ingest_requests
from ledgerlake.scratch import materialize, materialize_with_metrics
from ledgerlake.sources.datasets import PARQUET
from ledgerlake.sources.manifest import for_each_file
from ledgerlake.sources.store import Store
from ledgerlake.sources.stored_table import StoredTable

# Processes and exports the tenants in a DataFrame of ``client_id`` and ``export_root``, and
# returns any undelivered files. It may be retried, so it must be idempotent.
TenantJob = Callable[[DataFrame], DataFrame | None]

_TRIGGER_COLUMNS = ["request_id", "client_id", "received_at"]
_SCHEMA = (
    "request_id bigint, client_id string, received_at timestamp_ntz, exported_rows bigint, "
    "complete boolean"
)


def _with_export_roots(
    pending_tenants: DataFrame, tenants: DataFrame | None
) -> DataFrame:
    """Add each tenant's registered ``export_root``, defaulting to ``tenants/{client_id}``."""
    default_root = keys.join("tenants", col("client_id"))
    if tenants is None:
        return pending_tenants.withColumn("export_root", default_root)
    joined = pending_tenants.join(
        tenants.select("client_id", "export_root"), "client_id", "left"
    )
    return joined.withColumn("export_root", coalesce("export_root", default_root))


def count_exported_rows(drive: Store, tenants: DataFrame) -> DataFrame:
    """Sum the Parquet footer row counts as ``exported_rows`` per tenant with files on the drive."""
    folder = keys.join(col("export_root"), "")
    listing = drive.list_files(tenants.select(folder), recursive=False)
    tenant_prefixes = tenants.select(
        "client_id", keys.tenant_file_prefix(folder, col("client_id")).alias("prefix")
    )
    files = listing.files.withColumn(
        "prefix", keys.extract_tenant_prefix(col("object_key"))
    )
    files = listing.with_files(files.join(tenant_prefixes, "prefix")).spread(
        "object_key"
    )
    tree = drive.tree
    row_counts = for_each_file(
        files,
        lambda key: (PARQUET.row_count(tree, key),),
        ["object_key"],
        "row_count bigint",
    )
    return row_counts.groupBy("client_id").agg(
        F.sum("row_count").alias("exported_rows")
    )


class TriggerLog:
    """Log of processed triggers, each with its tenant's exported row count after the job."""

    def __init__(self, store: Store):
        self._triggers = StoredTable(
            store, "served_triggers", _SCHEMA, _TRIGGER_COLUMNS
        )

    def read(self) -> DataFrame:
        return self._triggers.read().where("complete IS NOT FALSE").drop("complete")

    def serve(
        self,
        requests: DataFrame,
        job: TenantJob,
        drive: Store,
        tenants: DataFrame | None = None,
    ) -> None:
        """Run ``job`` once for all tenants that have an unprocessed trigger in ``requests``.

        Triggers are upserted by id only after the job, so a crash loses none and a replay creates
        no duplicates. A tenant whose export was not ``complete`` is retried on the next call.
        ``tenants`` optionally provides the ``export_root`` of registered tenants.
        """
        triggers = (
            validate_ingest_requests(requests)
            .where("starts_workflow")
            .select(*_TRIGGER_COLUMNS)
        )
        if self._triggers.notes.get("unfinished"):
            triggers = triggers.union(
                self._triggers.read().where("NOT complete").select(*_TRIGGER_COLUMNS)
            )
        triggers, metrics = materialize_with_metrics(
            triggers.distinct(), oldest=F.min("received_at").cast("string")
        )
        if metrics["oldest"] is None:
            return
        # A replayed request keeps its timestamp, so older log entries can be skipped.
        is_recent = col("received_at") >= lit(metrics["oldest"]).cast("timestamp_ntz")
        unprocessed, metrics = materialize_with_metrics(
            triggers.join(self.read().where(is_recent), _TRIGGER_COLUMNS, "left_anti"),
            count=count("*"),
        )
        if not metrics["count"]:
            return
        pending_tenants = materialize(
            _with_export_roots(unprocessed.select("client_id").distinct(), tenants)
        )
        failed_tenants = (
            (job(pending_tenants) or pending_tenants.limit(0))
            .selectExpr("client_id", "false AS complete")
            .distinct()
        )
        processed = unprocessed.join(
            count_exported_rows(drive, pending_tenants), "client_id", "left"
        )
        processed = processed.join(failed_tenants, "client_id", "left")
        self._triggers.upsert(
            processed.fillna({"exported_rows": 0, "complete": True}),
            unfinished=not failed_tenants.isEmpty(),
        )
