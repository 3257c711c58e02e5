"""Stage files into their table folders as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions import keys
from ledgerlake.operators.routing import landed_files
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.store import Store
from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.sources.transfer import copy_files
from ledgerlake.streaming import micro_batches


class StagedFiles:
    """Stages the latest upload per catalog key. Late events for older uploads have no effect.

    The streaming state holds one key and timestamp per staged file, never the file's content.
    """

    def __init__(self, raw: Store):
        schema = (
            "catalog_key string, client_id string, object_key string, "
            "last_modified timestamp_ntz, size_bytes bigint"
        )
        self._raw = raw
        self._table = StoredTable(raw, "staged_files", schema, ["catalog_key"])

    def start(
        self, file_events: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the staging query.

        ``file_events`` must have ``object_key``, ``last_modified`` and ``size_bytes`` columns.
        """
        catalog_key = keys.catalog_key(col("client_id"), col("file_name"))
        upload = struct("last_modified", "object_key", "client_id", "size_bytes")
        latest_uploads = (
            landed_files(file_events)
            .groupBy(catalog_key.alias("catalog_key"))
            .agg(F.max(upload).alias("newest"))
            .select("catalog_key", "newest.*")
        )
        return micro_batches.start(latest_uploads, self.write, checkpoint, every)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        manifest = Manifest.of(batch.withColumn("dest_key", col("catalog_key")))
        copy_files(manifest, self._raw, self._raw)
        self._table.upsert(manifest.files)

    def read(self) -> DataFrame:
        """Return the mapping from each ``catalog_key`` to the landed file it was copied from."""
        return self._table.read()
