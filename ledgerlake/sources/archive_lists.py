"""Track the files in each hourly raw snapshot, including when only changed files were archived."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, explode, expr, lead, lit

from ledgerlake.sources.filesystem import INTERNAL_FOLDER
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.store import Store

_ARCHIVE_LISTS_PREFIX = f"{INTERNAL_FOLDER}archived/"
_SCHEMA = "client_id string, file_name string, snapshot_hour string"
_HOUR = ["client_id", "snapshot_hour"]


def record_archived_files(raw: Store, landed: Manifest, snapshot_hour: str) -> None:
    """Record each tenant's full file list for a snapshot hour. Each write uses a unique folder."""
    if landed.count:
        file_list = landed.files.select(
            "client_id", "file_name", lit(snapshot_hour).alias("snapshot_hour")
        )
        file_list.write.parquet(
            raw.tree.uri(f"{_ARCHIVE_LISTS_PREFIX}{uuid.uuid4().hex}/")
        )


def reconstruct_snapshots(raw: Store, archived_files: DataFrame) -> DataFrame:
    """Return the latest copy of each file as of every tenant and hour in ``archived_files``.

    If a file list was recorded for the hour, files missing from it are not carried forward.
    """
    snapshot_hours = archived_files.groupBy("client_id").agg(
        collect_set("snapshot_hour").alias("hours")
    )
    file_window = Window.partitionBy("client_id", "file_name").orderBy("snapshot_hour")
    valid_hours_expr = "filter(hours, hour -> hour >= copied AND (replaced IS NULL OR hour < replaced))"
    forward_filled = (
        archived_files.withColumn("replaced", lead("snapshot_hour").over(file_window))
        .withColumnRenamed("snapshot_hour", "copied")
        .join(snapshot_hours, "client_id")
        .withColumn("snapshot_hour", explode(expr(valid_hours_expr)))
    )
    file_lists = raw.read_parquet(_ARCHIVE_LISTS_PREFIX, _SCHEMA).distinct()
    recorded_hours = (
        file_lists.select(*_HOUR).distinct().withColumn("recorded", lit(True))
    )
    return (
        forward_filled.join(recorded_hours, _HOUR, "left")
        .join(file_lists.withColumn("named", lit(True)), [*_HOUR, "file_name"], "left")
        .where("copied = snapshot_hour OR named OR recorded IS NULL")
        .select(*archived_files.columns)
    )
