"""Expire old snapshots from raw and clean history."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from ledgerlake.concurrency import run_concurrently
from ledgerlake.functions import keys
from ledgerlake.functions.text import HOUR_STAMP_PATTERN, hour_stamp
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.routing import classify_files_by_zone
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.store import Store
from ledgerlake.sources.zones import list_zones

DEFAULT_RETENTION = timedelta(days=30)

_SNAPSHOT_KEY_COLUMNS = ["zone_name", "tenant_folder", "snapshot_hour"]


def _list_archived_files(store: Store, zone: str) -> Manifest:
    """List the files under hour folders. Other files in a history zone are never expired."""
    listing = list_zones(store, None, zone)
    hour = regexp_extract("object_key", f"^[^/]*/[^/]*/({HOUR_STAMP_PATTERN})/", 1)
    files = classify_files_by_zone(
        listing.files, "raw" if zone in keys.RAW_ZONES else "clean"
    )
    return listing.with_files(
        files.withColumn("snapshot_hour", hour).where("snapshot_hour != ''")
    )


def _expire_zone(store: Store, zone: str, oldest_kept: str) -> DataFrame:
    archived = _list_archived_files(store, zone)
    hour = col("snapshot_hour")
    latest_hour = F.max(hour).over(Window.partitionBy("tenant_folder"))
    snapshots = LookupTable.of(
        archived.files.groupBy(*_SNAPSHOT_KEY_COLUMNS)
        .agg(count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
        .withColumn("expired", (hour < oldest_kept) & (hour < latest_hour)),
        _SNAPSHOT_KEY_COLUMNS,
    )
    expired = snapshots.transform(lambda df: df.where("expired"))
    store.retire(archived.with_files(expired.join(archived.files, "left_semi")))

    remaining = _list_archived_files(store, zone).files.groupBy(*_SNAPSHOT_KEY_COLUMNS)
    remaining = remaining.agg(count("*").alias("files_left"))
    return snapshots.table.join(remaining, _SNAPSHOT_KEY_COLUMNS, "left").fillna(
        0, "files_left"
    )


def expire_history(
    raw: Store, clean: Store, run_ts: datetime, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Retire snapshots older than ``retention``, always keeping each tenant's latest per zone.

    Age is derived from the hour in the key, so a rerun selects the same snapshots. Returns one row
    per snapshot with its size before the run, an ``expired`` flag and a ``files_left`` count.
    """
    expire = partial(_expire_zone, oldest_kept=hour_stamp(run_ts - retention))
    raw_report, clean_report = run_concurrently(
        raw.spark,
        lambda: expire(raw, keys.RAW_HISTORY),
        lambda: expire(clean, keys.CLEAN_HISTORY),
    )
    return raw_report.unionByName(clean_report)
