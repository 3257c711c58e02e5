"""Classify files and derive their destinations using only their object keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, size, split, when

from ledgerlake.functions import keys
from ledgerlake.functions.text import hour_stamp
from ledgerlake.operators.sequences import with_running_aggregate

BATCH_KEY = ("client_id", "source_system")


def drop_folder_markers(objects_df: DataFrame) -> DataFrame:
    """Drop folder markers, which object stores list as empty objects with a key ending in ``/``."""
    return objects_df.where(~col("object_key").endswith("/"))


def derive_table_names(files_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and the ``table_name`` that the file belongs to."""
    named_df = files_df.withColumn("file_name", keys.file_name(col("object_key")))
    return named_df.withColumn("table_name", keys.table_name(col("file_name")))


def select_raw_zone_files(objects_df: DataFrame, zone: str) -> DataFrame:
    """Return the files in a raw store zone, with ``client_id``, ``file_name`` and ``table_name``."""
    key = col("object_key")
    files_df = drop_folder_markers(objects_df).where(keys.is_in_zone(key, zone))
    return derive_table_names(files_df.withColumn("client_id", keys.segment(key, 1)))


def landed_files(objects_df: DataFrame) -> DataFrame:
    return select_raw_zone_files(objects_df, keys.LANDING)


def select_archived_files(objects_df: DataFrame) -> DataFrame:
    """Return the files directly under an hourly raw history folder, with their ``snapshot_hour``."""
    key = col("object_key")
    files_df = select_raw_zone_files(objects_df, keys.RAW_HISTORY).where(
        size(split(key, "/")) == 4
    )
    return files_df.withColumn("snapshot_hour", keys.segment(key, 3))


def select_clean_files(objects_df: DataFrame) -> DataFrame:
    """Return the files in the clean zone, with their ``tenant_folder`` and ``file_name``."""
    key = col("object_key")
    files_df = drop_folder_markers(objects_df).where(keys.is_in_zone(key, keys.CLEAN))
    return files_df.withColumns(
        {"tenant_folder": keys.segment(key, 2), "file_name": keys.file_name(key)}
    )


def classify_files_by_zone(objects_df: DataFrame, store: str) -> DataFrame:
    """Add ``store``, ``zone_name``, ``tenant_folder`` and ``file_name`` to each file.

    ``store`` is ``raw`` or ``clean``. Keys that match no zone are classified as ``other`` and get
    an empty tenant folder.
    """
    key = col("object_key")
    zones, tenant_segment = {
        "raw": (keys.RAW_ZONES, 1),
        "clean": (keys.CLEAN_ZONES, 2),
    }[store]
    zone = coalesce(
        *(when(keys.is_in_zone(key, folder), name) for folder, name in zones.items())
    )
    return drop_folder_markers(objects_df).withColumns(
        {
            "store": lit(store),
            "zone_name": coalesce(zone, lit("other")),
            "tenant_folder": when(zone.isNull(), "").otherwise(
                keys.segment(key, tenant_segment)
            ),
            "file_name": keys.file_name(key),
        }
    )


def route_raw_keys(landed_df: DataFrame, run_ts: datetime) -> DataFrame:
    """Add each landed file's ``history_key`` and ``catalog_key``. Only its base name is kept."""
    client_id = col("client_id")
    file_name = col("file_name")
    return landed_df.withColumns(
        {
            "history_key": keys.raw_history_key(
                client_id, hour_stamp(run_ts), file_name
            ),
            "catalog_key": keys.catalog_key(client_id, file_name),
        }
    )


def route_clean_keys(
    files_df: DataFrame, tenants_df: DataFrame, run_ts: datetime
) -> DataFrame:
    """Join clean files to tenants on ``tenant_folder`` and add ``export_key`` and ``history_key``.

    Tenants that share a folder each get a row for every file in it.
    """
    client_id = col("client_id")
    file_name = col("file_name")
    tenant_folders_df = tenants_df.select(
        "client_id", "export_root", keys.tenant_folder(client_id).alias("tenant_folder")
    )
    return (
        files_df.join(tenant_folders_df, "tenant_folder")
        .withColumns(
            {
                "export_key": keys.join(col("export_root"), file_name),
                "history_key": keys.clean_history_key(
                    client_id, hour_stamp(run_ts), file_name
                ),
            }
        )
        .drop("export_root")
    )


def flag_last_file(
    files_df: DataFrame,
    by: Sequence[str] = BATCH_KEY,
    order_by: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Add ``file_no``, ``total_files`` and a ``last_file`` flag within each batch."""
    numbered_df = with_running_aggregate(
        files_df, by, order_by, "sum", lit(1), "file_no", "total_files"
    )
    return numbered_df.withColumn("last_file", col("file_no") == col("total_files"))


def count_files_per_batch(
    files_df: DataFrame, by: Sequence[str] = BATCH_KEY
) -> DataFrame:
    return files_df.groupBy(*by).agg(count("*").alias("file_count"))
