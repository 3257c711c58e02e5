"""Inventory reports for the raw and clean stores.

The reports take file listings with ``object_key``, ``size_bytes`` and ``last_modified``, either
from ``Store.list_files`` or from the store's inventory table. Reports that compare file contents
also require a ``checksum`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    max_by,
    struct,
    when,
)

from ledgerlake.concurrency import run_concurrently
from ledgerlake.functions import keys
from ledgerlake.operators.routing import (
    drop_folder_markers,
    landed_files,
    classify_files_by_zone,
    select_raw_zone_files,
)
from ledgerlake.sources.store import Store

_FOLDER_KEY_COLUMNS = ["zone_name", "tenant_folder"]


def build_file_inventory(raw_objects: DataFrame, clean_objects: DataFrame) -> DataFrame:
    """Union both stores' listings, adding each file's store, zone, tenant folder and name."""
    return classify_files_by_zone(raw_objects, "raw").unionByName(
        classify_files_by_zone(clean_objects, "clean")
    )


def build_lake_manifest(raw_store: Store, clean_store: Store) -> DataFrame:
    """Run ``build_file_inventory`` on current store listings, reading each file for its MD5."""

    def list_with_md5(store: Store) -> DataFrame:
        return store.with_md5(
            store.list_files().spread("object_key"), checksum="object_key"
        )

    return build_file_inventory(
        *run_concurrently(
            raw_store.spark,
            lambda: list_with_md5(raw_store),
            lambda: list_with_md5(clean_store),
        )
    )


def landing_file_counts(raw_objects: DataFrame, tenants: DataFrame) -> DataFrame:
    """Count landing zone files and bytes for each tenant that is registered or has landed files."""
    landing_stats = (
        landed_files(raw_objects)
        .groupBy("client_id")
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("last_modified").alias("newest_at"),
        )
    )
    registered = tenants.select("client_id", lit(True).alias("registered"))
    return registered.join(landing_stats, "client_id", "full").fillna(
        {"registered": False, "file_count": 0, "total_bytes": 0}
    )


def lake_storage_usage(files: DataFrame) -> DataFrame:
    """Sum total and deduplicated bytes per zone and tenant folder from ``build_file_inventory``."""
    checksum_stats = files.groupBy(*_FOLDER_KEY_COLUMNS, "checksum", "size_bytes").agg(
        count("*").alias("copies"),
        F.min("last_modified").alias("oldest_at"),
        F.max("last_modified").alias("newest_at"),
    )
    return checksum_stats.groupBy(*_FOLDER_KEY_COLUMNS).agg(
        F.sum("copies").alias("file_count"),
        F.sum(col("copies") * col("size_bytes")).alias("total_bytes"),
        F.sum("size_bytes").alias("distinct_bytes"),
        F.min("oldest_at").alias("oldest_at"),
        F.max("newest_at").alias("newest_at"),
    )


def destination_collisions(files: DataFrame) -> DataFrame:
    """Find landed or clean files that share a name and therefore a destination.

    ``files`` is the output of ``build_file_inventory``. ``lost_bytes`` is the total size of the
    files whose content differs from the one that would be kept.
    """
    checksum_stats = (
        files.where(col("zone_name").isin("landing", "clean"))
        .groupBy(*_FOLDER_KEY_COLUMNS, "file_name", "checksum")
        .agg(
            count("*").alias("copies"),
            F.sum("size_bytes").alias("bytes"),
            F.max("object_key").alias("object_key"),
        )
    )
    return (
        checksum_stats.groupBy(*_FOLDER_KEY_COLUMNS, "file_name")
        .agg(
            F.sum("copies").alias("file_count"),
            count("*").alias("distinct_bodies"),
            F.max("object_key").alias("winner_key"),
            (F.sum("bytes") - max_by("bytes", "object_key")).alias("lost_bytes"),
        )
        .where("file_count > 1")
    )


def staging_drift(raw_objects: DataFrame) -> DataFrame:
    """Find drift between the table folders and landing zone that would make jobs read stale data.

    A ``catalog_key`` is reported as ``missing``, ``outdated``, or ``surplus`` (no landed file).
    """
    expected = (
        landed_files(raw_objects)
        .withColumn("catalog_key", keys.catalog_key(col("client_id"), col("file_name")))
        .groupBy("client_id", "catalog_key")
        .agg(F.max(struct("object_key", "checksum")).alias("landed"))
    )
    staged = select_raw_zone_files(raw_objects, keys.STAGING)
    staged = staged.selectExpr("client_id", "object_key AS catalog_key", "checksum")
    finding = (
        when(col("landed").isNull(), "surplus")
        .when(col("checksum").isNull(), "missing")
        .otherwise("outdated")
    )
    return (
        expected.join(staged, ["client_id", "catalog_key"], "full")
        .where("NOT checksum <=> landed.checksum")
        .select(
            "client_id", "catalog_key", "landed.object_key", finding.alias("finding")
        )
    )


def tenant_isolation_audit(clean_objects: DataFrame, tenants: DataFrame) -> DataFrame:
    """Find files that a prefix-based export would expose to the wrong tenant.

    ``prefix_overlap`` means the tenant's folder name is a prefix of another folder's name.
    ``shared_folder`` means another tenant uses the same folder. Keys are truncated to each
    distinct prefix length so that the prefix match can run as an equi-join.
    """
    key = col("object_key")
    tenant_prefixes = tenants.select(
        "client_id",
        keys.join(keys.CLEAN, keys.tenant_folder(col("client_id"))).alias("prefix"),
    )
    prefix_lengths = tenant_prefixes.select(collect_set(length("prefix"))).scalar()
    key_prefixes = (
        drop_folder_markers(clean_objects)
        .where(key.startswith(f"{keys.CLEAN}/"))
        .withColumn("lengths", prefix_lengths)
        .select(key, "size_bytes", explode("lengths").alias("length"))
        .where(col("length") <= length(key))
        .withColumn("prefix", left(key, "length"))
    )
    prefix_owners = tenant_prefixes.withColumn(
        "owners", count("*").over(Window.partitionBy("prefix"))
    )
    in_own_folder = key.startswith(concat("prefix", lit("/")))
    reason = when(~in_own_folder, "prefix_overlap").when(
        col("owners") > 1, "shared_folder"
    )
    return (
        key_prefixes.join(prefix_owners, "prefix")
        .select("client_id", key, reason.alias("reason"), "size_bytes")
        .where("reason IS NOT NULL")
    )
