"""Organize the raw store: archive landed files and stage them by table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct, when

from ledgerlake.functions import keys
from ledgerlake.functions.text import hour_stamp
from ledgerlake.operators.routing import (
    select_archived_files,
    landed_files,
    route_raw_keys,
)
from ledgerlake.operators.tenants import Tenants
from ledgerlake.scratch import materialize
from ledgerlake.sources.archive_lists import record_archived_files
from ledgerlake.sources.catalog import RawCatalog
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.store import Store
from ledgerlake.sources.transfer import compare_files, copy_files
from ledgerlake.sources.zones import list_zones

log = logging.getLogger(__name__)

_FILE_KEY = ["client_id", "file_name"]


@dataclass(frozen=True)
class OrganizeResult(Manifest):
    """Per-file copy results. ``copies`` lets the next stage skip listing the destination keys.

    Each copy keeps its source's ``version``, so a restaged file is treated as unchanged.
    """

    copies: Manifest


def _filter_landed_files(raw: Store, listing: Manifest) -> Manifest:
    if not listing.count:
        log.warning("no files have landed in %s", raw.tree.root)
    return listing.with_files(landed_files(listing.files))


def list_landed_files(raw: Store, tenants: Tenants = None) -> Manifest:
    """List landed files recursively, with ``client_id``, ``file_name`` and ``table_name``."""
    return _filter_landed_files(raw, list_zones(raw, tenants, keys.LANDING))


def _copy_to_destinations(
    raw: Store, manifest: Manifest, *dest_columns: str
) -> OrganizeResult:
    """Copy files to the keys in ``dest_columns``, flagging those ``overwritten`` in a collision."""
    copy_plan = manifest.files.withColumn("dest_key", explode(array(*dest_columns)))
    copies = copy_files(
        manifest.with_files(copy_plan), raw, raw, keep=["size_bytes", "version"]
    )
    copied_sources = copies.selectExpr(
        f"dest_key AS {dest_columns[0]}",
        "copied_from AS object_key",
        "false AS overwritten",
    )
    flagged_files = manifest.files.join(
        copied_sources, ["object_key", dest_columns[0]], "left"
    )
    return OrganizeResult(
        flagged_files.fillna(True, "overwritten"),
        manifest.count,
        manifest.total_bytes,
        manifest.largest,
        manifest.with_files(
            copies.selectExpr("dest_key AS object_key", "size_bytes", "version")
        ),
    )


def _retire_stale_files(
    raw: Store, listing: Manifest, copy_result: OrganizeResult
) -> OrganizeResult:
    """Retire staged files from an earlier listing that are not among the new copies.

    ``awaiting_removal`` is the per-tenant count of files that are retired but not yet deleted.
    """
    key = col("object_key")
    staged = listing.files.where(keys.is_in_zone(key, keys.STAGING))
    stale = staged.join(copy_result.copies.files, "object_key", "left_anti")
    if listing.count:
        raw.retire(listing.with_files(stale))
    pending_by_tenant = stale.where(lit(not raw.deletes)).groupBy(keys.segment(key, 1))
    pending_counts = pending_by_tenant.count().toDF("client_id", "awaiting_removal")
    files = copy_result.files.join(pending_counts, "client_id", "left").fillna(
        0, "awaiting_removal"
    )
    return replace(copy_result, files=files)


def archive_raw(
    raw: Store, run_ts: datetime, tenants: Tenants = None
) -> OrganizeResult:
    """Copy every landed file into raw history, under the run's hour."""
    landed = list_landed_files(raw, tenants)
    copy_result = _copy_to_destinations(
        raw, landed.with_files(route_raw_keys(landed.files, run_ts)), "history_key"
    )
    record_archived_files(raw, landed, hour_stamp(run_ts))
    return copy_result


def stage_tables(raw: Store, tenants: Tenants = None) -> OrganizeResult:
    """Replace the contents of the table folders with the landed files."""
    listing = list_zones(raw, tenants, keys.LANDING, keys.STAGING)
    landed = _filter_landed_files(raw, listing)
    routed = landed.files.withColumn(
        "catalog_key", keys.catalog_key(*map(col, _FILE_KEY))
    )
    return _retire_stale_files(
        raw,
        listing,
        _copy_to_destinations(raw, landed.with_files(routed), "catalog_key"),
    )


def organize_raw_zone(
    raw: Store, run_ts: datetime, tenants: Tenants = None, replace_staged: bool = False
) -> OrganizeResult:
    """Archive and stage every landed file in one pass. Any copy failure fails the run.

    Landed files and earlier archives are retained, as are previously staged files with other names
    unless ``replace_staged`` is set. Duplicate file names in a tenant resolve to the greatest key.
    """
    listing = list_zones(
        raw, tenants, keys.LANDING, *([keys.STAGING] if replace_staged else [])
    )
    landed = _filter_landed_files(raw, listing)
    routed = landed.with_files(route_raw_keys(landed.files, run_ts))
    copy_result = _copy_to_destinations(raw, routed, "history_key", "catalog_key")
    record_archived_files(raw, landed, hour_stamp(run_ts))
    return (
        _retire_stale_files(raw, listing, copy_result)
        if replace_staged
        else copy_result
    )


def crawl_raw_catalog(raw: Store, tenants: Tenants = None) -> RawCatalog:
    """Stage the landed files and register every discovered table."""
    catalog = RawCatalog(raw)
    catalog.register_raw_tables(tenants, staged=stage_tables(raw, tenants).copies)
    return catalog


def _get_latest_copies(copies: DataFrame) -> DataFrame:
    """Return the ``snapshot_hour`` and metadata of the latest copy per tenant and file name."""
    latest = F.max(
        struct("snapshot_hour", "object_key", "size_bytes", "version")
    ).alias("copy")
    return copies.groupBy(*_FILE_KEY).agg(latest).select(*_FILE_KEY, "copy.*")


def archive_changed_files(
    raw: Store, run_ts: datetime, tenants: Tenants = None
) -> Manifest:
    """Archive only the landed files whose ``state`` is ``new`` or ``changed``.

    Files are compared byte for byte with their latest copy from before the run's hour, so a rerun
    within the hour selects the same files. The names of all landed files are recorded, so that the
    hour can still be read as a full snapshot.
    """
    hour = hour_stamp(run_ts)
    listing = list_zones(raw, tenants, keys.LANDING, keys.RAW_HISTORY)
    landed_by_name = landed_files(listing.files).groupBy(*_FILE_KEY)
    landed = landed_by_name.agg(F.max("object_key").alias("object_key"))
    previous = _get_latest_copies(
        select_archived_files(listing.files).where(col("snapshot_hour") < hour)
    ).selectExpr(
        *_FILE_KEY, "snapshot_hour AS previous_hour", "object_key AS previous_key"
    )

    pairs = listing.with_files(landed.join(previous, _FILE_KEY, "left"))
    state = expr(
        "CASE WHEN same THEN 'unchanged' WHEN NOT same THEN 'changed' ELSE 'new' END"
    )
    history_key = keys.raw_history_key(col("client_id"), hour, col("file_name"))
    files = materialize(
        compare_files(pairs, raw, raw, "previous_key").select(
            *_FILE_KEY,
            "object_key",
            "previous_hour",
            state.alias("state"),
            when(state != "unchanged", history_key).alias("history_key"),
        )
    )
    changed = files.where("state != 'unchanged'").withColumn(
        "dest_key", col("history_key")
    )
    copy_files(listing.with_files(changed), raw, raw)
    record_archived_files(raw, listing.with_files(files), hour)
    return listing.with_files(files)


def restore_staging(raw: Store, as_of: datetime, tenants: Tenants = None) -> Manifest:
    """Rebuild the table folders from each file's latest archived copy as of the given hour."""
    listing = list_zones(raw, tenants, keys.RAW_HISTORY, keys.STAGING)
    copies = select_archived_files(listing.files).where(
        col("snapshot_hour") <= hour_stamp(as_of)
    )
    restored = materialize(
        _get_latest_copies(copies).withColumn(
            "catalog_key", keys.catalog_key(*map(col, _FILE_KEY))
        )
    )
    return _retire_stale_files(
        raw,
        listing,
        _copy_to_destinations(raw, listing.with_files(restored), "catalog_key"),
    )
