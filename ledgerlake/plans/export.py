"""Deliver clean files to the tenants' external folders, and archive the delivered files.

``tenants`` is a table of ``client_id`` and ``export_root``, the tenant's folder on the ``drive``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from ledgerlake.concurrency import run_concurrently
from ledgerlake.functions import keys
from ledgerlake.functions.text import now
from ledgerlake.operators.routing import select_clean_files, route_clean_keys
from ledgerlake.plans.compaction import get_compaction_source
from ledgerlake.scratch import materialize, materialize_with_metrics
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.store import Store
from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.sources.transfer import compare_files, copy_files
from ledgerlake.sources.zones import list_zones

log = logging.getLogger(__name__)

# HTTP status codes that a drive returns after replacing or creating a file.
DELIVERED_STATUSES = (200, 201)

# Supplies the drive's responses. Takes files with their attempt number in ``tries`` and adds the
# HTTP ``status``, which is null if there was no response.
DriveResponseProvider = Callable[[DataFrame], DataFrame]

# SQL predicate for failed deliveries that still need a retry.
FAILED = "NOT delivered AND NOT withheld"

_DELIVERY = ["client_id", "object_key"]
_RECORD_SCHEMA = (
    "client_id string, object_key string, version string, "
    "tries int, status int, delivered boolean, history_key string, withheld boolean"
)


def accept_all(files: DataFrame) -> DataFrame:
    """Add a success ``status`` to every file, so that only the copy itself can fail."""
    return files.withColumn("status", lit(DELIVERED_STATUSES[0]))


def plan_export(
    clean: Store, tenants: DataFrame, run_ts: datetime, own_only: bool = False
) -> Manifest:
    """Plan a first delivery attempt for each tenant and each file in its clean folder.

    Tenants whose IDs differ only in case share a folder. With ``own_only``, a file that this
    library wrote for one of them is ``withheld`` from the others: it is listed but never sent.
    """
    if source := get_compaction_source(clean):
        raise ValueError(
            f"merged files would repeat rows that were delivered from {source}"
        )
    listing = list_zones(clean, tenants, keys.CLEAN)
    is_own_file = keys.extract_tenant_tag(col("file_name")).isin(
        "", keys.tenant_tag(col("client_id"))
    )
    routed_df = route_clean_keys(select_clean_files(listing.files), tenants, run_ts)
    routed_df = routed_df.withColumn("withheld", lit(own_only) & ~is_own_file)
    return listing.with_files(routed_df.withColumn("tries", expr("int(NOT withheld)")))


def _get_failed_copies(copies_df: DataFrame, key: str, into: str) -> DataFrame:
    return (
        copies_df.where("error IS NOT NULL").select("dest_key", "error").toDF(key, into)
    )


def execute_export_plan(
    plan: Manifest,
    clean: Store,
    drive: Store,
    response_provider: DriveResponseProvider = accept_all,
) -> Manifest:
    """Attempt each planned delivery once, and add a ``delivered`` flag.

    A failed file doesn't block the others, but an unreachable drive aborts the run.
    """
    drive.tree.make_folder("")
    eligible_df = plan.files.where("NOT withheld")
    withheld_df = plan.files.where("withheld")
    is_accepted = col("status").isin(*DELIVERED_STATUSES).eqNullSafe(True)
    responses_df, metrics = materialize_with_metrics(
        response_provider(eligible_df).unionByName(
            withheld_df, allowMissingColumns=True
        ),
        refused=count_if(~is_accepted & ~col("withheld")),
        withheld=count_if("withheld"),
        **Manifest.volume(),
    )
    if count := metrics.pop("refused"):
        log.warning("%d files weren't taken by the drive", count)
    if count := metrics.pop("withheld"):
        log.info("%d files in shared folders were withheld as another tenant's", count)
    attempts = Manifest.written(responses_df, **metrics)
    accepted_df = attempts.files.where(is_accepted).withColumn(
        "dest_key", col("export_key")
    )
    copies_df = copy_files(
        attempts.with_files(accepted_df), clean, drive, keep_going=True
    )
    results_df = attempts.files.join(
        _get_failed_copies(copies_df, "export_key", "error"), "export_key", "left"
    )
    return attempts.with_files(
        results_df.withColumn("delivered", is_accepted & col("error").isNull())
    )


def archive_exported(deliveries: Manifest, clean: Store) -> Manifest:
    """Copy the delivered files to clean history. ``history_key`` is null for files not copied.

    A failed copy is recorded in ``archive_error``; the file still counts as delivered.
    """
    delivered_df = deliveries.files.where("delivered").withColumn(
        "dest_key", col("history_key")
    )
    copies_df = copy_files(
        deliveries.with_files(delivered_df), clean, clean, keep_going=True
    )
    failures_df = _get_failed_copies(copies_df, "history_key", "archive_error")
    archived_key = expr("IF(delivered AND archive_error IS NULL, history_key, NULL)")
    results_df = deliveries.files.join(failures_df, "history_key", "left")
    return deliveries.with_files(results_df.withColumn("history_key", archived_key))


def _warn_tenants_without_files(planned_df: DataFrame, tenants: DataFrame) -> None:
    if empty_tenant_count := tenants.join(planned_df, "client_id", "left_anti").count():
        log.warning("%d tenants have no clean files to export", empty_tenant_count)


def export_clean_files(
    clean: Store,
    drive: Store,
    tenants: DataFrame,
    run_ts: datetime,
    response_provider: DriveResponseProvider = accept_all,
    own_only: bool = False,
) -> Manifest:
    """Export the tenants' clean files and archive the delivered ones, keeping the source files."""
    plan = plan_export(clean, tenants, run_ts, own_only)
    deliveries = execute_export_plan(plan, clean, drive, response_provider)
    results, _ = run_concurrently(
        clean.spark,
        lambda: archive_exported(deliveries, clean),
        lambda: _warn_tenants_without_files(deliveries.files, tenants),
    )
    return results


def resume_export(
    clean: Store,
    drive: Store,
    tenants: DataFrame,
    run_ts: datetime,
    response_provider: DriveResponseProvider = accept_all,
    own_only: bool = False,
) -> DataFrame:
    """Export only files not marked as delivered in the delivery log, and return the updated log.

    A file that has been rewritten since its delivery is treated as new and is sent again.
    """
    delivery_log = StoredTable(clean, "deliveries", _RECORD_SCHEMA, _DELIVERY)
    plan = plan_export(clean, tenants, run_ts, own_only)
    previous_df = delivery_log.read().selectExpr(
        *_DELIVERY, "version", "delivered", "tries AS tries_before"
    )
    pending_df = (
        plan.files.join(previous_df, [*_DELIVERY, "version"], "left")
        .where("delivered IS NOT TRUE")
        .withColumn("tries", expr("tries + coalesce(tries_before, 0)"))
        .drop("delivered", "tries_before")
    )
    deliveries = execute_export_plan(
        plan.with_files(pending_df), clean, drive, response_provider
    )
    if deliveries.count:
        delivery_log.upsert(archive_exported(deliveries, clean).files)
    return delivery_log.read()


def verify_exports(
    clean: Store, drive: Store, tenants: DataFrame, own_only: bool = False
) -> DataFrame:
    """Compare each tenant's folder on the drive with its clean folder, byte for byte.

    Every ``export_key`` gets a ``finding``: ``current``, ``outdated``, ``missing`` or ``surplus``.
    A surplus file has no matching clean file, so its rows may be double-counted.
    """
    plan = plan_export(clean, tenants, now(), own_only).where("NOT withheld")
    expected = plan.files.groupBy("client_id", "export_key")
    expected = plan.with_files(expected.agg(F.max("object_key").alias("object_key")))
    comparison_df = materialize(compare_files(expected, clean, drive, "export_key"))

    folders_df = tenants.select(
        keys.join(col("export_root"), "").alias("folder"), "client_id"
    )
    drive_files_df = (
        drive.list_files(folders_df, recursive=False)
        .files.select(
            keys.parent_folder(col("object_key")).alias("folder"), "object_key"
        )
        .join(folders_df, "folder")
        .selectExpr("client_id", "object_key AS export_key")
    )
    finding = (
        when(col("object_key").isNull(), "surplus")
        .when(col("same").isNull(), "missing")
        .when(col("same"), "current")
        .otherwise("outdated")
    )
    files_df = comparison_df.join(drive_files_df, ["client_id", "export_key"], "full")
    return files_df.withColumn("finding", finding).drop("same")
