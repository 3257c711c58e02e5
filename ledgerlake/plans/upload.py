"""Upload pending files from an outbox to the landing zone.

An outbox has one ``{client_id}/{source_system}/`` folder per installation. The files directly
inside each folder form a batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    expr,
    lit,
    regexp_replace,
    when,
)

from ledgerlake.functions import keys
from ledgerlake.operators.requests import STATUS_ACCEPTED, STATUS_STORED
from ledgerlake.operators.routing import BATCH_KEY, flag_last_file
from ledgerlake.scratch import materialize, materialize_with_metrics
from ledgerlake.sources.arrivals import ArrivalLog
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.store import Store
from ledgerlake.sources.transfer import copy_files

log = logging.getLogger(__name__)

# The upload endpoint. Adds each file's HTTP status codes as ``request_status`` and
# ``upload_status``, or null if there was no response.
Gateway = Callable[[DataFrame], DataFrame]


def open_gateway(files: DataFrame) -> DataFrame:
    """Accept every file, so that only the copy itself can fail."""
    return files.withColumns(
        {"request_status": lit(STATUS_ACCEPTED), "upload_status": lit(STATUS_STORED)}
    )


def outbox_key(client_id: Column, source_system: Column, file_name: Column) -> Column:
    """Build a file's outbox key, escaping ``/`` and ``%`` in folder names as ``%2F``, ``%25``."""

    def escape_folder(folder: Column) -> Column:
        return regexp_replace(regexp_replace(folder, "%", "%25"), "/", "%2F")

    return keys.join(escape_folder(client_id), escape_folder(source_system), file_name)


def list_outbox(outbox: Store) -> Manifest:
    """List pending files with ``client_id``, ``source_system`` and ``file_name``."""
    key = col("object_key")

    def decode_folder(level: int) -> Column:
        return regexp_replace(
            regexp_replace(keys.segment(key, level), "%2F", "/"), "%25", "%"
        )

    listing = outbox.list_files(levels=(None, None), recursive=False)
    columns = {
        "client_id": decode_folder(1),
        "source_system": decode_folder(2),
        "file_name": keys.file_name(key),
    }
    return listing.with_files(listing.files.withColumns(columns))


def _record_arrivals(results: DataFrame, raw: Store, run_ts: datetime) -> None:
    """Log landed files. A batch's last file gets ``closes_batch`` only if all its files landed."""
    batches = results.groupBy(*BATCH_KEY).agg(
        F.max("file_name").alias("file_name"),
        bool_and(col("outcome") == "landed").alias("closes_batch"),
    )
    landed = results.where("outcome = 'landed'")
    ArrivalLog(raw).append(
        landed.join(batches, [*BATCH_KEY, "file_name"], "left"), run_ts
    )


def land_files(
    outbox: Store,
    raw: Store,
    run_ts: datetime,
    gateway: Gateway = open_gateway,
    clear_outbox: bool = True,
) -> Manifest:
    """Copy every pending file to its ``landing_key`` and return each file's ``outcome``.

    The outcome is ``request_failed``, ``upload_failed`` or ``landed``. A file is removed from the
    outbox only after it has landed and been logged, so the next run uploads only the missing files.
    ``awaits_removal`` flags files that are retired but must still be deleted by the outbox's owner.
    """
    pending = list_outbox(outbox)
    if not pending.count:
        log.warning("no files are waiting in %s", outbox.tree.root)

    is_accepted = col("request_status").eqNullSafe(STATUS_ACCEPTED) & (
        col("file_name") != ""
    )
    is_stored = is_accepted & col("upload_status").eqNullSafe(STATUS_STORED)
    dest_key = keys.landing_key(*map(col, (*BATCH_KEY, "file_name")))
    responses = materialize(gateway(pending.files).withColumn("dest_key", dest_key))
    copies = copy_files(
        pending.with_files(responses.where(is_stored)), outbox, raw, keep_going=True
    )

    outcome = (
        when(~is_accepted, "request_failed")
        .when(~is_stored | col("error").isNotNull(), "upload_failed")
        .otherwise("landed")
    )
    results, metrics = materialize_with_metrics(
        responses.join(copies.where("error IS NOT NULL"), "dest_key", "left").select(
            *pending.files.columns,
            col("dest_key").alias("landing_key"),
            outcome.alias("outcome"),
            "error",
        ),
        failed=count_if(col("outcome") != "landed"),
    )
    if metrics["failed"]:
        log.warning("%(failed)d files didn't land and stay in the outbox", metrics)

    _record_arrivals(results, raw, run_ts)
    if clear_outbox:
        outbox.retire(pending.with_files(results.where("outcome = 'landed'")))
    awaits_removal = (col("outcome") == "landed") & lit(
        clear_outbox and not outbox.deletes
    )
    return pending.with_files(results.withColumn("awaits_removal", awaits_removal))


def build_upload_report(uploads: Manifest, outbox: Store, raw: Store) -> DataFrame:
    """Number the files in each batch and report their state in the outbox and raw store."""
    remaining = list_outbox(outbox).files.select(
        "object_key", lit(True).alias("still_in_outbox")
    )
    files = (
        flag_last_file(uploads.files)
        .join(remaining, "object_key", "left")
        .fillna(False, "still_in_outbox")
        .withColumn("landed_key", expr("IF(outcome = 'landed', landing_key, NULL)"))
    )
    files = uploads.with_files(files).spread("object_key")
    return raw.with_md5(files, landed_md5="landed_key").select(
        *BATCH_KEY,
        "file_name",
        "file_no",
        "total_files",
        "last_file",
        "landing_key",
        "outcome",
        "landed_md5",
        "still_in_outbox",
    )
