"""Compact the small Parquet files that accumulate in the clean zone.

Compacted files must never share a folder with their inputs, or a plain Parquet reader counts every
row twice. A store that doesn't allow deletes is therefore compacted into a separate target store,
which each run rebuilds as a copy for readers.

A working copy is compacted in place. The compacted files are first written to a staging directory.
A write-ahead journal then records them and the files they replace, and is applied only once saved.
A run that finds a pending journal applies it first, so an interruption at any point neither loses
nor duplicates rows.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    map_from_entries,
    nullif,
    regexp_extract,
    sha2,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from ledgerlake.functions import keys
from ledgerlake.functions.amounts import AmountType
from ledgerlake.functions.text import day_stamp, parse_day
from ledgerlake.operators.cleaning import clean_schema
from ledgerlake.operators.routing import select_clean_files
from ledgerlake.operators.tenants import Tenants
from ledgerlake.scratch import materialize_with_metrics
from ledgerlake.sources.datasets import (
    DATASET,
    MOVE,
    RowLayout,
    create_staging_dir,
    publish_parts,
    stage_parts,
    write_datasets,
)
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.parquet_files import decode_files, summarize_files, read_rows
from ledgerlake.sources.store import Store
from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.sources.transfer import copy_files
from ledgerlake.sources.zones import list_zones

log = logging.getLogger(__name__)

_COMPACTED = "compacted-"


def list_clean_parquet(clean: Store, tenants: Tenants = None) -> Manifest:
    listing = list_zones(clean, tenants, keys.CLEAN)
    return listing.with_files(select_clean_files(listing.files)).where(
        "endswith(file_name, '.parquet')"
    )


def _exclude_replaceable_files(files: DataFrame, run_ts: datetime) -> DataFrame:
    """Exclude files that a job may still overwrite, since compacting them would duplicate rows.

    These are a tenant's current table, the current day's run, and the latest batch of each stream.
    """
    file_name = col("file_name")
    label = keys.extract_file_label(file_name)
    stream, batch = (
        regexp_extract(label, keys.BATCH_LABEL_PATTERN, group) for group in (1, 2)
    )
    labelled_df = files.withColumns(
        {"_stream": stream, "_batch": batch.try_cast("bigint")}
    )
    latest_batches = labelled_df.groupBy("_stream").agg(
        F.max("_batch").alias("_latest")
    )
    latest_batches = latest_batches.select(
        map_from_entries(collect_list(struct("*")))
    ).scalar()
    is_compactable = (
        (keys.extract_tenant_tag(file_name) == "")
        | label.startswith(_COMPACTED)
        | (parse_day(label) < lit(day_stamp(run_ts)).cast("date"))
        | (col("_batch") < try_element_at(latest_batches, "_stream"))
    )
    return labelled_df.where(is_compactable).select(*files.columns)


def _merged_prefix(key: Column) -> Column:
    """Return the output prefix, preserving any tenant tag to isolate tenants sharing a folder."""
    return coalesce(
        nullif(keys.extract_tenant_prefix(key), lit("")),
        keys.join(keys.CLEAN, keys.segment(key, 2), ""),
    )


def _get_journal(store: Store) -> StoredTable:
    return StoredTable(store, "compaction", f"{MOVE}, version string", ["object_key"])


def get_compaction_source(store: Store) -> str | None:
    """Return the root of the store that was compacted into this one, or None."""
    return _get_journal(store).notes.get("source")


def _apply_journal(clean: Store, schema: str) -> None:
    journal = _get_journal(clean)
    if not journal.notes.get("pending"):
        return
    entries = Manifest.of(journal.read())
    publish_parts(
        clean, entries.where("staged_key IS NOT NULL"), StructType.fromDDL(schema)
    )
    clean.retire(entries.where("staged_key IS NULL"))
    journal.note(pending=False)


def _validate_files(
    clean: Store, files: Manifest, schema: str
) -> tuple[Manifest, RowLayout]:
    """Validate each file and add its ``problem``, ``readable`` flag and output dataset."""
    summary_df = summarize_files(
        decode_files(clean, files, schema, with_rows=False)
    ).withColumns(
        {
            "problem": coalesce(
                "error", when(~col("convertible"), "values of other types")
            ),
            "readable": col("error").isNull(),
            DATASET: _merged_prefix(col("object_key")),
        }
    )
    validated_df, metrics = materialize_with_metrics(
        files.files.join(summary_df, "object_key"),
        rows=F.sum("row_count"),
        problems=count("problem"),
    )
    if metrics["problems"]:
        log.warning(
            "%(problems)d clean files can't be merged and stay in place", metrics
        )
    return files.with_files(validated_df), RowLayout(metrics["rows"] or 0)


def _read_mergeable_rows(clean: Store, files: Manifest, schema: str) -> DataFrame:
    rows_df = read_rows(clean, files.where("problem IS NULL"), schema)
    return rows_df.withColumn(DATASET, _merged_prefix(col("object_key"))).drop(
        "object_key"
    )


def _get_dataset_prefixes(files: Manifest, label: str) -> DataFrame:
    return files.files.select(
        DATASET, concat(DATASET, lit(label)).alias("prefix")
    ).distinct()


def _merge_in_place(
    clean: Store, files: Manifest, schema: str, layout: RowLayout
) -> None:
    # Staged files must survive a failure: once they are journaled, recovery depends on them.
    staging = create_staging_dir(clean)
    datasets_df = _get_dataset_prefixes(files, f"{_COMPACTED}{uuid.uuid4().hex}-")
    rows_df = _read_mergeable_rows(clean, files, schema)
    moves = stage_parts(clean, staging, rows_df, datasets_df, layout=layout)
    input_files_df = files.files.where("problem IS NULL").select(
        "object_key", "size_bytes", "version"
    )
    entries_df = moves.files.unionByName(input_files_df, allowMissingColumns=True)
    _get_journal(clean).replace(entries_df, pending=True, source=clean.tree.root)
    _apply_journal(clean, schema)
    staging.discard()


def _merge_into_target(
    target: Store, clean: Store, files: Manifest, schema: str, layout: RowLayout
) -> None:
    if get_compaction_source(target) != clean.tree.root and any(
        target.tree.children(f"{keys.CLEAN}/")
    ):
        raise ValueError(f"{target.tree.root} already has clean files of its own")
    _get_journal(target).note(source=clean.tree.root)
    rows_df = _read_mergeable_rows(clean, files, schema)
    write_datasets(
        target, rows_df, _get_dataset_prefixes(files, _COMPACTED), layout=layout
    )
    # Name the unmerged copies like part files of their dataset, so the next run replaces them too.
    dest_key = format_string(
        f"%s{_COMPACTED}%s-0000000.parquet", DATASET, sha2("object_key", 256)
    )
    unmerged_df = files.files.where("readable AND problem IS NOT NULL").withColumn(
        "dest_key", dest_key
    )
    copy_files(files.with_files(unmerged_df), clean, target)


def compact_clean_files(
    clean: Store,
    run_ts: datetime,
    tenants: Tenants = None,
    amount_type: AmountType = "float",
    target: Store | None = None,
) -> DataFrame:
    """Compact each tenant folder into a few large files with the five clean columns.

    Output goes to ``target``, which is required unless ``clean`` is a working copy. Every file is
    validated regardless of size, and all rows are preserved unchanged. Files that aren't
    ``readable``, or whose values don't fit ``amount_type``, stay in place and are returned with
    their ``problem``; the latter are also copied to ``target`` as is. Exports continue to read from
    ``clean``: compacted files are never exported.
    """
    if target.tree.root == clean.tree.root if target else not clean.deletes:
        raise ValueError(
            "nothing is deleted from this store, so name another as the target"
        )
    schema = clean_schema(amount_type)
    if target:
        files, layout = _validate_files(
            clean, list_clean_parquet(clean, tenants), schema
        )
        _merge_into_target(target, clean, files, schema, layout)
    else:
        _apply_journal(clean, schema)
        compactable_files = Manifest.of(
            _exclude_replaceable_files(list_clean_parquet(clean, tenants).files, run_ts)
        )
        files, layout = _validate_files(clean, compactable_files, schema)
        _merge_in_place(clean, files, schema, layout)
    report_columns = ("object_key", "tenant_folder", "readable", "problem")
    return files.files.where("problem IS NOT NULL").select(*report_columns)
