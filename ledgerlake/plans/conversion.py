"""Convert files uploaded by other tools into raw CSV that the workflow can read."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, expr, lit, sha2

from ledgerlake.functions import keys
from ledgerlake.operators.cleaning import ORDER_TABLE, RAW_COLUMNS
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.tenants import Tenants
from ledgerlake.plans.raw_zone import list_landed_files
from ledgerlake.reports.formats import SEPARATORS, classify_formats
from ledgerlake.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
)
from ledgerlake.sources.csv_blocks import read_blocks
from ledgerlake.sources.csv_records import read_records
from ledgerlake.sources.datasets import DATASET, RowLayout, write_datasets
from ledgerlake.sources.filesystem import CHUNK_BYTES
from ledgerlake.sources.foreign_records import read_foreign_records
from ledgerlake.sources.manifest import Manifest, for_each_file
from ledgerlake.sources.raw_csv import RAW_CSV, part_prefix
from ledgerlake.sources.store import Store, WorkingCopy
from ledgerlake.sources.unpacking import transcode_to_utf8, unpack_files, unpacked

log = logging.getLogger(__name__)

# Source system name used for converted files in the landing zone.
CONVERTED = "converted"

_SOURCE_COLUMNS = ["upload_key", "client_id"]


def _decompress_and_transcode(
    uploads: Store, files: Manifest, temp_store: Store
) -> Manifest:
    """Write decompressed UTF-8 copies of the files, so large ones can be split across tasks."""
    source_tree = uploads.tree
    dest_tree = temp_store.tree

    def copy_file(upload_key: str, encoding: str | None, dest_key: str) -> tuple[int]:
        with source_tree.open(upload_key) as source:
            stream = unpacked(source, {})
            stream = (
                transcode_to_utf8(stream, encoding)
                if encoding == "iso-8859-1"
                else stream
            )
            dest_tree.write(dest_key, iter(partial(stream.read, CHUNK_BYTES), b""))
        return (dest_tree.stat(dest_key).size_bytes,)

    files_df = files.spread("upload_key").withColumn(
        "object_key", sha2("upload_key", 256)
    )
    input_columns = ["upload_key", "encoding", "object_key"]
    return Manifest.of(
        for_each_file(files_df, copy_file, input_columns, "size_bytes bigint")
    )


def _read_upload_records(
    uploads: Store, files: Manifest, columns: Sequence[str]
) -> DataFrame:
    temp_store = WorkingCopy(uploads.spark, "unpacked")
    has_records = "format IN ('json', 'jsonl', 'parquet') OR has_header"
    copies = _decompress_and_transcode(uploads, files.where(has_records), temp_store)
    record_dfs = [
        read_foreign_records(
            temp_store, copies.where("format != 'csv'"), _SOURCE_COLUMNS, columns
        )
    ]
    for separator in SEPARATORS:
        blocks = read_blocks(
            temp_store, copies.where(col("separator") == separator), separator
        )
        record_dfs.append(read_records(blocks, _SOURCE_COLUMNS, columns))
    records_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), record_dfs
    )
    return records_df.withColumn("is_filled", concat_ws("", *columns) != "")


def _convert_and_land(
    uploads: Store, raw: Store, tenants: Tenants, table: str, columns: Sequence[str]
) -> DataFrame:
    landed_files = list_landed_files(uploads, tenants)
    files_df = materialize(
        classify_formats(unpack_files(uploads, landed_files))
        .withColumn("client_id", keys.segment(col("object_key"), 1))
        .withColumnRenamed("object_key", "upload_key")
    )
    records_df = materialize(
        _read_upload_records(uploads, landed_files.with_files(files_df), columns)
    )
    counts_df = records_df.groupBy("upload_key").agg(
        F.max("error").alias("error"),
        expr("IF(count(error) = 0, count_if(is_filled), 0) AS converted_records"),
        count_if("malformed").alias("skipped_records"),
    )
    file_stats_df = files_df.join(counts_df, "upload_key", "left")
    report_df, metrics = materialize_with_metrics(
        file_stats_df.fillna(0, ["converted_records", "skipped_records"]),
        converted=F.sum("converted_records"),
        skipped=F.sum("skipped_records"),
        barren=count_if(col("converted_records") == 0),
    )
    if metrics["skipped"] or metrics["barren"]:
        log.warning(
            "%(skipped)d records were skipped, and %(barren)d files gave no rows",
            metrics,
        )

    failed_uploads = LookupTable.of(
        report_df.where("error IS NOT NULL").select("upload_key"), ["upload_key"]
    )
    valid_df = failed_uploads.join(
        records_df.where("is_filled"), "left_anti"
    ).selectExpr(
        "upload_key",
        "record_no AS upload_record_no",
        *columns,
        f"client_id AS {DATASET}",
    )
    # Staging keeps only base names, so these must not collide with an extract's part file names.
    file_prefix = lit(f"{part_prefix(table)}{CONVERTED}-")
    key_prefix = keys.landing_key(col(DATASET), lit(CONVERTED), file_prefix)
    datasets_df = files_df.select(col("client_id").alias(DATASET)).distinct()
    layout = RowLayout(metrics["converted"] or 0)
    write_datasets(
        raw, valid_df, datasets_df.withColumn("prefix", key_prefix), RAW_CSV, layout
    )
    return report_df


def convert_uploads(
    uploads: Store,
    raw: Store,
    tenants: Tenants = None,
    table: str = ORDER_TABLE,
    columns: Sequence[str] = RAW_COLUMNS,
) -> DataFrame:
    """Land the ``columns`` of all uploads in ``raw`` as ``table``, replacing earlier conversions.

    Accepts CSV with a header, JSON and Parquet, in any supported compression and encoding. Each
    record keeps its ``upload_key`` and ``upload_record_no``. Records with the wrong field count,
    records with none of the columns and files that can't be read in full are skipped. Returns one
    row per upload with its conversion result.
    """
    if uploads.tree.root == raw.tree.root:
        raise ValueError(
            "uploads need a store of their own, or the workflow would read them twice"
        )
    return materialize_and_clean_up(
        raw.spark, lambda: _convert_and_land(uploads, raw, tenants, table, columns)
    )
