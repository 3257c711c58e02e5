"""Write many datasets, such as one per tenant, in a single Spark job.

The lake doesn't use Hive-style ``column=value`` directories, so Spark can't write into it directly,
and a job per tenant would scan the input once per tenant. Instead, Spark writes all rows to a
staging directory partitioned by dataset, and tasks rename the part files to ``{prefix}{number}``.

Because part files are numbered, rewriting a dataset overwrites it part by part, and any stale parts
are replaced with empty ones. Readers of the directory, or of a copy of it, never see a mix of rows
from two completed runs, and no file has to be deleted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, raise_error, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.operators.joins import get_hot_key_threshold
from ledgerlake.scratch import literal_frame, materialize_with_metrics
from ledgerlake.sources.filesystem import INTERNAL_FOLDER, FileTree, OwnedTree
from ledgerlake.sources.manifest import (
    FEW_FOLDERS,
    Manifest,
    expand_files,
    for_each_file,
)
from ledgerlake.sources.store import Store

MIN_ROWS_PER_FILE = 250_000
MAX_ROWS_PER_FILE = 10_000_000

# Temporary columns added during the write, named to avoid collisions with data columns.
DATASET = "_dataset"
STAGING_COLUMN = "ledgerlake_dataset"

# Schema of a part file to publish. A null staged_key publishes an empty part.
MOVE = "staged_key string, object_key string, size_bytes bigint"
_DIGITS = 7
_STAGING_FOLDER = f"{INTERNAL_FOLDER}staging/"


class RowLayout(NamedTuple):
    """Input statistics that determine whether rows are shuffled before the write."""

    # Upper bound on the row count.
    rows: float = math.inf
    # Average number of rows of one dataset that are colocated in an input partition.
    stretch: float = 0


UNKNOWN_LAYOUT = RowLayout()
ALREADY_GROUPED = RowLayout(stretch=math.inf)


class PartFormat(Protocol):
    """The file format of a dataset's part files."""

    suffix: str
    # Whether an empty dataset still gets a file.
    always_present: bool

    def save(self, rows: DataFrame, path: str) -> None:
        """Write ``rows`` under ``path``, partitioned by ``STAGING_COLUMN``."""

    def empty_part(self, schema: StructType) -> bytes:
        """Return the contents of a valid file with no rows."""

    def row_count(self, tree: FileTree, key: str) -> int | None:
        """Return a part file's row count, or None if the format doesn't store it."""


class ParquetParts:
    suffix = ".parquet"
    always_present = False

    def save(self, rows: DataFrame, path: str) -> None:
        writer = rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        writer.parquet(path, partitionBy=STAGING_COLUMN)

    def empty_part(self, schema: StructType) -> bytes:
        sink = pa.BufferOutputStream()
        pq.ParquetWriter(sink, to_arrow_schema(schema)).close()
        return sink.getvalue().to_pybytes()

    def row_count(self, tree: FileTree, key: str) -> int:
        with tree.open(key) as file:
            return pq.read_metadata(file).num_rows


PARQUET = ParquetParts()


def _part_key(prefix: str, part_no: int, suffix: str) -> str:
    return f"{prefix}{part_no:0{_DIGITS}d}{suffix}"


def _staging_id() -> Column:
    """Hash the dataset name to an ID that is path-safe and faster to shuffle and sort than text."""
    return xxhash64(DATASET).alias(STAGING_COLUMN)


def _assign_staging_ids(datasets_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the datasets with their staging IDs, and the partition count to use for small inputs.

    A hash collision is unlikely but would mix two datasets' rows, so duplicate IDs fail the job.
    """
    spark = datasets_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    ids_df = datasets_df.select(DATASET, "prefix", _staging_id())
    head_rows = ids_df.take(FEW_FOLDERS + 1)
    if len({row[STAGING_COLUMN] for row in head_rows}) == len(head_rows) <= FEW_FOLDERS:
        return literal_frame(spark, head_rows, ids_df.schema.toDDL()), (
            1 if len(head_rows) == 1 else parallelism
        )
    ids_df = ids_df.repartition(parallelism, STAGING_COLUMN)
    is_unique = count("*").over(Window.partitionBy(STAGING_COLUMN)) == 1
    collision_error = raise_error(concat(lit("not a dataset of its own: "), DATASET))
    return (
        ids_df.withColumn(
            "prefix", when(is_unique, col("prefix")).otherwise(collision_error)
        ),
        parallelism,
    )


def _repartition_by_dataset(
    rows: DataFrame, layout: RowLayout, num_partitions: int
) -> DataFrame:
    """Repartition by dataset, unless the current layout already produces large enough files."""
    if layout.stretch >= MIN_ROWS_PER_FILE:
        return rows
    if layout.rows <= get_hot_key_threshold(rows):
        # AQE would coalesce this few rows into one task, which would write every file serially.
        return rows.repartition(num_partitions, STAGING_COLUMN)
    # Rebalancing also splits a skewed dataset that is too large for one task.
    return rows.hint("rebalance", STAGING_COLUMN)


def create_staging_dir(store: Store) -> OwnedTree:
    """Create a staging directory inside the store, so that parts can be published by renaming."""
    return OwnedTree(store.tree.uri(_STAGING_FOLDER), "write")


def stage_parts(
    store: Store,
    staging: OwnedTree,
    rows: DataFrame,
    datasets_df: DataFrame,
    parts: PartFormat = PARQUET,
    layout: RowLayout = UNKNOWN_LAYOUT,
) -> Manifest:
    """Write the new part files to staging and return the moves needed to publish them."""
    ids_df, num_partitions = _assign_staging_ids(datasets_df)
    rows = rows.select("*", _staging_id()).drop(DATASET)
    parts.save(
        _repartition_by_dataset(rows, layout, num_partitions), staging.uri("parts/")
    )

    tree = store.tree
    suffix = parts.suffix
    always_present = parts.always_present
    partition_prefix = f"{_STAGING_FOLDER}{staging.name}/parts/{STAGING_COLUMN}="

    def plan_moves(prefix: str, staging_id: int) -> Iterator[list]:
        staged_entries = tree.children(f"{partition_prefix}{staging_id}/")
        staged_parts = sorted(part for part in staged_entries if "/part-" in part.key)
        new_keys = [
            _part_key(prefix, part_no, suffix) for part_no in range(len(staged_parts))
        ]
        part_pattern = re.compile(
            rf"{re.escape(prefix)}(.*-)?\d{{{_DIGITS},}}{re.escape(suffix)}"
        )
        dest_entries = tree.children(prefix[: prefix.rfind("/") + 1])
        existing_keys = {
            entry.key for entry in dest_entries if part_pattern.fullmatch(entry.key)
        }
        if always_present:
            existing_keys.add(_part_key(prefix, 0, suffix))
        stale_keys = sorted(existing_keys.difference(new_keys))
        yield [
            [part.key for part in staged_parts],
            new_keys,
            [part.size_bytes for part in staged_parts],
        ]
        yield [[None] * len(stale_keys), stale_keys, [0] * len(stale_keys)]

    return Manifest.of(
        expand_files(ids_df, plan_moves, ["prefix", STAGING_COLUMN], [DATASET], MOVE)
    )


def publish_parts(
    store: Store, moves: Manifest, schema: StructType, parts: PartFormat = PARQUET
) -> tuple[DataFrame, int]:
    """Apply the moves idempotently and return the published parts and their total row count."""
    tree = store.tree
    empty_part = parts.empty_part(schema)

    def publish_part(staged_key: str | None, key: str) -> tuple[int | None]:
        if staged_key is None:
            tree.write(key, [empty_part])
        else:
            tree.move(staged_key, key)
        return (parts.row_count(tree, key),)

    published_df = for_each_file(
        moves.spread("object_key"),
        publish_part,
        ["staged_key", "object_key"],
        "row_count bigint",
        drop=["staged_key"],
    )
    published_df, metrics = materialize_with_metrics(
        published_df, rows=F.sum("row_count")
    )
    return published_df, metrics["rows"] or 0


def write_datasets(
    store: Store,
    rows: DataFrame,
    datasets_df: DataFrame,
    parts: PartFormat = PARQUET,
    layout: RowLayout = UNKNOWN_LAYOUT,
) -> tuple[DataFrame, int]:
    """Overwrite each dataset in ``datasets_df`` with its ``rows``.

    ``datasets_df`` has one row per ``DATASET`` with its key ``prefix``. A dataset owns only the
    numbered part files under that prefix, with or without a label. The ``DATASET`` column of
    ``rows`` assigns each row to a dataset and isn't written.

    Returns a DataFrame of part files (``DATASET``, ``object_key``, ``size_bytes``, ``row_count``)
    and their total row count, if the format stores row counts.
    """
    staging = create_staging_dir(store)
    try:
        moves = stage_parts(store, staging, rows, datasets_df, parts, layout)
        return publish_parts(store, moves, rows.drop(DATASET).schema, parts)
    finally:
        staging.discard()
