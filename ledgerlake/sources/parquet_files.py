"""Read Parquet files that may be corrupt or have inconsistent schemas.

Spark's reader either fails on a corrupt file or, if configured to ignore it, silently drops its
rows. It also applies one schema to all files. This module decodes each file with its own schema,
in Arrow batches, and splits large files across tasks by row group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    count,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.sources.filesystem import FileTree
from ledgerlake.sources.manifest import Manifest, expand_files
from ledgerlake.sources.store import Store

SHARE_BYTES = 128 << 20

_FINDINGS = "row_count bigint, exact_schema boolean, convertible boolean, error string"


def _normalize_arrow_type(kind: pa.DataType) -> pa.DataType:
    """Return the logical type, ignoring dictionary encoding and string layout variants."""
    kind = kind.value_type if pa.types.is_dictionary(kind) else kind
    return pa.string() if kind in (pa.large_string(), pa.string_view()) else kind


def _schema_signature(schema: pa.Schema) -> list[tuple[str, pa.DataType]]:
    return [(field.name.lower(), _normalize_arrow_type(field.type)) for field in schema]


def _cast_or_null(values: pa.Array, kind: pa.DataType) -> pa.Array:
    """Cast each value to its nearest equivalent in ``kind``, or to null if the cast fails."""
    # Decimals only round correctly when cast via string.
    via_string = pa.types.is_decimal(values.type) or pa.types.is_boolean(values.type)
    try:
        return (values.cast(pa.string()) if via_string else values).cast(kind)
    except pa.ArrowNotImplementedError:
        return pa.nulls(len(values), kind)
    except pa.ArrowInvalid:
        if len(values) == 1:
            return pa.nulls(1, kind)
        middle = len(values) // 2
        return pa.concat_arrays(
            [_cast_or_null(values[:middle], kind), _cast_or_null(values[middle:], kind)]
        )


def _is_lossless_cast(converted: pa.Array, original: pa.Array) -> bool:
    if _normalize_arrow_type(original.type) in (converted.type, pa.null()):
        return True
    if pa.types.is_decimal(original.type) and pa.types.is_floating(converted.type):
        return converted.to_pylist() == original.to_pylist()
    return _cast_or_null(converted, original.type).equals(original)


def _convert_batch(
    batch: pa.RecordBatch, target_schema: pa.Schema
) -> tuple[list[pa.Array], bool]:
    """Return the columns cast to ``target_schema`` and whether every cast was lossless.

    Columns are matched by name, and missing ones are filled with nulls.
    """
    names = [name.lower() for name in batch.schema.names]
    columns, is_lossless = [], True
    for field in target_schema:
        name = field.name.lower()
        original = (
            batch.column(names.index(name))
            if name in names
            else pa.nulls(batch.num_rows)
        )
        columns.append(
            original
            if original.type == field.type
            else _cast_or_null(original, field.type)
        )
        is_lossless &= _is_lossless_cast(columns[-1], original)
    return columns, is_lossless


def _decode_parquet(
    files: DataFrame, tree: FileTree | None, schema: str, with_rows: bool
) -> DataFrame:
    target_schema = to_arrow_schema(StructType.fromDDL(schema))
    summary_schema = to_arrow_schema(StructType.fromDDL(_FINDINGS))

    def decode_split(
        key: str, split_index: int, num_splits: int, body: bytes | None
    ) -> Iterator[list]:
        summary = {"row_count": 0, "convertible": True}
        # Open outside the try: an unreachable store should fail the task, not mark the file corrupt.
        source = tree.open(key) if tree else pa.BufferReader(body)
        try:
            with source:
                file = pq.ParquetFile(source)
                summary["exact_schema"] = _schema_signature(
                    file.schema_arrow
                ) == _schema_signature(target_schema)
                row_groups = range(split_index, file.num_row_groups, num_splits)
                for batch in file.iter_batches(
                    row_groups=row_groups, use_threads=False
                ):
                    columns, is_lossless = _convert_batch(batch, target_schema)
                    summary["row_count"] += batch.num_rows
                    summary["convertible"] &= is_lossless
                    if with_rows:
                        null_columns = [
                            pa.nulls(batch.num_rows, dtype)
                            for dtype in summary_schema.types
                        ]
                        yield [pa.repeat(True, batch.num_rows), *columns, *null_columns]
        except MemoryError:
            raise
        except (pa.ArrowException, OSError, ValueError) as error:
            summary["error"] = f"{type(error).__name__}: {error}"
        yield [
            [False],
            *([None] for _ in target_schema),
            *([summary.get(name)] for name in summary_schema.names),
        ]

    output_schema = f"is_row boolean, {schema}, {_FINDINGS}"
    return expand_files(
        files, decode_split, files.columns, ["object_key"], output_schema
    )


def decode_bodies(files: DataFrame, schema: str) -> DataFrame:
    """Like ``decode_files``, but read each file's contents from the ``body`` column."""
    splits_df = files.selectExpr("object_key", "0 AS share", "1 AS shares", "body")
    return _decode_parquet(splits_df, None, schema, with_rows=True)


def decode_files(
    store: Store, files: Manifest, schema: str, with_rows: bool = True
) -> DataFrame:
    """Decode entire files into ``schema``, matching column names case-insensitively.

    The result contains data rows, where ``is_row`` is true, and summary rows for each file, which
    ``summarize_files`` aggregates. ``with_rows=False`` returns only the summary rows.
    """
    splits_df = files.files.withColumn(
        "shares", expr(f"size_bytes DIV {SHARE_BYTES} + 1")
    )
    splits_df = splits_df.selectExpr(
        "object_key",
        "explode(sequence(0, shares - 1)) AS share",
        "shares",
        "binary(NULL) AS body",
    )
    partitioned_df = files.with_files(splits_df).spread("object_key", "share")
    return _decode_parquet(partitioned_df, store.tree, schema, with_rows)


def summarize_files(decoded_df: DataFrame, *row_aggregates: Column) -> DataFrame:
    """Return one summary row per file, including any extra ``row_aggregates``.

    Unreadable files have ``error`` set; all others have ``row_count``. ``exact_schema`` is true if
    the file matches the target schema, and ``convertible`` if all its values cast losslessly.
    """
    return decoded_df.groupBy("object_key").agg(
        F.max("error").alias("error"),
        when(count("error") == 0, F.sum("row_count")).alias("row_count"),
        bool_and("exact_schema").alias("exact_schema"),
        bool_and("convertible").alias("convertible"),
        *row_aggregates,
    )


def read_rows(
    store: Store, files: Manifest, schema: str, nearest: bool = False
) -> DataFrame:
    """Return the files' rows with their ``object_key``, failing if a file can't be fully read.

    A lossy cast also fails unless ``nearest`` is set, in which case the nearest representable
    value is used, or null if there is none.
    """
    is_valid = expr(f"is_row OR (error IS NULL AND (convertible OR {nearest}))")
    error_message = concat_ws(" ", lit("can't read"), "object_key", "error")
    row_filter = when(is_valid, col("is_row")).otherwise(raise_error(error_message))
    names = StructType.fromDDL(schema).names
    return (
        decode_files(store, files, schema)
        .where(row_filter)
        .select("object_key", *names)
    )
