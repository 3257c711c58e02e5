"""Helpers for adding result columns to a DataFrame without column name collisions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.functions.text import column
from ledgerlake.llm.words import chunks


def unique_column_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def columns_except(rows: DataFrame, *names: str) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [column(name) for name in rows.columns if name.lower() not in excluded]


def sanitized_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def identity(id_column: str, text_column: str) -> Column:
    """Build a document key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    return struct(
        column(id_column).isNull().alias("nameless"),
        column(id_column).alias("id"),
        xxhash64(column(text_column)).alias("text_hash"),
    )


def filter_and_deduplicate(
    rows: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row for each ``key`` value present in the single-column ``keys_df``."""
    join_key = unique_column_name("key")
    deduplicated_df = rows.withColumn(join_key, key).dropDuplicates([join_key])
    return deduplicated_df.join(
        keys_df.toDF(join_key).hint("merge"), join_key, "left_semi"
    ).drop(join_key)


def append_computed_columns(
    rows: DataFrame,
    values: Column,
    compute: Callable[[pa.Array], Sequence[Any]],
    schema: str,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute`` to bounded chunks of ``values``.

    Only ``values`` is sent to Python workers, so column pruning still applies to the rest.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in chunks(batch):
                results = zip(compute(batch[chunk_slice]), fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # The generator blocks predicate pushdown, so filtering on the result doesn't rerun the UDF.
    return rows.select(
        *columns_except(rows, *output_schema.names), inline(array(compute_udf(values)))
    )
