"""Exact value counts with per-task memory usage that is independent of table size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlake.operators.joins import estimate_row_bytes

# Target input size per final aggregation task, as measured by ``estimate_row_bytes``.
TASK_BYTES = 32 << 20
# Size of the chunks that a scan task pre-aggregates.
_RUN_BYTES = 8 << 20


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``rows`` per ``client_id``, ``column_name`` and ``value``, including nulls.

    A plain ``groupBy`` holds all values of an input split in one hash table, which is costly for
    high-cardinality columns such as ids and amounts. Instead, small chunks are pre-aggregated so
    that frequent values don't cause skew, and the partial counts are summed with a partition count
    that scales with the table size. Estimating that size eagerly runs an extra pass over the table.
    """
    unpivoted_schema = table.unpivot(
        "client_id", list(columns), "column_name", "value"
    ).schema
    counts_schema = StructType([*unpivoted_schema, StructField("rows", LongType())])
    columns_by_alias = {f"_{index}": name for index, name in enumerate(columns)}
    value_type = unpivoted_schema["value"].dataType
    table = table.select(
        "client_id",
        *(
            col(name).cast(value_type).alias(alias)
            for alias, name in columns_by_alias.items()
        ),
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, _RUN_BYTES):
            for alias, name in columns_by_alias.items():
                groups = chunk.group_by(["client_id", alias], use_threads=False)
                counts = groups.aggregate([([], "count_all")])
                column_names = pa.repeat(name, counts.num_rows)
                arrays = [
                    counts["client_id"],
                    column_names,
                    counts[alias],
                    counts["count_all"],
                ]
                yield from pa.table(arrays, names=counts_schema.names).to_batches()

    estimated_bytes = (
        table.select(F.sum(estimate_row_bytes(table.schema))).first()[0] or 0
    )
    num_partitions = max(
        math.ceil(estimated_bytes / TASK_BYTES),
        table.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        table.mapInArrow(compute_partial_counts, counts_schema)
        .repartition(num_partitions, *unpivoted_schema.names)
        .groupBy(*unpivoted_schema.names)
        .agg(F.sum("rows").alias("rows"))
    )
