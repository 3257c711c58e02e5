"""File manifests and helpers for distributing per-file work across the cluster."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.scratch import materialize_with_metrics

# Target average workload per task, small enough that a failed task is cheap to retry.
TASK_BYTES = 256 << 20
TASK_FILES = 2_000
# Below these sizes, the overhead of an extra task outweighs the added parallelism.
MIN_TASK_BYTES = 8 << 20
MIN_TASK_FILES = 1_000
MIN_TASK_FOLDERS = 8
MIN_TASKS = 1
# Up to this many folders are inlined in the query plan, which avoids a shuffle and idle tasks.
FEW_FOLDERS = 1_000
# Concurrent requests per task, to hide the latency of a remote store.
WAITING_THREADS = 4
# The average time per file above which a thread pool is worth its overhead, and the minimum number
# of files to average over.
QUICK_FILE_SECONDS = 0.001
_TRIAL_FILES = 50

# Buffered results are flushed to Spark once they reach this size.
_BATCH_BYTES = 4 << 20


def repartition_into_tasks(rows: DataFrame, num_tasks: int, *by: str) -> DataFrame:
    """Repartition rows that represent expensive work into exactly ``num_tasks`` partitions."""
    # Partition by a hash: after an aggregation on the same plain columns, Spark would optimize this
    # shuffle away and then coalesce the small partitions into one.
    return rows.repartition(num_tasks, xxhash64(*by))


@dataclass(frozen=True)
class Manifest:
    """A DataFrame with one row per file, plus upper bounds on the file count and sizes.

    Spark sizes partitions by row data, but a hundred-byte manifest row can refer to gigabytes. The
    task count is instead derived from these bounds, which are measured when the files are listed.
    """

    files: DataFrame
    count: int
    total_bytes: int
    largest: int

    @staticmethod
    def volume() -> dict[str, Column]:
        """Return the aggregates over ``size_bytes`` that compute the bounds."""
        return {
            "count": F.count("size_bytes"),
            "total_bytes": coalesce(F.sum("size_bytes"), lit(0)),
            "largest": coalesce(F.max("size_bytes"), lit(0)),
        }

    @classmethod
    def of(cls, files: DataFrame) -> Manifest:
        """Materialize a file listing that has a ``size_bytes`` column and compute its bounds."""
        files, metrics = materialize_with_metrics(files, **cls.volume())
        return cls.written(files, **metrics)

    @classmethod
    def written(
        cls, files: DataFrame, count: int, total_bytes: int, largest: int
    ) -> Manifest:
        """Build a manifest from an already materialized file listing.

        If the work fits in one task, the listing is read as a single partition so that Spark can
        group and sort it without further shuffles.
        """
        manifest = cls(files, count, total_bytes, largest)
        if manifest.tasks > 1:
            return manifest
        is_single_file = len(files.inputFiles()) == 1
        return manifest.with_files(
            files.coalesce(1) if is_single_file else files.repartition(1)
        )

    @property
    def tasks(self) -> int:
        """The number of tasks to use for processing these files."""
        cores = self.files.sparkSession.sparkContext.defaultParallelism
        required_tasks = max(self.total_bytes / TASK_BYTES, self.count / TASK_FILES)
        max_useful_tasks = max(
            self.total_bytes / MIN_TASK_BYTES, self.count / MIN_TASK_FILES
        )
        return math.ceil(max(required_tasks, min(max_useful_tasks, cores), MIN_TASKS))

    def with_files(self, files: DataFrame) -> Manifest:
        """Return a copy with the same bounds. ``files`` must cover the same files or a subset."""
        return replace(self, files=files)

    def where(self, condition: Column | str) -> Manifest:
        return self.with_files(self.files.where(condition))

    def spread(self, *by: str) -> DataFrame:
        """Return the listing with one partition per task. A single task needs no shuffle."""
        num_tasks = self.tasks
        return (
            self.files.coalesce(1)
            if num_tasks == 1
            else repartition_into_tasks(self.files, num_tasks, *by)
        )


def _map_with_adaptive_threads(
    action: Callable[..., tuple], rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Apply ``action`` to each row, preserving order, and switch to a thread pool if it is slow.

    Starts sequentially because thread switching costs more than a fast call.
    """
    start_time = time.monotonic()
    for processed, row in enumerate(rows, start=1):
        yield action(*row)
        if (
            time.monotonic() - start_time
            > max(processed, _TRIAL_FILES) * QUICK_FILE_SECONDS
        ):
            break
    with ThreadPoolExecutor(WAITING_THREADS) as pool:
        yield from pool.map(lambda row: action(*row), rows)


def for_each_file(
    files: DataFrame,
    action: Callable[..., tuple],
    inputs: Sequence[str],
    outputs: str,
    drop: Sequence[str] = (),
    waits: bool = False,
) -> DataFrame:
    """Call ``action`` on the executors with each row's ``inputs`` and append the result columns.

    Tasks may be retried, so ``action`` must be idempotent. The result is lazy: materialize it if
    ``action`` has side effects. Set ``waits`` for I/O-bound actions with small results, which then
    switch to a thread pool if the store is slow.
    """
    output_schema = StructType.fromDDL(outputs)
    passthrough_fields = [field for field in files.schema if field.name not in drop]
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(output_schema)

    def apply_action(batch: pa.RecordBatch) -> Iterable[tuple]:
        arguments = [batch[name].to_pylist() for name in inputs]
        if not waits:
            return map(action, *arguments)
        return list(_map_with_adaptive_threads(action, zip(*arguments)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for processed, result in enumerate(apply_action(batch), start=1):
                results.append(result)
                buffered_bytes += sum(
                    len(value) for value in results[-1] if isinstance(value, bytes)
                )
                if processed == batch.num_rows or buffered_bytes >= _BATCH_BYTES:
                    passthrough = batch.select(passthrough_names).slice(
                        processed - len(results), len(results)
                    )
                    columns = map(pa.array, zip(*results), arrow_schema.types)
                    yield pa.record_batch(
                        [*passthrough.columns, *columns],
                        names=passthrough_names + arrow_schema.names,
                    )
                    results, buffered_bytes = [], 0

    return files.mapInArrow(
        process_partition, StructType(passthrough_fields + output_schema.fields)
    )


class BulkAction(NamedTuple):
    """A fast path that processes many files at once. ``takes`` selects the files by their inputs.

    ``action`` receives a list of those inputs and yields ``(indices, columns)`` chunks, where
    ``indices`` maps each output row to its file's position in the list.
    """

    takes: Callable[..., bool]
    action: Callable[[list[tuple]], Iterable[tuple[np.ndarray, Sequence]]]


def expand_files(
    files: DataFrame,
    action: Callable[..., Iterable[Sequence]],
    inputs: Sequence[str],
    keep: Sequence[str],
    outputs: str,
    bulk: BulkAction | None = None,
) -> DataFrame:
    """Flat-map each row to zero or more rows, each prefixed with the row's ``keep`` columns.

    ``action`` is called with a row's ``inputs`` and yields output in bounded chunks, each holding
    one list or array per column of ``outputs``.
    """
    output_schema = StructType.fromDDL(outputs)
    arrow_schema, keep = to_arrow_schema(output_schema), list(keep)

    def expand_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int | np.ndarray, Sequence]]:
        rows = list(zip(*(batch[name].to_pylist() for name in inputs)))
        bulk_indices = []
        for row_index, row in enumerate(rows):
            if bulk and bulk.takes(*row):
                bulk_indices.append(row_index)
            else:
                yield from ((row_index, columns) for columns in action(*row))
        if bulk_indices:
            row_indices = np.array(bulk_indices)
            for positions, columns in bulk.action(
                [rows[row_index] for row_index in bulk_indices]
            ):
                yield row_indices[positions], columns

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[np.ndarray], chunks: list
    ) -> pa.RecordBatch:
        indices = np.concatenate(row_indices)
        columns = [batch[name].take(indices) for name in keep] + pa.concat_batches(
            chunks
        ).columns
        return pa.record_batch(columns, names=keep + arrow_schema.names)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, chunks, buffered_bytes = [], [], 0
            for row_index, columns in expand_batch(batch):
                chunks.append(pa.record_batch(list(columns), schema=arrow_schema))
                row_indices.append(np.broadcast_to(row_index, chunks[-1].num_rows))
                buffered_bytes += chunks[-1].get_total_buffer_size()
                if buffered_bytes >= _BATCH_BYTES:
                    yield build_output_batch(batch, row_indices, chunks)
                    row_indices, chunks, buffered_bytes = [], [], 0
            if chunks:
                yield build_output_batch(batch, row_indices, chunks)

    input_df = files.select(*dict.fromkeys([*keep, *inputs]))
    return input_df.mapInArrow(
        process_partition,
        StructType(input_df.schema.fields[: len(keep)] + output_schema.fields),
    )
