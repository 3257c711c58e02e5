"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.queries.tables import SCHEMAS
from ledgerlake.sources.filesystem import INTERNAL_FOLDER
from ledgerlake.sources.store import Store

RUN_TIME = datetime(2024, 1, 2, 15, 4, 5)
RUN_HOUR = "2024_01_02_15"
ORDER_HEADER = "IDCOMMESSA;VALORE_ORDINE_RAW;TOTALE_PREVENTIVO_COMMERCIALE_RAW\n"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a function to crash after ``after_calls`` calls and assert that the block raises."""
    original = getattr(owner, name)
    call_counter = count()

    def crashing_wrapper(*args, **options):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash(f"stopped at {name}")
        return original(*args, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped at"
    ):
        patch.setattr(owner, name, crashing_wrapper)
        yield


@contextmanager
def counting_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    task_counts += [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, treating NaNs as equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    return connection


def get_store_path(store: Store) -> Path:
    return Path(store.tree.root.removeprefix("file:"))


def put(store: Store, files: Mapping[str, str | bytes]) -> None:
    for key, body in files.items():
        store.tree.write(key, [body.encode() if isinstance(body, str) else body])


def read_files_on_disk(store: Store, prefix: str = "") -> dict[str, bytes]:
    """Read the files on disk, including logically deleted ones but excluding internal metadata."""
    root = get_store_path(store)
    paths_by_key = {
        str(path.relative_to(root)): path for path in root.rglob("*") if path.is_file()
    }
    return {
        key: path.read_bytes()
        for key, path in paths_by_key.items()
        if key.startswith(prefix) and not key.startswith(INTERNAL_FOLDER)
    }


def list_keys(store: Store, prefix: str = "") -> set[str]:
    keys = (row.object_key for row in store.list_files().files.collect())
    return {key for key in keys if key.startswith(prefix)}


def read_parquet_rows(store: Store, prefix: str, *columns: str) -> Counter:
    """Read rows directly from the Parquet files on disk, as an external reader would."""
    rows = Counter()
    for body in read_files_on_disk(store, prefix).values():
        rows += to_multiset(pq.read_table(pa.BufferReader(body), columns=list(columns)))
    return rows


def parquet_bytes(table: pa.Table, **options) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, **options)
    return sink.getvalue().to_pybytes()


def make_clean_table(*orders: tuple[str | None, float | None, str | None]) -> pa.Table:
    """Build an Arrow table with the clean file schema from ``(id, value, tenant)`` rows."""
    ids, values, tenants = zip(*orders) if orders else ((), (), ())
    return pa.table(
        {
            "IDCOMMESSA": pa.array(ids, pa.string()),
            "VALORE_ORDINE": pa.array(values, pa.float32()),
            "TOTALE_PREVENTIVO_COMMERCIALE": pa.array(values, pa.float32()),
            "client_id_fk": pa.array(tenants, pa.string()),
            "processed_date": pa.array(["2023-12-01"] * len(ids), pa.string()),
        }
    )
