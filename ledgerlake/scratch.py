"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, prevents side effects from running twice, and gives the
optimizer accurate size statistics where an estimate would be far off, such as after a file listing.
"""

from __future__ import annotations

import atexit
import logging
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.sources.filesystem import OwnedTree

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, OwnedTree] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scope", default=None)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with Spark's default filesystem so that tasks resolve the same location."""
    if urlsplit(path).scheme:
        return path
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return "file:" + os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path or a URI")
    return default_fs.rstrip("/") + path


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return "file:" + tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")


def get_run_folder(spark: SparkSession) -> str:
    """Return this process's subfolder of the shared folder. It is deleted on process exit."""
    shared_folder = _get_shared_folder(spark)
    with _lock:
        if shared_folder not in _run_folders:
            _run_folders[shared_folder] = OwnedTree(
                qualify_path(spark, shared_folder), "ledgerlake"
            )
            atexit.register(_run_folders[shared_folder].discard)
            is_implicitly_local = (
                _run_folders[shared_folder].root.startswith("file:")
                and ":" not in shared_folder
            )
            if is_implicitly_local and not spark.sparkContext.master.startswith(
                "local"
            ):
                log.warning(
                    "%s is taken to be mounted on every executor; give a URI",
                    shared_folder,
                )
        return _run_folders[shared_folder].root


def get_current_folder(spark: SparkSession) -> str:
    """Return the folder of the innermost ``short_lived`` block, falling back to the run folder."""
    return _scope.get() or get_run_folder(spark)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current scratch folder."""
    return f"{get_current_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this block on exit. Intended for long-running processes."""
    scope_folder = OwnedTree(get_run_folder(spark), "scope")
    token = _scope.set(scope_folder.root)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_folder.discard()


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` eagerly, once, and return a DataFrame backed by the Parquet output."""
    return _write(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    path = new_scratch_path(spark, "table")
    with short_lived(spark):
        return _write(compute(), path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *aliased_metrics)), observation.get


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame, e.g. of job arguments, that can be scanned without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
