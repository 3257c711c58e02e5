from __future__ import annotations

import threading
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, expr, lit

from ledgerlake import scratch
from ledgerlake.concurrency import run_concurrently
from ledgerlake.operators.joins import BROADCAST_SETTING
from ledgerlake.sources import filesystem, manifest, stored_table
from ledgerlake.sources import store as store_module
from ledgerlake.sources.datasets import ALREADY_GROUPED, DATASET, write_datasets
from ledgerlake.sources.manifest import MIN_TASKS, TASK_BYTES, Manifest, for_each_file
from ledgerlake.sources.store import WorkingCopy
from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.sources.transfer import copy_files
from tests.support import (
    to_multiset,
    make_clean_table,
    get_store_path,
    list_keys,
    read_files_on_disk,
    parquet_bytes,
    read_parquet_rows,
    put,
)

EDGE_CASE_KEYS = [
    "a/.hidden",
    "a/_SUCCESS",
    "a/b/c d%25 [e]:*.gz",
    "a/è\U0001f600",
    "a//x",
    "a/../../y",
    "~",
]


def test_object_keys_are_literal_and_cannot_escape_root(store, tmp_path):
    put(store, {key: key for key in EDGE_CASE_KEYS} | {"empty": ""})
    bodies_df = store.read_files(store.list_files()).select("object_key", "body")
    assert to_multiset(bodies_df) == to_multiset(
        [*((key, key.encode()) for key in EDGE_CASE_KEYS), ("empty", b"")]
    )
    assert list(tmp_path.iterdir()) == [get_store_path(store)]


def test_listing_missing_folder_returns_no_files(store, frame):
    assert store.list_files().count == 0
    put(store, {"file": "x"})
    assert (
        store.list_files(frame([("nowhere/",), ("file/",)], "folder string")).count == 0
    )


def test_parallel_listing_returns_each_file_once(store, monkeypatch):
    monkeypatch.setattr(store_module, "WALK_SECONDS", 0)
    monkeypatch.setattr(filesystem, "PAGE_ENTRIES", 2)
    expected_keys = [
        f"t{tenant}/zone/{subdir}f"
        for tenant in range(5)
        for subdir in ("", "a/", "a/b/")
    ]
    put(store, dict.fromkeys([*expected_keys, "top", "t1/zone2/f", "t1/file"], "xy"))
    listing = store.list_files(levels=(None, ["zone"]))
    assert to_multiset(listing.files.select("object_key")) == to_multiset(
        zip(expected_keys)
    )
    assert (listing.count, listing.total_bytes, listing.largest) == (15, 30, 2)


def test_partition_count_scales_with_data_volume(frame):
    files_df = frame([("a",)], "object_key string")
    small = Manifest(files_df, 1, 10, 10)
    large = Manifest(files_df, 900, 500 * TASK_BYTES, TASK_BYTES)
    assert [m.spread("object_key").rdd.getNumPartitions() for m in (small, large)] == [
        MIN_TASKS,
        500,
    ]


def test_files_are_repartitioned_even_after_aggregation(spark):
    files_df = spark.range(100).selectExpr("string(id) AS object_key").distinct()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = Manifest(
        files_df, 100, num_partitions * TASK_BYTES, TASK_BYTES
    ).spread("object_key")
    result_df = for_each_file(
        repartitioned_df, lambda key: (True,), ["object_key"], "done boolean"
    )
    assert result_df.rdd.getNumPartitions() == num_partitions


def test_retire_soft_deletes_files_in_user_provided_store(store):
    put(store, {"a": "1", "b": "2", "c": "3"})
    store.retire(store.list_files().where("object_key != 'c'"))
    assert list_keys(store) == {"c"}
    assert set(read_files_on_disk(store)) == {"a", "b", "c"}

    put(store, {"a": "landed again"})
    assert list_keys(store) == {"a", "c"}
    assert to_multiset(store.removal_list().select("object_key")) == to_multiset(
        [("b",)]
    )


def test_parquet_scan_excludes_soft_deleted_files(new_store):
    store = new_store("a b+[c]")
    files = {
        f"f/{name}.parquet": parquet_bytes(make_clean_table((name, 1, "t")))
        for name in ("a+ %", "b")
    }
    put(store, files)
    store.retire(store.list_files().where("object_key != 'f/b.parquet'"))
    assert to_multiset(store.read_parquet("f/", "idcommessa string")) == to_multiset(
        [("b",)]
    )


def test_working_copy_deletes_only_files_unchanged_since_listing(spark):
    working_copy = WorkingCopy(spark)
    assert working_copy.tree.root.startswith(
        "file:" + spark.conf.get(scratch.CHECKPOINT_SETTING)
    )
    put(working_copy, {"a": "1", "b": "2"})
    listing = working_copy.list_files()
    put(working_copy, {"b": "rewritten"})
    working_copy.retire(listing)
    working_copy.retire(listing)
    assert read_files_on_disk(working_copy) == {"b": b"rewritten"}


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.ledgerlake.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.materialize(spark.range(1))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        files = [Path(urlsplit(file).path) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize(("quick_seconds", "in_turn"), [(3_600, 5), (-1, 1)])
def test_uses_worker_threads_only_for_slow_store(
    frame, monkeypatch, quick_seconds, in_turn
):
    def tag_with_main_thread_flag(key):
        return key, threading.current_thread() is threading.main_thread()

    monkeypatch.setattr(manifest, "QUICK_FILE_SECONDS", quick_seconds)
    keys = ["a", None, "b", "b", ""]
    files_df = frame(zip(keys), "object_key string").coalesce(1)
    result_df = for_each_file(
        files_df,
        tag_with_main_thread_flag,
        ["object_key"],
        "seen string, in_turn boolean",
        waits=True,
    )
    assert to_multiset(result_df) == to_multiset(
        (key, key, index < in_turn) for index, key in enumerate(keys)
    )


def test_copy_runs_once_and_resolves_conflicts_by_max_source_key(store, new_store):
    target = new_store("target")
    put(store, {"a/x": "first", "b/x": "second"})
    listing = store.list_files()
    copy_plan = listing.with_files(listing.files.withColumn("dest_key", lit("x")))
    copies_df = copy_files(copy_plan, store, target)
    assert read_files_on_disk(target) == {"x": b"second"}

    put(target, {"x": "changed"})
    assert to_multiset(copies_df) == to_multiset([("x", "b/x", None)])
    assert read_files_on_disk(target) == {"x": b"changed"}


def test_copy_failure_raises_or_is_recorded_with_keep_going(store, new_store):
    target = new_store("target")
    put(store, {"good": "1", "blocked": "2"})
    target.tree.make_folder("blocked/")
    listing = store.list_files()
    copy_plan = listing.with_files(
        listing.files.withColumn("dest_key", col("object_key"))
    )

    with pytest.raises(PySparkException, match="blocked"):
        copy_files(copy_plan, store, target)
    copies_df = copy_files(copy_plan, store, target, keep_going=True)

    assert to_multiset(
        copies_df.where("error IS NOT NULL").select("dest_key")
    ) == to_multiset([("blocked",)])
    assert [
        path.name for path in get_store_path(target).rglob("*") if path.is_file()
    ] == ["good"]


def test_copies_large_file_to_object_store_without_rename(store, monkeypatch):
    put(store, {"small": "1", "large": "123"})
    mock_s3 = Mock(wraps=store.tree._fs, type_name="s3", equals=lambda other: True)
    monkeypatch.setattr(store.tree, "_fs", mock_s3)
    monkeypatch.setattr(filesystem, "_MAX_REMOTE_COPY_BYTES", 2)
    for name in ("small", "large"):
        store.tree.copy_from(store.tree, name, f"copy of {name}")
    assert read_files_on_disk(store, "copy") == {
        "copy of small": b"1",
        "copy of large": b"123",
    }
    assert (mock_s3.copy_file.call_count, mock_s3.move.call_count) == (1, 0)


def test_move_is_idempotent(store):
    put(store, {"a": "1"})
    store.tree.move("a", "b")
    store.tree.move("a", "b")
    assert read_files_on_disk(store) == {"b": b"1"}
    with pytest.raises(OSError):
        store.tree.move("a", "c")


def test_overwrites_only_targeted_datasets(spark, store, frame):
    names = ["", "a", "A", "x" * 150]
    targets = [(name, f"folder/{index}-") for index, name in enumerate(names)]
    schema = f"{DATASET} string, prefix string"
    df = spark.range(0, 3, 1, 3).withColumn(DATASET, explode(lit(names)))

    parts_df, row_count = write_datasets(
        store, df, frame(targets, schema), layout=ALREADY_GROUPED
    )
    assert (parts_df.count(), row_count) == (12, 12)
    write_datasets(
        store, df.where(f"{DATASET} = 'a' AND id = 2"), frame(targets[:2], schema)
    )

    actual = [
        sorted(read_parquet_rows(store, prefix, "id").elements())
        for _, prefix in targets
    ]
    assert actual == [[], [(2,)], [(0,), (1,), (2,)], [(0,), (1,), (2,)]]
    assert not list((get_store_path(store) / "_ledgerlake" / "staging").iterdir())


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_upsert_keeps_latest_row_per_key_across_compaction(
    store, frame, monkeypatch, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    monkeypatch.setattr(stored_table, "MAX_LAYERS", 2)
    table = StoredTable(store, "t", "k int, v int", ["k"])
    expected = {}
    assert table.read().count() == 0
    for step in range(5):
        changes = {step: step, None: step, 0: None if step % 2 == 0 else step}
        table.upsert(frame(changes.items(), "k int, v int"), step=step)
        expected |= changes
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert table.notes == {"step": 4}
    assert any(stored_table.find_unused_table_folders(store))


def test_failed_write_leaves_stored_table_unchanged(spark, store):
    table = StoredTable(store, "t", "id bigint", ["id"])
    table.upsert(spark.range(2), run=1)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(expr("IF(id < 8, id, raise_error('x')) id")), run=2
        )
    assert (to_multiset(table.read()), table.notes) == (
        to_multiset([(0,), (1,)]),
        {"run": 1},
    )
