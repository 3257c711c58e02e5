"""Test that a job's stage and task counts scale with its files, not with cluster size."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from ledgerlake.plans import workflow
from ledgerlake.sources import datasets
from ledgerlake.sources import store as store_module
from ledgerlake.sources.catalog import RawCatalog
from ledgerlake.sources.datasets import DATASET, RowLayout, write_datasets
from ledgerlake.sources.manifest import (
    MIN_TASK_BYTES,
    MIN_TASK_FILES,
    TASK_FILES,
    Manifest,
)
from ledgerlake.sources.transfer import copy_files
from tests.support import (
    ORDER_HEADER,
    RUN_TIME,
    to_multiset,
    counting_tasks,
    read_files_on_disk,
    read_parquet_rows,
    put,
)

TARGET_SCHEMA = f"{DATASET} string, prefix string"


def test_small_listing_and_copy_use_one_task_each(spark, frame, store, new_store):
    target_store = new_store("target")
    put(store, {"a/x": "1", "a/y": "2"})
    with counting_tasks(spark) as task_counts:
        listing = store.list_files(frame([("a/",)], "folder string"))
        copy_plan_df = listing.files.withColumn("dest_key", col("object_key"))
        copy_files(listing.with_files(copy_plan_df), store, target_store)
    assert task_counts == [1, 1]
    assert read_files_on_disk(target_store) == read_files_on_disk(store)


@pytest.mark.parametrize(
    ("count", "size", "tasks"),
    [(MIN_TASK_FILES + 1, 1, 2), (2, MIN_TASK_BYTES + 1, 2), (50 * TASK_FILES, 1, 50)],
)
def test_manifest_above_task_threshold_uses_multiple_partitions(
    frame, count, size, tasks
):
    manifest = Manifest.written(frame([("a",)], "object_key string"), count, size, size)
    assert manifest.spread("object_key").rdd.getNumPartitions() == tasks


@pytest.mark.parametrize("few", [0, 10])
def test_list_files_handles_duplicate_missing_null_and_no_folders(
    frame, store, monkeypatch, few
):
    def list_keys(*folders):
        listing = store.list_files(frame(zip(folders), "folder string"))
        return to_multiset(listing.files.select("object_key"))

    monkeypatch.setattr(store_module, "FEW_FOLDERS", few)
    put(store, {"a/x": "1", "b/x": "2"})
    assert list_keys("a/", "gone/", "a/") == to_multiset([("a/x",)])
    assert not list_keys()
    with pytest.raises(PySparkException):
        list_keys(None)


def test_small_dataset_write_launches_no_idle_tasks(spark, frame, store):
    df = spark.range(0, 3, 1, 1).withColumn(DATASET, lit("a"))
    with counting_tasks(spark) as task_counts:
        write_datasets(
            store, df, frame([("a", "a/")], TARGET_SCHEMA), layout=RowLayout(3)
        )
    assert task_counts == [1, 1, 1, 1]
    assert read_parquet_rows(store, "a/", "id") == to_multiset([(0,), (1,), (2,)])


@pytest.mark.parametrize("few", [0, 10])
def test_write_datasets_allows_null_key_and_rejects_duplicate_keys(
    frame, store, monkeypatch, few
):
    monkeypatch.setattr(datasets, "FEW_FOLDERS", few)
    df = frame([(1, None), (2, "a")], f"id bigint, {DATASET} string")
    write_datasets(store, df, frame([(None, "none/")], TARGET_SCHEMA))
    with pytest.raises(Exception, match="not a dataset of its own"):
        write_datasets(store, df, frame([("a", "one/"), ("a", "two/")], TARGET_SCHEMA))
    assert read_parquet_rows(store, "", "id") == to_multiset([(1,)])


def test_small_tenant_first_run_on_shared_lake_stays_within_task_budget(
    spark, frame, new_store
):
    lake = workflow.Lake(*map(new_store, ("raw", "clean", "drive")))
    put(lake.raw, {"other/data_catalog/n/n": "n\n1\n"})
    RawCatalog(lake.raw).register_raw_tables(["other"])
    put(
        lake.raw,
        {"t/raw_data/erp/sales_and_accounting_raw": f"{ORDER_HEADER}junk;1;1\na;1;\n"},
    )
    tenant_df = frame([("t", "t")], "client_id string, export_root string")

    with counting_tasks(spark) as task_counts:
        outcomes = workflow.run_tenants_concurrently(lake, tenant_df, RUN_TIME)

    assert len(task_counts) <= 30 and sum(task_counts) <= 40
    assert to_multiset(outcomes) == to_multiset([("t", 0, None)])
    assert read_parquet_rows(lake.drive, "t/", "IDCOMMESSA") == to_multiset("a")
