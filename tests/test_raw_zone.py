"""Tests for uploads and the jobs that process landed files."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from ledgerlake.plans import landed, raw_zone
from ledgerlake.plans.retention import expire_history
from ledgerlake.plans.upload import land_files, open_gateway
from ledgerlake.sources.arrivals import ArrivalLog
from ledgerlake.sources.catalog import RawCatalog
from tests.support import (
    RUN_HOUR,
    RUN_TIME,
    to_multiset,
    get_store_path,
    list_keys,
    read_files_on_disk,
    read_parquet_rows,
    put,
)


def test_upload_restart_sends_only_pending_files(store, new_store):
    outbox = new_store("outbox")
    put(
        outbox,
        {
            "t/erp/a": "1",
            "t/erp/b": "2",
            "t/erp/c": "3",
            "t/erp/old/d": "4",
            "t/note": "5",
        },
    )
    store.tree.make_folder("t/raw_data/erp/a/")

    def gateway_rejecting_b(files_df):
        return open_gateway(files_df).withColumn(
            "request_status", expr("IF(file_name = 'b', 403, 200)")
        )

    def read_last_file_flags():
        return to_multiset(ArrivalLog(store).read().select("file_name", "last_file"))

    first_run_df = land_files(
        outbox, store, RUN_TIME, gateway_rejecting_b
    ).files.select("file_name", "outcome")
    assert to_multiset(first_run_df) == to_multiset(
        [("a", "upload_failed"), ("b", "request_failed"), ("c", "landed")]
    )
    assert read_last_file_flags() == to_multiset([("c", "False")])

    (get_store_path(store) / "t/raw_data/erp/a").rmdir()
    second_run_df = land_files(outbox, store, RUN_TIME).files.select(
        "file_name", "outcome"
    )
    assert to_multiset(second_run_df) == to_multiset([("a", "landed"), ("b", "landed")])
    assert read_last_file_flags() == to_multiset(
        [("a", "False"), ("b", "True"), ("c", "False")]
    )
    assert list_keys(outbox) == {"t/erp/old/d", "t/note"}


def test_organize_is_idempotent_and_preserves_existing_files(store):
    existing_files = {
        "t/raw_data/erp/deep/a.csv": b"new",
        "t/historical_raw_data/2023_01_01_00/a.csv": b"old",
        "t/data_catalog/b/b.csv": b"old",
        "t2/raw_data/erp/a.csv": b"not asked for",
    }
    put(store, existing_files)
    added_files = {
        f"t/historical_raw_data/{RUN_HOUR}/a.csv": b"new",
        "t/data_catalog/a/a.csv": b"new",
    }
    for _ in range(2):
        raw_zone.organize_raw_zone(store, RUN_TIME, ["t", "missing"])
        assert read_files_on_disk(store) == existing_files | added_files


def test_empty_landing_zone_logs_warning_and_writes_nothing(store, caplog):
    assert raw_zone.organize_raw_zone(store, RUN_TIME).files.count() == 0
    assert "no files have landed" in caplog.text
    assert not get_store_path(store).exists()


def test_organize_raises_on_copy_failure(store):
    put(store, {"t/raw_data/erp/a.csv": "x"})
    store.tree.make_folder("t/data_catalog/a/a.csv/")
    with pytest.raises(PySparkException):
        raw_zone.organize_raw_zone(store, RUN_TIME)


def test_archives_only_changed_files_even_after_restart(store):
    put(store, {"t/raw_data/erp/same": "1", "t/raw_data/erp/edited": "2"})
    raw_zone.archive_changed_files(store, RUN_TIME - timedelta(hours=1))
    put(store, {"t/raw_data/erp/edited": "3"})
    for _ in range(2):
        states_df = raw_zone.archive_changed_files(store, RUN_TIME).files.select(
            "file_name", "state"
        )
        assert to_multiset(states_df) == to_multiset(
            [("same", "unchanged"), ("edited", "changed")]
        )
        assert list(
            read_files_on_disk(store, f"t/historical_raw_data/{RUN_HOUR}").values()
        ) == [b"3"]


def test_restore_replaces_staged_files_and_preserves_history(store):
    unchanged_files = {
        "t/historical_raw_data/2023_01_01_00/a.csv": b"id\n1\n",
        "t/historical_raw_data/2023_02_01_00/a.csv": b"id\n2\n",
        "t/raw_data/erp/a.csv": b"id\n3\n",
        "u/data_catalog/a/a.csv": b"id\n4\n",
    }
    put(
        store,
        unchanged_files
        | {"t/data_catalog/a/a.csv": b"id\n3\n", "t/data_catalog/a/a.1": b"id\n5\n"},
    )
    raw_zone.restore_staging(store, datetime(2023, 1, 15), ["t"])
    live_files = {
        key: body
        for key, body in read_files_on_disk(store).items()
        if key in list_keys(store)
    }
    assert live_files == unchanged_files | {"t/data_catalog/a/a.csv": b"id\n1\n"}


def test_recrawl_updates_only_selected_tenants(store):
    put(
        store,
        {
            "Beta/raw_data/erp/t.csv": "a\n1\n",
            "Beta/raw_data/erp/T.csv": "b\n2\n",
            "BETA/raw_data/erp/t.csv": "c\n3\n",
            "Beta/data_catalog/t/t.old": "stale\n0\n",
        },
    )
    raw_zone.crawl_raw_catalog(store)
    store.retire(store.list_files().where("object_key = 'Beta/raw_data/erp/T.csv'"))
    put(
        store,
        {
            "Beta/raw_data/erp/t.csv": "a;d.e\n1;2\n3\n",
            "BETA/raw_data/erp/t.csv": "f\n4\n",
        },
    )

    catalog = raw_zone.crawl_raw_catalog(store, ["Beta"])

    tables_df = catalog.tables().select(
        "client_id", "table_name", "row_count", "skipped_records"
    )
    assert to_multiset(tables_df) == to_multiset(
        [("Beta", "t", 1, 1), ("BETA", "t", 1, 0)]
    )
    assert catalog.table("Beta", "t").first().asDict() == {"a": "1", "d.e": "2"}
    assert catalog.table("BETA", "t").first().asDict() == {"c": "3"}
    with pytest.raises(LookupError):
        catalog.table("Beta", "T")


def test_table_registered_without_profiling_supports_type_inference(store):
    put(
        store,
        {"t/data_catalog/a/a.1": "id\n1\n", "t/data_catalog/a/a.2": "n;id\nx;2\n"},
    )
    catalog = RawCatalog(store)
    catalog.register_raw_tables(profile=False)
    columns_df = catalog.columns().select(
        "column_name", "file_count", "data_type", "row_count"
    )
    assert to_multiset(columns_df) == to_multiset(
        [("id", 2, None, None), ("n", 1, None, None)]
    )
    assert to_multiset(catalog.table("t", "a", infer=True)) == to_multiset(
        [(1, None), (2, "x")]
    )


def test_invalid_files_are_copied_to_quarantine(store):
    # The invalid files are synthetic.
    invalid_files = {
        "erp/empty": b"",
        "erp/latin": b"a\ncitt\xe0\n",
        "crm/latin": b"a\n1;2\n",
    }
    files = {
        f"t/raw_data/{key}": body
        for key, body in (invalid_files | {"erp/header": b"a\n"}).items()
    }
    put(store, files)
    landed.validate_landed_files(store)
    assert read_files_on_disk(store) == files | {
        f"t/quarantine/{key}": body for key, body in invalid_files.items()
    }


def test_invalid_ledger_records_are_quarantined_once(store, new_store):
    clean_store = new_store("clean")
    key = "T/raw_data/erp/transaction_details.csv"
    put(store, {key: "TRANSACTION_ID;AMOUNT\n1.0;2.5\n;1\n2;1,5\n3\n"})
    for _ in range(2):
        landed.load_landed_table(store, clean_store)
    assert read_parquet_rows(
        clean_store, "transaction_details/t/", "transaction_id"
    ) == to_multiset([(1,)])
    assert read_parquet_rows(
        clean_store, "quarantine/", "object_key", "record_no", "reason"
    ) == to_multiset(
        [
            (key, 2, "transaction_id is missing"),
            (key, 3, "amount doesn't fit its type"),
            (key, 4, "wrong number of fields"),
        ]
    )


def test_expiry_retains_latest_snapshot_and_non_snapshot_files(store, new_store):
    clean_store = new_store("clean")
    retained_keys = {
        "t/historical_raw_data/2023_02_01_00/a",
        "t/historical_raw_data/2022/a",
        "t/historical_raw_data/2022_01_01_00",
        "t/raw_data/2022_01_01_00/a",
    }
    put(
        store,
        dict.fromkeys(
            retained_keys | {"t/historical_raw_data/2023_01_01_00/deep/a"}, "x"
        ),
    )
    hours = ["2023_12_03_14", "2023_12_03_15", "2024_01_01_00"]
    put(clean_store, {f"historical_clean_data/t/{hour}/a": "x" for hour in hours})
    for _ in range(2):
        expire_history(store, clean_store, RUN_TIME)
        assert list_keys(store) == retained_keys
        assert list_keys(clean_store) == {
            f"historical_clean_data/t/{hour}/a" for hour in hours[1:]
        }
