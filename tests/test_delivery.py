"""Tests for exports and the workflows that end with an export."""

from __future__ import annotations

from datetime import timedelta
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr, lit

from ledgerlake.operators.requests import REQUEST_SCHEMA
from ledgerlake.plans import export, workflow
from ledgerlake.plans.clean import clean_staged_orders
from ledgerlake.plans.raw_zone import crawl_raw_catalog
from ledgerlake.plans.triggers import TriggerLog
from ledgerlake.sources import datasets
from ledgerlake.sources.catalog import RawCatalog
from tests.support import (
    RUN_HOUR,
    ORDER_HEADER,
    RUN_TIME,
    to_multiset,
    get_store_path,
    read_files_on_disk,
    read_parquet_rows,
    put,
    stopping_at,
)

ORDERS_FILE = "sales_and_accounting_raw.csv"


@pytest.fixture
def lake(new_store) -> workflow.Lake:
    return workflow.Lake(*map(new_store, ("raw", "clean", "drive")))


@pytest.fixture
def tenants(frame):
    rows = [("Beta", "one"), ("BETA", "two"), ("idle", "three")]
    return frame(rows, "client_id string, export_root string")


def test_export_continues_after_delivery_and_archive_failures(lake, tenants, caplog):
    files = {f"clean_data/beta/{name}": name.encode() for name in "abc"}
    put(lake.clean, files)
    lake.drive.tree.make_folder("one/a/")
    lake.clean.tree.make_folder(f"historical_clean_data/beta/{RUN_HOUR}/b/")

    results = export.export_clean_files(
        lake.clean, lake.drive, tenants.where("client_id != 'BETA'"), RUN_TIME
    )

    archive_key = f"historical_clean_data/beta/{RUN_HOUR}/c"
    assert to_multiset(
        results.files.select("file_name", "delivered", "history_key")
    ) == to_multiset([("a", False, None), ("b", True, None), ("c", True, archive_key)])
    assert read_files_on_disk(lake.drive) == {"one/b": b"b", "one/c": b"c"}
    assert read_files_on_disk(lake.clean) == files | {archive_key: b"c"}
    assert "1 tenants have no clean files" in caplog.text


@pytest.mark.parametrize("own_only", [False, True])
def test_export_reports_one_row_per_tenant_and_file_regardless_of_file_name(
    lake, tenants, own_only
):
    own_file = f"tenant-{sha256(b'Beta').hexdigest()[:16]}-0"
    foreign_file = f"tenant-{'0' * 16}-0"
    put(
        lake.clean,
        {f"clean_data/beta/{name}": "x" for name in ("plain", own_file, foreign_file)},
    )

    results = export.export_clean_files(
        lake.clean, lake.drive, tenants, RUN_TIME, own_only=own_only
    )

    planned_keys = {
        f"{root}/{name}"
        for root in ("one", "two")
        for name in ("plain", own_file, foreign_file)
    }
    delivered_keys = (
        {"one/plain", "two/plain", f"one/{own_file}"} if own_only else planned_keys
    )
    assert to_multiset(
        results.files.select("export_key", "delivered", "withheld")
    ) == to_multiset(
        (key, key in delivered_keys, key not in delivered_keys) for key in planned_keys
    )
    assert set(read_files_on_disk(lake.drive)) == delivered_keys


def test_export_without_failures_has_no_join_in_query_plan(lake, tenants, capsys):
    put(lake.clean, {"clean_data/idle/a": "a"})
    results_df = export.export_clean_files(
        lake.clean, lake.drive, tenants, RUN_TIME
    ).files
    results_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert to_multiset(
        results_df.select("delivered", "history_key", "error", "archive_error")
    ) == to_multiset([(True, f"historical_clean_data/idle/{RUN_HOUR}/a", None, None)])


def test_export_raises_when_drive_is_unreachable(lake, tenants):
    get_store_path(lake.drive).write_text("a file where the drive should be")
    with pytest.raises(OSError):
        export.export_clean_files(lake.clean, lake.drive, tenants, RUN_TIME)


def test_resumed_export_sends_only_undelivered_or_rewritten_files(lake, tenants):
    put(lake.clean, {f"clean_data/idle/{name}": name for name in "abc"})

    def run_export(offset_hours):
        def add_mock_status(files_df):
            return files_df.withColumn(
                "status", expr("IF(file_name = 'a' AND tries = 1, 503, 201)")
            )

        run_ts = RUN_TIME + timedelta(hours=offset_hours)
        delivery_log_df = export.resume_export(
            lake.clean, lake.drive, tenants, run_ts, add_mock_status
        )
        return sorted(
            delivery_log_df.select("object_key", "tries", "delivered").collect()
        )

    assert [row[1:] for row in run_export(0)] == [(1, False), (1, True), (1, True)]
    put(lake.drive, {"three/b": "edited by the tenant"})
    put(lake.clean, {"clean_data/idle/c": "rewritten"})
    assert [row[1:] for row in run_export(1)] == [(2, True), (1, True), (1, True)]
    assert read_files_on_disk(lake.drive) == {
        "three/a": b"a",
        "three/b": b"edited by the tenant",
        "three/c": b"rewritten",
    }


def test_verify_exports_reports_finding_per_file(lake, tenants):
    put(
        lake.clean,
        {f"clean_data/idle/{name}": "1" for name in ("current", "outdated", "missing")},
    )
    put(
        lake.drive,
        {
            "three/current": "1",
            "three/outdated": "2",
            "three/surplus": "",
            "four/x": "",
        },
    )
    findings = export.verify_exports(lake.clean, lake.drive, tenants).select(
        "export_key", "finding"
    )
    names = ("current", "outdated", "missing", "surplus")
    assert to_multiset(findings) == to_multiset(
        (f"three/{name}", name) for name in names
    )


def test_workflow_produces_same_export_after_crash_in_each_stage(lake, tenants, caplog):
    put(
        lake.raw,
        {
            f"Beta/raw_data/erp/{ORDERS_FILE}": f"{ORDER_HEADER}broken\njunk;1;1\na;1,5;\nb;0;\n",
            f"BETA/raw_data/erp/{ORDERS_FILE}": f"{ORDER_HEADER}junk;1;1\nc;2;\n",
            "Beta/data_catalog/sales_and_accounting_raw/stale": f"{ORDER_HEADER}x;1;1\ny;1;1\n",
        },
    )
    for crash_point in [
        (RawCatalog, "register_raw_tables"),
        (datasets, "publish_parts"),
        (export, "archive_exported"),
    ]:
        with stopping_at(*crash_point):
            workflow.run_workflow(lake, tenants, RUN_TIME)
    result = workflow.run_workflow(lake, tenants, RUN_TIME)

    assert read_parquet_rows(lake.drive, "one/", "IDCOMMESSA") == to_multiset("a")
    assert read_parquet_rows(lake.drive, "two/", "IDCOMMESSA") == to_multiset("c")
    archived = read_parquet_rows(
        lake.clean, f"historical_clean_data/beta/{RUN_HOUR}/", "IDCOMMESSA"
    )
    assert archived == to_multiset("ac")
    assert to_multiset(result.audit) == to_multiset(
        [("Beta", 2, 1, 1, True), ("BETA", 1, 1, 0, False)]
    )
    assert "1 records with a wrong number of fields" in caplog.text


def test_trigger_survives_crash_and_untriggered_tenants_are_only_landed(
    lake, new_store
):
    outbox = new_store("outbox")
    body = f"{ORDER_HEADER}junk;1;1\na;1;\n"
    put(
        outbox,
        {
            f"whole/erp/{ORDERS_FILE}": body,
            f"partial/erp/{ORDERS_FILE}": body,
            "partial/erp/x": "",
        },
    )
    lake.raw.tree.make_folder("partial/raw_data/erp/x/")

    with stopping_at(workflow, "run_workflow"):
        workflow.upload_and_run(outbox, lake, RUN_TIME)
    for hours in (1, 2):
        workflow.upload_and_run(outbox, lake, RUN_TIME + timedelta(hours=hours))

    assert read_parquet_rows(
        lake.drive, "", "client_id_fk", "IDCOMMESSA"
    ) == to_multiset([("whole", "a")])
    assert list(read_files_on_disk(lake.raw, "partial/")) == [
        f"partial/raw_data/erp/{ORDERS_FILE}"
    ]
    assert to_multiset(
        TriggerLog(lake.clean).read().select("client_id", "exported_rows")
    ) == to_multiset([("whole", 1)])


def test_concurrent_runs_preserve_catalog_entries_and_profiles_and_isolate_failures(
    lake, tenants
):
    for tenant in ("Beta", "BETA", "idle"):
        orders_csv = f"{ORDER_HEADER}junk;1;1\n{tenant};1;\n"
        put(
            lake.raw,
            {
                f"{tenant}/raw_data/e/{ORDERS_FILE}": orders_csv,
                f"{tenant}/raw_data/e/n": "n\n1\n",
            },
        )
    catalog = crawl_raw_catalog(lake.raw, ["Beta"])
    lake.raw.tree.make_folder("idle/data_catalog/n/n/")

    outcomes = workflow.run_tenants_concurrently(lake, tenants, RUN_TIME)

    assert to_multiset(
        outcomes.selectExpr("client_id", "undelivered", "error IS NULL")
    ) == to_multiset([("Beta", 0, True), ("BETA", 0, True), ("idle", None, False)])
    column_types_df = (
        catalog.columns().where("table_name = 'n'").select("client_id", "data_type")
    )
    assert to_multiset(column_types_df) == to_multiset(
        [("Beta", "bigint"), ("BETA", None)]
    )
    assert read_parquet_rows(lake.drive, "", "IDCOMMESSA") == to_multiset(
        [("Beta",), ("BETA",)]
    )


def test_uncrawled_staged_orders_raise_instead_of_reading_as_empty(lake):
    folder = "t/data_catalog/sales_and_accounting_raw"
    put(lake.raw, {f"{folder}/1": f"{ORDER_HEADER}ragged\na;1;\n", f"{folder}/2": ""})
    put(lake.raw, {f"{folder}/3": ORDER_HEADER + "ragged\n" * 5_000 + "b;1;\nc;1;\n"})
    with pytest.raises(LookupError, match="weren't crawled"):
        clean_staged_orders(lake.raw, lake.clean, RUN_TIME, ["t"])
    RawCatalog(lake.raw).register_raw_tables()
    audit = clean_staged_orders(lake.raw, lake.clean, RUN_TIME, ["t"], skip_rows=2)
    assert to_multiset(audit) == to_multiset([("t", 1, 1, 0, False)])
    assert read_parquet_rows(lake.clean, "", "IDCOMMESSA") == to_multiset("c")


def test_trigger_stays_pending_until_export_completes(lake, frame):
    put(lake.raw, {f"t/raw_data/erp/{ORDERS_FILE}": f"{ORDER_HEADER}junk;1;1\na;1;\n"})
    trigger_df = frame(
        [(1, RUN_TIME, "t", "erp", ORDERS_FILE, "True", 204, RUN_TIME, 1)],
        REQUEST_SCHEMA,
    )
    trigger_log = TriggerLog(lake.clean)
    undelivered_counts = []

    def process_triggers(requests_df, status):
        def job(pending_df):
            result = workflow.run_workflow(
                lake,
                pending_df,
                RUN_TIME,
                lambda files_df: files_df.withColumn("status", lit(status)),
            )
            undelivered_counts.append(result.undelivered.count())
            return result.undelivered

        trigger_log.serve(requests_df, job, lake.drive)
        return to_multiset(trigger_log.read().select("request_id", "exported_rows"))

    assert process_triggers(trigger_df, 503) == to_multiset([])
    assert (
        process_triggers(trigger_df.limit(0), 201)
        == process_triggers(trigger_df, 201)
        == to_multiset([(1, 1)])
    )
    assert undelivered_counts == [1, 0]
