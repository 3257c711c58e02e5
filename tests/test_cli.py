from __future__ import annotations

import uuid

import pyarrow.parquet as pq
import pytest

from ledgerlake import cli
from ledgerlake.operators.requests import REQUEST_SCHEMA
from ledgerlake.sources.jdbc import SETTINGS_PREFIX
from ledgerlake.streaming.requests import HourlyIngestHealth
from tests.support import (
    RUN_HOUR,
    ORDER_HEADER,
    RUN_TIME,
    to_multiset,
    read_files_on_disk,
    read_parquet_rows,
    put,
)

ORDERS_TABLE = "sales_and_accounting_raw"


@pytest.fixture
def run(spark, frame, tmp_path):
    """Run a CLI command and return its report rows. ``+name`` expands to ``--name=<tmp_path>/name``."""
    registry = frame(
        [("T", "erp", "out")],
        "client_id string, source_system string, export_root string",
    )
    registry.write.parquet(str(tmp_path / "registry"))

    def run_command(command: str, *extra_args: str) -> list[dict]:
        report_path = tmp_path / uuid.uuid4().hex
        args = [
            f"--{arg[1:]}={tmp_path / arg[1:]}" if arg.startswith("+") else arg
            for arg in command.split()
        ]
        cli.main([*args, *extra_args, "--report", str(report_path)], spark)
        return pq.read_table(report_path).to_pylist()

    return run_command


def test_runs_pipeline_step_by_step(run, new_store, tmp_path):
    put(
        new_store("outbox"),
        {f"T/erp/{ORDERS_TABLE}.csv": f"{ORDER_HEADER}junk;1;1\na;1,5;\n"},
    )
    run_time_option = f"--run-time {RUN_TIME.isoformat()}"

    assert run(f"upload +outbox +raw {run_time_option}")[0]["outcome"] == "landed"
    assert run("waiting +raw +registry")[0]["file_count"] == 1
    assert run("classify +raw")[0]["fits_raw_dialect"]
    assert run("check-landed +raw --tenants T")[0]["verdict"] == "ok"
    assert RUN_HOUR in run(f"organize +raw {run_time_option}")[0]["history_key"]
    assert run("archive-changed +raw")[0]["state"] == "unchanged"
    assert run("restore +raw --as-of 2024-02-01")[0]["snapshot_hour"] == RUN_HOUR
    assert len(run("crawl +raw")) == 3
    assert run("clean +raw +clean --amount-type decimal")[0]["rows_valid"] == 1
    assert run("check-clean +clean --amount-type decimal")[0]["verdict"] == "ok"
    assert run("load-ledger +raw +clean") == []
    assert (
        run("watch +raw +clean +drive +registry +checkpoint")[0]["exported_rows"] == 1
    )
    assert run("upload-and-export +outbox +raw +clean +drive +registry") == []
    assert run("check-clean +clean")[0]["verdict"] == "ok"
    assert run("export +clean +drive +registry --resume")[0]["delivered"]
    assert run("check-export +clean +drive +registry")[0]["finding"] == "current"
    assert run("merge-orders +raw +clean")[0]["first_seen_hour"] == RUN_HOUR
    assert (
        run("compact +clean +target")
        == run("removal-list", f"--store={tmp_path}/clean")
        == []
    )
    assert [
        row["snapshot_hour"] for row in run("expire +raw +clean") if row["expired"]
    ] == [RUN_HOUR]
    assert any(
        RUN_HOUR in file["object_key"]
        for file in run("removal-list", f"--store={tmp_path}/raw")
    )
    assert len({file["zone_name"] for file in run("inventory +raw +clean")}) == 5
    assert [row["row_count"] for row in run("backfill +raw +clean")] == [1]
    assert read_parquet_rows(new_store("drive"), "out/", "IDCOMMESSA") == to_multiset(
        "a"
    )


def test_extracts_orders_from_database_and_exports_to_drive(
    run, new_store, frame, configure
):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    configure(f"{SETTINGS_PREFIX}url", url)
    frame(
        [("T", 1, "junk", "1", RUN_TIME), ("T", 2, "a", "2,5", RUN_TIME)],
        "client_id string, id int, idcommessa string, valore_ordine_raw string, "
        "updated_at timestamp_ntz",
    ).coalesce(1).write.option("createTableColumnTypes", "client_id varchar(9)").jdbc(
        url, "job_orders"
    )

    assert run("extract +output --extracts job_orders:id")[0]["row_count"] == 2
    join_spec = "pairs=job_orders LEFT JOIN job_orders USING id"
    assert run("extract +output --extracts", join_spec)[0]["column_count"] == 10
    assert run("check-extract +output --extracts", join_spec)[0]["same_rows"]
    assert run("check-extract +output --extracts job_orders")[0]["same_rows"]
    assert len(run("extract-changes +raw --table job_orders --key id")) == 2
    run(
        "extract-and-land +raw +registry --extracts",
        f"{ORDERS_TABLE}=SELECT * FROM job_orders",
    )
    assert run("workflow +raw +clean +drive +registry")[0]["rows_valid"] == 1
    exported = read_parquet_rows(
        new_store("drive"), "out/", "IDCOMMESSA", "VALORE_ORDINE"
    )
    assert exported == to_multiset([("a", 2.5)])


def test_cleans_catalog_table_for_given_tenants(run, spark, new_store, awkward_dir):
    spark.read.parquet(
        str(awkward_dir / f"{ORDERS_TABLE}.parquet")
    ).createOrReplaceGlobalTempView(ORDERS_TABLE)
    (audit,) = run(
        "clean --database global_temp +clean --tenants Acme --skip-rows 2 --append"
    )
    assert audit["client_id"] == "Acme"
    assert all(
        key.startswith("clean_data/acme/")
        for key in read_files_on_disk(new_store("clean"))
    )


def test_converted_upload_is_published_and_cleaned_by_database_name(run, new_store):
    json_lines = (
        '{"idcommessa": "junk"}\n{"idcommessa": "007", "valore_ordine_raw": 1.50}\n'
    )
    put(new_store("uploads"), {"T/raw_data/shop/orders": json_lines})
    assert run("convert +uploads +raw")[0]["converted_records"] == 2
    for _ in range(2):
        (table,) = run("publish +raw --tenant T")
    run(f"clean --database {table['database']} +clean --tenants T")
    cleaned = read_parquet_rows(new_store("clean"), "", "IDCOMMESSA", "VALORE_ORDINE")
    assert cleaned == to_multiset([("007", 1.5)])


def test_monitors_request_log(run, frame, new_store, tmp_path):
    request = (1, RUN_TIME, "T", "erp", "a.csv", "False", 204, RUN_TIME, 5)
    frame([request], REQUEST_SCHEMA).write.parquet(str(tmp_path / "requests"))
    (batch,) = run("monitor +requests +store +checkpoint")
    assert batch["stalled"]
    assert HourlyIngestHealth(new_store("store")).read().first().stored_bytes == 5


def test_runs_query_by_name(spark, awkward_dir, capsys):
    cli.main(
        ["query", "--name", "validation_audit", "--data-dir", str(awkward_dir)], spark
    )
    assert "rows_dropped" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="validation_audit"):
        cli.main(["query", "--name", "nothing", "--data-dir", str(awkward_dir)], spark)
