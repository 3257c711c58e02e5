"""Tests for the jobs that write to the clean store."""

from __future__ import annotations

import shutil
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ledgerlake.operators.cleaning import clean_financials
from ledgerlake.plans import compaction
from ledgerlake.plans.clean import clean_orders, clean_with_quarantine, run_clean_job
from ledgerlake.plans.export import export_clean_files
from ledgerlake.plans.history import (
    OrderBook,
    backfill_clean_history,
    read_archived_orders,
)
from ledgerlake.plans.raw_zone import archive_changed_files
from ledgerlake.queries import storage
from ledgerlake.queries.history import UPSERT_CLEAN_ORDERS_SQL
from ledgerlake.queries.tables import read_table
from ledgerlake.sources import datasets, parquet_files
from ledgerlake.sources.store import WorkingCopy
from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.sources.tenant_tables import read_clean_orders
from ledgerlake.streaming.orders import CleanOrderStream
from tests import awkward_tables
from tests.support import (
    ORDER_HEADER,
    RUN_TIME,
    SimulatedCrash,
    to_multiset,
    make_clean_table,
    connect_duckdb,
    get_store_path,
    list_keys,
    read_files_on_disk,
    parquet_bytes,
    read_parquet_rows,
    put,
    stopping_at,
)


@pytest.fixture
def orders(frame):
    """Build raw orders from per-tenant amounts, which also serve as IDs, after a leading junk row."""

    def build(**amounts_by_tenant: list[str]):
        rows = [
            (tenant, "f", line_no, amount, amount, None)
            for tenant, amounts in amounts_by_tenant.items()
            for line_no, amount in enumerate(["999", *amounts], 1)
        ]
        return frame(
            rows,
            "client_id string, file_name string, line_no bigint, IDCOMMESSA string, "
            "VALORE_ORDINE_RAW string, TOTALE_PREVENTIVO_COMMERCIALE_RAW string",
        )

    return build


def _owned(store, prefix="clean_data/"):
    return read_parquet_rows(store, prefix, "client_id_fk", "IDCOMMESSA")


def test_clean_writes_expected_schema_and_reports_dropped_rows(orders, store, caplog):
    audit = clean_orders(orders(Acme=["1", "0", "n/d"], solo=[]), store, RUN_TIME)
    assert to_multiset(audit) == to_multiset(
        [("Acme", 3, 1, 2, True), ("solo", 0, 0, 0, False)]
    )
    assert "2 of 3 rows failed validation" in caplog.text
    (body,) = read_files_on_disk(store, "clean_data/acme/").values()
    schema = pq.read_schema(pa.BufferReader(body))
    assert (schema.names, schema.types) == (
        make_clean_table().schema.names,
        make_clean_table().schema.types,
    )


def test_cleans_plain_csv_table_for_given_tenant(spark, store, new_store, configure):
    configure("spark.sql.files.maxPartitionBytes", 64)
    source = new_store("source")
    valid_lines = "".join(f"{i:03};1;\n" for i in range(100))
    put(
        source,
        {
            "a b": f"junk;5;5\n{valid_lines}",
            "a!b": f"{valid_lines * 2}last;2,5;3\nfree;0;1\n",
        },
    )
    spark.sql(
        "CREATE TABLE plain_orders (job string, `value.eur` string, quote string) USING csv "
        f"OPTIONS (sep ';') LOCATION '{source.tree.root}'"
    )
    mapping = dict(zip(ORDER_HEADER.strip().split(";"), ["job", "value.eur", "quote"]))

    audit = run_clean_job("default", store, RUN_TIME, ["Acme"], "plain_orders", mapping)
    clean_df = clean_financials(
        spark.table("plain_orders"), RUN_TIME, client_id="Acme", mapping=mapping
    )

    assert to_multiset(audit) == to_multiset([("Acme", 302, 301, 1, True)])
    expected = to_multiset(
        [("Acme", f"{i:03}") for i in range(100)] * 3 + [("Acme", "last")]
    )
    assert (
        _owned(store)
        == to_multiset(clean_df.select("client_id_fk", "IDCOMMESSA"))
        == expected
    )
    with pytest.raises(ValueError, match="exactly one tenant"):
        run_clean_job("default", store, RUN_TIME, table="plain_orders")


def test_rerun_overwrites_only_selected_tenants(orders, store):
    clean_orders(
        orders(Beta=["1", "2"], BETA=["3"], gone=["4"], invalid=["5"]), store, RUN_TIME
    )
    rerun_df = orders(Beta=["6"], BETA=["7"], invalid=["0"])
    clean_orders(
        rerun_df, store, RUN_TIME + timedelta(days=1), ["Beta", "gone", "invalid"]
    )
    assert (
        _owned(store)
        == _owned(store, "clean_data/beta/")
        == to_multiset([("Beta", "6"), ("BETA", "3")])
    )


def test_retry_after_partial_append_does_not_duplicate_rows(orders, store, monkeypatch):
    clean_orders(orders(t=["1"]), store, RUN_TIME, append=True)
    first_day_files = read_files_on_disk(store)
    original_publish = datasets.publish_parts
    next_day = RUN_TIME + timedelta(days=1)

    def publish_subset_then_crash(store, moves, *args):
        original_publish(
            store, moves.where(~col("object_key").endswith("0.parquet")), *args
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(datasets, "MAX_ROWS_PER_FILE", 1)
        patch.setattr(datasets, "publish_parts", publish_subset_then_crash)
        clean_orders(orders(t=["2", "3", "4"]), store, next_day, append=True)
    clean_orders(orders(t=["2", "3", "4"]), store, next_day, append=True)

    assert _owned(store) == to_multiset(("t", order_id) for order_id in "1234")
    assert first_day_files.items() <= read_files_on_disk(store).items()


def test_every_raw_row_is_cleaned_or_quarantined_once_after_rerun(orders, store):
    for _ in range(2):
        clean_with_quarantine(orders(T=["1", " ", "x", "0,004", "-1"]), store, RUN_TIME)
    assert _owned(store) == to_multiset([("T", "1")])
    reasons = ["leading_row", "missing", "unreadable", "zero", "negative"]
    assert read_parquet_rows(
        store, "quarantine/orders/t/", "line_no", "reason"
    ) == to_multiset(zip([1, 3, 4, 5, 6], reasons))


def test_backfilling_one_snapshot_preserves_other_snapshots(orders, store):
    def make_snapshot(hour, **amounts_by_tenant):
        return orders(**amounts_by_tenant).withColumn("snapshot_hour", lit(hour))

    first_hour = "2023_01_01_00"
    second_hour = "2023_01_02_00"
    backfill_clean_history(
        make_snapshot(first_hour, t=["1"]).union(
            make_snapshot(second_hour, t=["2"], T=["3"])
        ),
        store,
    )
    backfill_clean_history(make_snapshot(second_hour, t=["4"]), store)
    assert _owned(store, f"historical_clean_data/t/{first_hour}/") == to_multiset(
        [("t", "1")]
    )
    assert _owned(store, f"historical_clean_data/t/{second_hour}/") == to_multiset(
        [("T", "3"), ("t", "4")]
    )


def test_incremental_archive_is_read_as_full_snapshot(store, new_store):
    part_key = "t/raw_data/erp/sales_and_accounting_raw.{}".format
    bodies = {1: "junk;1;\na;1;\n", 2: "b;2;\n", 3: "withdrawn;3;\n"}
    put(
        store,
        {part_key(part_no): ORDER_HEADER + body for part_no, body in bodies.items()},
    )
    archive_changed_files(store, RUN_TIME - timedelta(hours=1))
    put(store, {part_key(2): f"{ORDER_HEADER}b;20;\n"})
    store.retire(store.list_files().where(col("object_key") == part_key(3)))
    archive_changed_files(store, RUN_TIME)

    order_book = OrderBook(new_store("clean"))
    order_book.merge(read_archived_orders(store))

    assert to_multiset(
        order_book.read().select("idcommessa", "valore_ordine", "is_deleted")
    ) == to_multiset([("a", 1, False), ("b", 20, False), ("withdrawn", 3, True)])


def test_snapshot_merge_is_order_independent_and_idempotent(spark, awkward_dir, store):
    history_df = read_table(spark, str(awkward_dir), "historical_raw_orders")
    order_book = OrderBook(store)
    order_book.merge(history_df.where("snapshot_hour > '2023_12_15'"))
    rows_before_crash = to_multiset(order_book.read())
    with stopping_at(StoredTable, "_commit"):
        order_book.merge(history_df)
    assert to_multiset(order_book.read()) == rows_before_crash

    with stopping_at(StoredTable, "_commit", after_calls=1):
        order_book.merge(history_df)
    expected = to_multiset(
        connect_duckdb(awkward_dir).sql(UPSERT_CLEAN_ORDERS_SQL).fetchall()
    )
    for _ in range(2):
        order_book.merge(history_df)
        assert to_multiset(order_book.read()) == expected


@pytest.mark.parametrize(
    "stop",
    [
        (StoredTable, "replace"),
        (compaction, "publish_parts"),
        (WorkingCopy, "retire"),
        (StoredTable, "note"),
    ],
    ids=lambda crash_point: crash_point[1],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, stop):
    store = WorkingCopy(spark)
    small_files = {
        f"clean_data/t/{name}.parquet": make_clean_table((name, 1, "t"))
        for name in "abc"
    }
    put(store, {key: parquet_bytes(table) for key, table in small_files.items()})
    with stopping_at(*stop):
        compaction.compact_clean_files(store, RUN_TIME)
    compaction.compact_clean_files(store, RUN_TIME)

    assert len(list_keys(store)) == 1
    assert to_multiset(read_clean_orders(store).select("idcommessa")) == to_multiset(
        "abc"
    )


def test_compaction_skips_files_it_cannot_rewrite_losslessly(spark):
    store = WorkingCopy(spark)
    valid_table = make_clean_table(("a", 1, "t"))
    float64_tables = [
        valid_table.set_column(1, "VALORE_ORDINE", pa.array([value]))
        for value in (0.1, 0.5)
    ]
    # The truncated file is synthetic test data.
    bodies = [
        parquet_bytes(valid_table)[:-5],
        *map(parquet_bytes, [*float64_tables, valid_table]),
    ]
    put(store, {f"clean_data/t/{i}.parquet": body for i, body in enumerate(bodies)})

    skipped = {
        row.object_key
        for row in compaction.compact_clean_files(store, RUN_TIME).collect()
    }

    assert skipped == {"clean_data/t/0.parquet", "clean_data/t/1.parquet"}
    assert len(list_keys(store) - skipped) == 1 and skipped < list_keys(store)
    assert read_parquet_rows(
        store, "clean_data/t/compacted", "VALORE_ORDINE"
    ) == to_multiset([(0.5,), (1.0,)])


def test_compaction_skips_files_a_rerun_would_overwrite(spark, orders):
    store = WorkingCopy(spark)
    clean_orders(orders(daily=["1"]), store, RUN_TIME - timedelta(days=2), append=True)
    clean_orders(orders(daily=["2"]), store, RUN_TIME - timedelta(days=1), append=True)
    for _ in range(2):
        clean_orders(orders(daily=["3"]), store, RUN_TIME, append=True)
        clean_orders(orders(whole=["4"]), store, RUN_TIME)
        compaction.compact_clean_files(store, RUN_TIME)
    assert to_multiset(read_clean_orders(store).select("idcommessa")) == to_multiset(
        "1234"
    )
    assert len(list_keys(store)) == 3


def test_compaction_isolates_tenants_and_skips_latest_micro_batch(spark, orders):
    store = WorkingCopy(spark)
    stream = CleanOrderStream(store)
    for batch_id in (0, 1, 2, 2):
        batch_df = orders(Beta=[str(batch_id + 1)], BETA=[str(batch_id + 5)]).where(
            "line_no > 1"
        )
        stream.write(batch_df, batch_id)
        if batch_id == 2:
            compaction.compact_clean_files(store, RUN_TIME, amount_type="decimal")
    tenants_per_file = [
        {tenant for tenant, _ in _owned(store, key)} for key in list_keys(store)
    ]
    assert sorted(map(sorted, tenants_per_file)) == [["BETA"]] * 2 + [["Beta"]] * 2
    assert to_multiset(stream.read().select("idcommessa")) == to_multiset("123567")


def test_compaction_returns_all_readable_rows_and_skips_large_corrupt_file(
    spark, tmp_path
):
    amounts = {"float": pa.array([1], pa.float32()), "double": [0.1], "text": ["n/d"]}
    amounts["cents"] = [Decimal("16777217.01")]
    bodies = {
        name: parquet_bytes(pa.table({"IDCOMMESSA": [name], "VALORE_ORDINE": values}))
        for name, values in amounts.items()
    }
    # The corrupt file is synthetic test data.
    bodies["broken"] = b"PAR1" + bytes(33 << 20)
    files = [
        (f"clean_data/t/{name}.parquet", RUN_TIME, body, None)
        for name, body in bodies.items()
    ]
    awkward_tables.write(tmp_path, {"clean_objects": files})
    compacted_df = storage.compact_clean_files(spark, tmp_path)
    assert to_multiset(
        compacted_df.select("idcommessa", "valore_ordine")
    ) == to_multiset(
        [
            ("float", 1.0),
            ("double", 0.10000000149011612),
            ("text", None),
            ("cents", 16777218.0),
        ]
    )


def test_compaction_to_target_store_exposes_no_duplicates_to_any_reader(
    spark, frame, store, new_store
):
    target, drive, target_copy = map(new_store, ("target", "drive", "copy"))
    tenants = frame([("t", "out")], "client_id string, export_root string")
    tables = {name: make_clean_table((name, 1, "t")) for name in "abc"}
    inexact_table = tables["c"].set_column(1, "VALORE_ORDINE", pa.array([0.1]))
    with pytest.raises(ValueError, match="name another"):
        compaction.compact_clean_files(store, RUN_TIME)

    for version in (tables | {"c": inexact_table}, tables):
        put(
            store,
            {f"clean_data/t/{n}.parquet": parquet_bytes(t) for n, t in version.items()},
        )
        export_clean_files(store, drive, tenants, RUN_TIME)
        compaction.compact_clean_files(store, RUN_TIME, target=target)
        assert read_parquet_rows(target, "", "IDCOMMESSA") == to_multiset("abc")
    with pytest.raises(ValueError, match="would repeat rows"):
        export_clean_files(target, drive, tenants, RUN_TIME)
    shutil.copytree(
        get_store_path(target),
        get_store_path(target_copy),
        copy_function=shutil.copyfile,
    )

    for clean_store in (store, target, target_copy):
        parquet_df = spark.read.parquet(clean_store.tree.uri("clean_data/t/"))
        assert to_multiset(parquet_df.select("IDCOMMESSA")) == to_multiset("abc")
        assert to_multiset(
            read_clean_orders(clean_store).select("idcommessa")
        ) == to_multiset("abc")
    assert read_parquet_rows(drive, "", "IDCOMMESSA") == to_multiset("abc")


def test_large_parquet_file_is_split_by_row_group(store, monkeypatch):
    monkeypatch.setattr(parquet_files, "SHARE_BYTES", 500)
    put(
        store,
        {"a.parquet": parquet_bytes(pa.table({"N": range(100)}), row_group_size=7)},
    )
    df = parquet_files.read_rows(store, store.list_files(), "n bigint")
    assert to_multiset(df.select("n")) == to_multiset(zip(range(100)))
