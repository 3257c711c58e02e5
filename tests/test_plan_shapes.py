"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from ledgerlake.operators.cleaning import clean_financials
from ledgerlake.operators.tenants import filter_tenants
from ledgerlake.plans.clean import clean_orders
from ledgerlake.queries import history, storage
from ledgerlake.queries.tables import read_raw_orders, read_table
from ledgerlake.sources import datasets
from ledgerlake.sources.csv_blocks import blocks_from_bodies
from ledgerlake.sources.csv_records import read_records
from ledgerlake.sources.stored_table import StoredTable
from tests.support import RUN_TIME, SimulatedCrash

SHUFFLE_PATTERN = r"Exchange (hash|range|Single|RoundRobin)"


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_is_a_narrow_pruned_scan_that_parses_once(spark, sample_dir, plan_of):
    orders_df = clean_financials(
        filter_tenants(read_raw_orders(spark, sample_dir), ["Acme", "Beta"]), RUN_TIME
    )
    plan = plan_of(orders_df)
    formatted_plan = plan_of(orders_df, "formatted")
    assert not re.search(f"{SHUFFLE_PATTERN}|Sort|Python|Arrow", plan)
    assert plan.count("replace(valore_ordine_raw") == 1
    assert (
        "In(client_id, [Acme,Beta])" in formatted_plan
        and "note:string" not in formatted_plan
    )


@pytest.mark.parametrize(("min_rows", "shuffles"), [(1, 0), (10**9, 1)])
def test_write_shuffles_only_to_avoid_small_files(
    spark, sample_dir, store, plan_of, monkeypatch, min_rows, shuffles
):
    def raise_with_plan(_, df, path):
        raise SimulatedCrash(plan_of(df))

    monkeypatch.setattr(datasets, "MIN_ROWS_PER_FILE", min_rows)
    monkeypatch.setattr(datasets.ParquetParts, "save", raise_with_plan)
    with pytest.raises(SimulatedCrash) as exc_info:
        clean_orders(read_raw_orders(spark, sample_dir), store, RUN_TIME)
    assert len(re.findall(SHUFFLE_PATTERN, str(exc_info.value))) == shuffles


def test_filter_on_csv_values_does_not_reparse_files(spark, sample_dir, plan_of):
    blocks = blocks_from_bodies(read_table(spark, sample_dir, "raw_objects"))
    plan = plan_of(
        read_records(blocks, [], ["a", "b"]).where("NOT malformed AND a > b")
    )
    assert plan.count("MapInArrow") == 1
    assert not re.search(SHUFFLE_PATTERN, plan)


def test_as_of_query_pushes_down_snapshot_filter(spark, sample_dir, plan_of):
    plan = plan_of(history.orders_as_of(spark, sample_dir), "formatted")
    assert "LessThanOrEqual(snapshot_hour,2023_12_15_00)" in plan


def test_prefix_matching_uses_equi_join(spark, sample_dir, plan_of):
    plan = plan_of(storage.tenant_isolation_audit(spark, sample_dir))
    assert not re.search("NestedLoop|Cartesian", plan)


def test_read_after_small_upsert_does_not_shuffle(spark, store, plan_of):
    table = StoredTable(store, "t", "id bigint, v int", ["id"])
    table.upsert(spark.range(10_000).selectExpr("id", "1 AS v"))
    table.upsert(spark.range(3).selectExpr("id", "2 AS v"))
    assert not re.search(SHUFFLE_PATTERN, plan_of(table.read()))
    assert table.read().groupBy().sum("v").first()[0] == 10_003
