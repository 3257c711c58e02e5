"""Tests for the code paths that handle large or skewed data, triggered by lowering thresholds."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from ledgerlake.operators.components import connected_components
from ledgerlake.operators.hierarchy import roll_up
from ledgerlake.operators.joins import (
    BROADCAST_SETTING,
    HOT_KEY_SETTING,
    LookupTable,
    salted_join,
)
from ledgerlake.operators.leading_rows import drop_leading_rows
from ledgerlake.operators.sequences import exact_medians, with_running_aggregate
from ledgerlake.operators.tenants import MAX_FILTERED_TENANTS, filter_tenants
from tests.support import to_multiset

NO_COALESCING = ("spark.sql.adaptive.coalescePartitions.enabled", False)


def _make_skewed_df(frame, value_col: str, hot_keys: list[int | None]):
    keys = [*range(20), *hot_keys * 60]
    return frame(
        [(key, index % 7) for index, key in enumerate(keys)], f"k int, {value_col} int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(frame, configure, how):
    configure(HOT_KEY_SETTING, 25)
    left_df = _make_skewed_df(frame, "a", [1, 3, 100, None]).where(
        "k IS DISTINCT FROM 5"
    )
    right_df = _make_skewed_df(frame, "b", [2, 3, 200, None]).where(
        "k IS DISTINCT FROM 6"
    )
    assert to_multiset(salted_join(left_df, right_df, ["k"], how)) == to_multiset(
        left_df.join(right_df, "k", how)
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_distributes_hot_key_across_partitions(spark, configure, hot_side):
    configure(HOT_KEY_SETTING, 100)
    configure(*NO_COALESCING)
    input_dfs = [
        spark.range(8_000).selectExpr("id * 0 AS k", "id AS v"),
        spark.range(3).toDF("k"),
    ]
    joined_df = salted_join(
        *(input_dfs if hot_side == "left" else input_dfs[::-1]), ["k"], "left"
    )
    assert max(joined_df.rdd.glom().map(len).collect()) < 8_000 / 3


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(frame, configure):
    configure(BROADCAST_SETTING, 1_000)
    assert LookupTable.of(frame([("x",)], "k string"), ["k"]).small
    assert not LookupTable.of(frame([("x" * 1_000,)], "k string"), ["k"]).small
    assert not LookupTable.of(
        frame([("x", ["y" * 1_000])], "k string, v array<string>"), ["k"]
    ).small


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
@pytest.mark.parametrize("n", [0, 1, 3])
def test_drops_leading_rows_across_files(frame, configure, n, broadcast_bytes):
    configure(BROADCAST_SETTING, broadcast_bytes)
    rows = [
        ("t", "a", 7),
        ("t", "a", 9),
        ("t", "b", 1),
        ("t", "b", 2),
        ("t", "b", 10),
        ("u", "z", 1),
    ]
    df = frame(rows[::-1], "client_id string, file_name string, line_no bigint")
    assert to_multiset(drop_leading_rows(df, n=n)) == to_multiset(
        rows[n:-1] if n else rows
    )


@pytest.mark.parametrize("count", [0, 3, MAX_FILTERED_TENANTS + 1])
def test_tenant_filter_supports_any_number_of_tenants(spark, count):
    df = spark.range(2_000).selectExpr("id", "string(id) AS client_id")
    selected_df = df.where(col("id") < count)
    assert to_multiset(filter_tenants(df, selected_df)) == to_multiset(selected_df)


@pytest.mark.parametrize("aggregate", ["sum", "min", "max"])
def test_running_aggregate_matches_window_function_across_partitions(
    frame, configure, aggregate
):
    configure(*NO_COALESCING)
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), n, rng.choice([None, n % 13]))
        for n in range(400)
    ]
    df = frame(rows, "g string, n int, v bigint")
    window = Window.partitionBy("g")
    agg_expr = getattr(F, aggregate)("v")
    expected_df = df.select(
        "*", agg_expr.over(window), agg_expr.over(window.orderBy(desc("n")))
    )
    actual_df = with_running_aggregate(
        df, ["g"], [desc("n")], aggregate, col("v"), "so_far", "whole"
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_medians_are_exact_with_coarse_bins(frame):
    rng = random.Random(5)
    groups = {
        "even": [rng.lognormvariate(0, 2) for _ in range(60_000)],
        "odd": [rng.random() for _ in range(30_001)],
        "split": [1.0] * 20_000 + [3.0] * 20_000,
        "pair": [1.0, 2.0],
        "single": [5.0],
    }
    df = frame(
        [(g, v) for g, values in groups.items() for v in values], "g string, v double"
    )
    df = df.withColumn("bin", floor("v"))
    histogram_df = df.groupBy("g", "bin").agg(F.count("*").alias("row_count"))
    expected = [(name, statistics.median(values)) for name, values in groups.items()]
    assert to_multiset(
        exact_medians(df, histogram_df, ["g"], "v", "median")
    ) == to_multiset(expected)


@pytest.mark.parametrize("task_rows", [20, 10**6])
def test_connected_components_handle_long_chains_and_isolate_tenants(
    frame, configure, task_rows
):
    configure(HOT_KEY_SETTING, task_rows)
    chain = random.Random(6).sample(range(1_000), 300)
    edges = [("t", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("t", -1, -leaf) for leaf in range(2, 100)] + [("u", chain[0], 5_000)] * 2

    labels_df = connected_components(
        frame(edges, "client_id string, a bigint, b bigint")
    )

    nodes_by_component = defaultdict(list)
    for row in labels_df.collect():
        nodes_by_component[row.client_id, row.component].append(row.node)
    expected = [chain, range(-99, 0), [chain[0], 5_000]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_roll_up_handles_deep_trees_cycles_and_missing_parents(frame):
    rng = random.Random(7)
    hierarchies = {
        "deep": {node: node + 1 for node in range(70)},
        "lasso": {node: node + 1 for node in range(45)} | {45: 20},
        "random": {node: rng.choice([None, node, *range(70)]) for node in range(60)},
        "small": {1: 1, 2: 1, 3: None},
    }
    rows = [
        (t, n, parent, Decimal(n) / 4)
        for t, parents in hierarchies.items()
        for n, parent in parents.items()
    ]

    def find_ancestors(parents: dict, node: int) -> set[int]:
        visited = set()
        while (node := parents[node]) in parents and node not in visited:
            visited.add(node)
        return visited

    expected = []
    for tenant, node, _, amount in rows:
        parents = hierarchies[tenant]
        ancestors = find_ancestors(parents, node)
        subtree = {node} | {
            other for other in parents if node in find_ancestors(parents, other)
        }
        total = Decimal(sum(subtree)) / 4
        expected.append(
            (
                tenant,
                node,
                amount,
                len(ancestors - {node}),
                node in ancestors,
                total,
                len(subtree),
            )
        )
    schema = "client_id string, node bigint, parent bigint, amount decimal(18,2)"
    assert to_multiset(roll_up(frame(rows, schema))) == to_multiset(expected)
