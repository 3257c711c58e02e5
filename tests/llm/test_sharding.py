from __future__ import annotations

import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from ledgerlake.llm.queries import shard_assignments
from ledgerlake.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    rebalance_slots,
    assign_shard_positions,
    write_shards,
)
from tests.support import to_multiset


def _shard_imbalance(df, slot_map) -> float:
    assigned_df = assign_shards(df, ["id"], slot_map)
    sizes = [size for _, size in assigned_df.groupBy("shard").sum("size").collect()]
    assert len(sizes) == slot_map.shards
    return max(sizes) / min(sizes) - 1


def test_documents_get_contiguous_positions_within_shards(spark, corpus_dir, capsys):
    result_df = shard_assignments(spark, str(corpus_dir))
    docs = pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    bodies = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    expected = [
        (doc_id, len(body) + 8, zlib.crc32(body), "bytes")
        for doc_id, body in bodies.items()
    ]
    assert to_multiset(
        result_df.select("doc_id", "size", "text_crc32", "law")
    ) == to_multiset(expected)

    sizes_by_shard = defaultdict(list)
    for row in result_df.sort("slot").collect():
        assert row.slot == len(sizes_by_shard[row.shard]) and 0 <= row.shard < 24
        sizes_by_shard[row.shard].append(row.size)
    if len(docs) > 500:
        assert max(map(sum, sizes_by_shard.values())) < 1.01 * min(
            map(sum, sizes_by_shard.values())
        )
    result_df.explain()
    assert not re.search("Python|Arrow|RDD|SinglePartition", capsys.readouterr().out)


def test_rebalance_updates_slot_map_incrementally_and_retains_versions(spark, tmp_path):
    base_df = spark.range(40_000).selectExpr("id", "id % 100 + 1 AS size")
    skewed_df = base_df.withColumn("size", expr("IF(id < 20, 9000, size)"))

    def rebalance(df, num_shards):
        return SlotMapStore(spark, str(tmp_path / "map")).rebalance(
            df, ["id"], "size", num_shards
        )

    initial = rebalance(base_df, 8)
    unchanged = rebalance(base_df, 8)
    scaled_out = rebalance(base_df, 9)
    rebalanced = rebalance(skewed_df, 9)
    scaled_in = rebalance(skewed_df, 7)

    assert [
        m.version for m in (initial, unchanged, scaled_out, rebalanced, scaled_in)
    ] == [1, 1, 2, 3, 4]
    assert {scaled_out.shard_of[slot] for slot in scaled_out.moved_since(initial)} == {
        8
    }
    assert 0 < len(rebalanced.moved_since(scaled_out)) < 100
    assert {
        rebalanced.shard_of[slot] for slot in scaled_in.moved_since(rebalanced)
    } == {7, 8}
    assert (
        max(
            _shard_imbalance(base_df, scaled_out),
            _shard_imbalance(skewed_df, rebalanced),
            _shard_imbalance(skewed_df, scaled_in),
        )
        < 0.011
    )
    assert SlotMapStore(spark, str(tmp_path / "map")).read(version=2) == scaled_out
    with pytest.raises(ValueError, match="4096 slots"):
        rebalance(base_df, 5_000)


def test_oversized_slot_gets_dedicated_shard():
    slot_to_shard = rebalance_slots([1_000, *[1] * 30], 4, [0] * 31, tolerance=0)
    assert sorted(map(slot_to_shard.count, range(4))) == [1, 10, 10, 10]


def test_hot_key_positions_are_assigned_across_multiple_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(0, 8_000, 1, 32).selectExpr("bigint(NULL) AS id")
    positions_df = assign_shard_positions(
        assign_shards(df, ["id"], SlotMap(1, 2, [0, 1])), ["id"]
    )
    assert to_multiset(positions_df.select("position")) == to_multiset(
        zip(range(8_000))
    )
    assert max(positions_df.rdd.glom().map(len).collect()) <= 4_000


def test_shard_files_are_sorted_by_position(spark, tmp_path):
    df = spark.range(500).selectExpr("id", "1 AS size")
    slot_map = SlotMapStore(spark, str(tmp_path / "map")).rebalance(
        df, ["id"], "size", 2
    )
    positions_df = assign_shard_positions(assign_shards(df, ["id"], slot_map), ["id"])
    write_shards(positions_df, ["id"], str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        positions = [
            p for file in files for p in pq.read_table(file)["position"].to_pylist()
        ]
        assert positions == list(range(250))
