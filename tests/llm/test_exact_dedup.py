from __future__ import annotations

import re

import pytest

from ledgerlake.llm.exact_dedup import DigestIndex
from ledgerlake.operators.joins import HOT_KEY_SETTING
from ledgerlake.scratch import materialize
from tests.support import to_multiset

SCHEMA = "doc_id bigint, text string"


def test_deduplicates_across_batches_and_is_idempotent(spark, frame, tmp_path):
    def add_batch(rows):
        result_df = DigestIndex(spark, str(tmp_path)).add(frame(rows, SCHEMA))
        return to_multiset(result_df.drop("text_sha256"))

    first_batch = [(1, "Old"), (2, "oLD"), (3, None), (4, "É")]
    second_batch = [(9, "old"), (8, ""), (7, "é"), (7, "é")]
    for _ in range(2):
        assert add_batch(first_batch) == to_multiset(
            [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)]
        )
        assert add_batch(second_batch) == to_multiset(
            [(9, 2, 1, False), (8, 3, 1, False), (7, 7, 2, True), (7, 7, 2, False)]
        )
    index_df = spark.read.parquet(str(tmp_path / "digests"))
    assert to_multiset(index_df.select("keep_id")) == to_multiset(zip([2, 3, 4, 7]))
    with pytest.raises(ValueError, match="has 8 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=3)


def test_anti_join_does_not_shuffle_bucketed_index(spark, frame, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.add(frame([(1, "a")], SCHEMA))
    with index.registered() as table:
        index.unseen(materialize(frame([(b"x",)], "digest binary")), table).explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


def test_large_duplicate_group_does_not_skew_partitions(spark, configure, tmp_path):
    configure(HOT_KEY_SETTING, 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = spark.range(6_000).selectExpr("id AS doc_id", "'copy' AS text")
    result_df = DigestIndex(spark, str(tmp_path)).add(docs)
    assert to_multiset(
        result_df.where("kept").select("doc_id", "group_size")
    ) == to_multiset([(5_999, 6_000)])
    assert max(result_df.rdd.glom().map(len).collect()) < 6_000 / 3
