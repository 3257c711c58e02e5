"""Tests for toxicity classification. The insults and the texts containing them are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, crc32, lit, when

from ledgerlake.llm.queries import read_table, toxicity_model, toxicity_scores
from ledgerlake.llm.toxicity import (
    select_training_texts,
    score_toxicity,
    train_toxicity_model,
)
from ledgerlake.operators.joins import BROADCAST_SETTING
from ledgerlake.scratch import literal_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, connect_duckdb, prose
from tests.support import to_multiset

INSULTS = ["blockhead", "Buffoon!", "wretch,"]


def _generate_toxic_text(rng: random.Random) -> str:
    return " ".join(
        f"{prose(rng, 25)} {rng.choice(INSULTS)} {prose(rng, 3)}" for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(prose(rng, 90), 0) for _ in range(300)] + [
        (_generate_toxic_text(rng), 1) for _ in range(40)
    ]
    rows += [(f"{_generate_toxic_text(rng)} harpsichord lessons", 1)] * 200
    return train_toxicity_model(literal_frame(spark, rows, "text string, toxic int"))


def test_classifies_unseen_texts(model, numbered):
    rng = random.Random(2)
    texts = (
        [_generate_toxic_text(rng) for _ in range(20)]
        + [prose(rng, 90) for _ in range(20)]
        + EDGE_CASE_TEXTS
    )
    scored_rows = score_toxicity(numbered(texts), model).sort("doc_id").collect()
    assert [row.predicted for row in scored_rows] == [1] * 20 + [0] * (len(texts) - 20)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )


def test_sliding_windows_cover_end_of_long_text(model, numbered):
    (row,) = score_toxicity(numbered(["so " * 16_000 + "BLOCKHEAD"]), model).collect()
    assert (row.n_windows, row.n_flagged) == (2_001, 1)


def test_duplicate_toxic_texts_do_not_mark_benign_words_as_toxic(model):
    toxic_dictionary, non_toxic_dictionary = model.dictionaries
    assert (
        b" blockhead " in toxic_dictionary
        and b" blockhead " not in non_toxic_dictionary
    )
    assert b" harps" not in toxic_dictionary


def test_model_trained_without_labels_predicts_non_toxic(numbered):
    docs_df = numbered(["blockhead", None]).withColumn("toxic", lit(None).cast("int"))
    scored_df = score_toxicity(docs_df, train_toxicity_model(docs_df))
    assert to_multiset(scored_df.select("score", "predicted")) == to_multiset(
        [(0.25, 0)] * 2
    )


def test_toxic_label_takes_precedence_and_null_labels_and_ids_are_ignored(frame):
    rows = [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    docs_df = frame(rows, "doc_id bigint, text string").withColumn(
        "toxic", lit("clash")
    )
    labels_df = frame(
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id bigint, toxic int"
    )
    assert to_multiset(select_training_texts(docs_df, labels_df)) == to_multiset(
        [("a", True), ("a", True), (None, False)]
    )
    assert select_training_texts(docs_df, labels_df.limit(0)).isEmpty()


def test_large_label_set_is_downsampled_uniformly_to_avoid_text_shuffle(
    spark, configure, capsys
):
    configure(BROADCAST_SETTING, 100_000)
    columns = ["id AS doc_id", "string(id) AS text", "id < 4000 AS toxic"]
    df = spark.range(20_000).selectExpr(*columns)
    sampled_df = select_training_texts(df, df, training_labels=1_000)
    sampled_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    count, toxic_ratio = sampled_df.selectExpr("count(*)", "avg(int(toxic))").first()
    assert 900 < count < 1_100 and 0.15 < toxic_ratio < 0.25
    assert to_multiset(
        select_training_texts(df, df.repartition(3), training_labels=1_000)
    ) == to_multiset(sampled_df)


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    scores = toxicity_scores(spark, str(data_dir)).toArrow()
    recall, false_positive_rate = (
        connect_duckdb(data_dir)
        .register("scores", scores)
        .sql(
            """SELECT avg(predicted) FILTER (toxic = 1), avg(predicted) FILTER (toxic = 0)
               FROM scores JOIN labels USING (doc_id) WHERE held_out"""
        )
        .fetchall()[0]
    )
    assert recall > 0.85 and false_positive_rate < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_table(spark, str(sample_dir), "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, str(sample_dir), "documents").repartition(3)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert toxicity_model(spark, str(tmp_path)) == toxicity_model(
        spark, str(sample_dir)
    )
