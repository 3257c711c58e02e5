from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgerlake.llm import columns
from ledgerlake.llm.queries import (
    EXACT_DUPLICATES_SQL,
    NEAR_DUPLICATE_GROUPS_SQL,
    read_table,
)
from ledgerlake.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, connect_duckdb, prose
from tests.support import to_multiset


@pytest.fixture(scope="module")
def tables(spark, sample_dir) -> list:
    """Return the input documents followed by the output of each pipeline stage, in order."""
    results = [read_table(spark, str(sample_dir), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(sample_dir))))
    return results


def test_each_stage_drops_expected_rows_without_modifying_others(tables, sample_dir):
    for before, after in pairwise(tables[:-1]):
        assert after.schema == before.schema and to_multiset(after) < to_multiset(
            before
        )
    _, quality_ids, non_toxic_ids, exact_dedup_ids, near_dedup_ids, packed_ids = (
        set(to_multiset(df.select("doc_id"))) for df in tables
    )
    labels = pq.read_table(sample_dir / "labels.parquet").to_pylist()
    low_quality_ids = {(row["doc_id"],) for row in labels if not row["quality"]}
    toxic_ids = {(row["doc_id"],) for row in labels if row["toxic"]}
    clean_ids = {(row["doc_id"],) for row in labels} - low_quality_ids - toxic_ids
    assert len(low_quality_ids & quality_ids) < 0.1 * len(low_quality_ids) and len(
        toxic_ids & non_toxic_ids
    ) < 0.2 * len(toxic_ids)
    assert len(clean_ids & non_toxic_ids) > 0.95 * len(clean_ids)

    def query_doc_ids(df, sql: str, condition: str) -> set:
        connection = connect_duckdb(sample_dir).register("documents", df.toArrow())
        return set(
            connection.sql(f"SELECT doc_id FROM ({sql}) WHERE {condition}").fetchall()
        )

    assert exact_dedup_ids == query_doc_ids(tables[2], EXACT_DUPLICATES_SQL, "kept")
    assert (
        near_dedup_ids
        == packed_ids
        == query_doc_ids(tables[3], NEAR_DUPLICATE_GROUPS_SQL, "doc_id = component_id")
    )


def test_result_is_unchanged_when_every_text_task_is_retried(
    spark, tables, sample_dir, monkeypatch
):
    original_chunks = columns.chunks

    def fail_on_first_attempt(values):
        yield from original_chunks(values)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor was lost in the middle of its work")

    monkeypatch.setattr(columns, "chunks", fail_on_first_attempt)
    assert to_multiset(corpus_pipeline.run(spark, str(sample_dir))) == to_multiset(
        tables[-1]
    )


def test_stages_handle_nulls_duplicates_column_collisions_and_empty_input(
    spark, frame, odd_dir
):
    text = prose(random.Random(1), 50)
    rows = [(1, text, None, None)] * 2 + [(None, text, "en", "a"), (2, None, "en", "a")]
    colliding_cols = [
        lit(0).alias(name) for name in ("doc", "predicted", "kept", "digest", "length")
    ]
    docs_df = materialize(frame(rows, DOCUMENT_SCHEMA).select("*", *colliding_cols))
    all_ids = [1, 1, None, 2]

    def check_stage(stage, expected_ids: list) -> None:
        result_df, empty_df = (
            stage(spark, df, str(odd_dir)) for df in (docs_df, docs_df.limit(0))
        )
        assert (
            to_multiset(result_df.select("doc_id")) == to_multiset(zip(expected_ids))
            and empty_df.isEmpty()
        )
        assert result_df.columns == empty_df.columns
        assert result_df.columns == docs_df.columns or stage is corpus_pipeline.pack

    expected = [[1, 1, None], all_ids, [1, 2], [1, 2], all_ids]
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(check_stage, dict(corpus_pipeline.STAGES).values(), expected))
