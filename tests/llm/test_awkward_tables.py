"""Test every operator on empty input and on nulls, duplicates and conflicting column names."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit, octet_length

from ledgerlake.llm.exact_dedup import DigestIndex
from ledgerlake.llm.jaccard_join import drop_near_duplicates
from ledgerlake.llm.language import identify_languages, fit_language_profiles
from ledgerlake.llm.packing import split_into_pieces, pack_pieces
from ledgerlake.llm.piece_codec import encode_pieces
from ledgerlake.llm.quality import drop_low_quality
from ledgerlake.llm.queries import (
    END_ID,
    PIECE_MODEL,
    WORD_TOKENIZER,
    get_tokenizer_path,
)
from ledgerlake.llm.sharding import SlotMapStore, assign_shards, assign_shard_positions
from ledgerlake.llm.token_counts import WordPieceVocabulary, count_tokens
from ledgerlake.llm.tokenization import tokenize
from ledgerlake.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerlake.llm.url_filter import Rule, classify_urls
from ledgerlake.llm.words import CHUNK_LENGTH
from ledgerlake.scratch import literal_frame, materialize, new_scratch_path
from tests.llm.corpus import DOCUMENT_SCHEMA, prose
from tests.support import to_multiset

TEXT, OTHER = (prose(random.Random(seed), 60) for seed in (1, 2))
ROWS = [
    (1, TEXT, "en", "web"),
    (1, TEXT, "en", "web"),
    (2, None, None, None),
    (3, "", "en", None),
    (4, prose(random.Random(3), CHUNK_LENGTH // 5), None, "web"),
    (None, OTHER, "fr", "web"),
    (None, TEXT, "fr", "web"),
]
ALL_DOC_IDS = [row[0] for row in ROWS]
CONFLICTING_COLUMNS = (
    "Score",
    "predicted",
    "n_windows",
    "lang_pred",
    "IDS",
    "start",
    "length",
    "offset",
    "size",
    "rank",
    "piece",
    "n_words",
    "n_tokens",
    "kept",
    "point",
    "scope",
    "row",
    "host",
    "Rule",
    "verdict",
    "terms",
    "digest",
    "id",
    "identity",
    "node",
    "label",
    "count",
    "shard",
    "position",
    "virtual_slot",
    "decoded",
    "language",
    "col",
)


def _shard(docs):
    store = SlotMapStore(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "slots")
    )
    sized_df = docs.withColumn("bytes", octet_length("text"))
    key = ["doc_id"]
    return assign_shard_positions(
        assign_shards(sized_df, key, store.rebalance(sized_df, key, "bytes", 3)), key
    )


def _deduplicate(docs):
    spark = docs.sparkSession
    return DigestIndex(spark, new_scratch_path(spark, "digests")).drop_duplicates(docs)


def _pack(docs):
    pieces = split_into_pieces(
        tokenize(docs, get_tokenizer_path(WORD_TOKENIZER), END_ID)
    )
    return pack_pieces(pieces).where("start = 0")


def _score(docs):
    return score_toxicity(
        docs, train_toxicity_model(docs.withColumn("toxic", col("doc_id") % 2))
    )


OPERATORS = {
    "toxicity": (_score, ALL_DOC_IDS),
    "language": (
        lambda docs: identify_languages(docs, fit_language_profiles(docs)),
        ALL_DOC_IDS,
    ),
    "packing": (_pack, ALL_DOC_IDS),
    "quality": (drop_low_quality, [1, 1, 4, None, None]),
    "token counts": (
        lambda docs: count_tokens(docs, WordPieceVocabulary.from_tokens("a")),
        ALL_DOC_IDS,
    ),
    "urls": (
        lambda docs: classify_urls(docs, [Rule("allow", "org")], url_column="text"),
        ALL_DOC_IDS,
    ),
    "exact copies": (_deduplicate, [1, 3, 4, None]),
    "near copies": (drop_near_duplicates, [1, 2, 3, 4, None]),
    "sharding": (_shard, ALL_DOC_IDS),
    "pieces": (
        lambda docs: encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)),
        ALL_DOC_IDS,
    ),
}


@pytest.fixture(scope="module")
def results(spark):
    """Run the operators concurrently, since small Spark jobs spend most of their time waiting."""
    extra_columns = [lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, "a.b")]
    docs = materialize(
        literal_frame(spark, ROWS, DOCUMENT_SCHEMA).select("*", *extra_columns)
    )
    inputs = {"awkward": docs, "empty": materialize(docs.limit(0))}

    def run_operator(operator, df):
        result = operator(df)
        return result.columns, to_multiset(
            materialize(result).select("doc_id", "`a.b`")
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, input_name): pool.submit(run_operator, operator, df)
            for name, (operator, _) in OPERATORS.items()
            for input_name, df in inputs.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_input_returns_expected_rows(results, name):
    columns, rows = results[name, "awkward"].result()
    assert len({column.lower() for column in columns}) == len(columns)
    assert rows == to_multiset((doc_id, "extra") for doc_id in OPERATORS[name][1])


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output_with_same_columns(results, name):
    columns, rows = results[name, "empty"].result()
    assert (columns, rows) == (results[name, "awkward"].result()[0], to_multiset([]))
