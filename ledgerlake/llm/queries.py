"""Corpus operators exposed as ``(spark, data_dir)`` queries, using their production parameters.

``data_dir`` contains the Parquet tables ``documents``, ``labels`` and ``pages``. Tokenizer files are
loaded from the directory set in the ``TOKENIZER_DIR`` environment variable. Where a result can be
expressed in SQL, a ``..._SQL`` constant provides the equivalent DuckDB query.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from ledgerlake.llm.exact_dedup import DigestIndex
from ledgerlake.llm.jaccard_join import find_jaccard_components
from ledgerlake.llm.language import identify_languages, fit_language_profiles
from ledgerlake.llm.packing import split_into_pieces, pack_pieces
from ledgerlake.llm.piece_codec import encode_pieces
from ledgerlake.llm.quality import fit_quality_model, score_quality
from ledgerlake.llm.sharding import SlotMapStore, assign_shards, assign_shard_positions
from ledgerlake.llm.text_statistics import STATISTICS, with_text_statistics
from ledgerlake.llm.token_counts import WordPieceVocabulary, count_tokens
from ledgerlake.llm.tokenization import tokenize
from ledgerlake.llm.toxicity import (
    ToxicityModel,
    select_training_texts,
    score_toxicity,
    train_toxicity_model,
)
from ledgerlake.llm.url_filter import SOFT_TERMS, STRICT_TERMS, Rule, classify_urls
from ledgerlake.scratch import materialize, new_scratch_path, short_lived

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2

NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_LOWERCASE_ARGS_SQL = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is held out from training. A null ``doc_id`` is always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, excluding a 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(5, 0))
    docs = read_table(spark, data_dir, "documents")
    with short_lived(spark):
        return train_toxicity_model(materialize(select_training_texts(docs, labels)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score of each document."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out(5, 0).alias("held_out"),
        "score",
        "predicted",
        "n_windows",
        "n_flagged",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted on a 75% training split."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", _is_held_out(4, 2).alias("held_out"))
    profiles = fit_language_profiles(docs.where("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum in place of its token ids."""
    tokenized_df = tokenize(
        docs.select("doc_id", "text"), get_tokenizer_path(WORD_TOKENIZER), END_ID
    )
    pieces_df = split_into_pieces(tokenized_df).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(
        pieces_df.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into pieces and pack them into 4,096-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality filter result for its language and source."""
    stats_df = with_text_statistics(read_table(spark, data_dir, "documents"))
    stats_df = materialize(stats_df.select("doc_id", "lang", "source", *STATISTICS))
    return score_quality(stats_df, fit_quality_model(stats_df)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


BASE_STATISTICS_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
                 unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS five FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the greedy WordPiece tokens in each document."""
    vocabulary = WordPieceVocabulary.from_sentencepiece(get_tokenizer_path(PIECE_MODEL))
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule and term hits."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )


URL_VERDICTS_SQL = rf"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
urls AS (
    SELECT page_id, coalesce(url, '') AS address,
           translate(regexp_extract(address, '://([^/?#]*)', 1), {_LOWERCASE_ARGS_SQL}) AS host,
           regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract_all(lower(url_decode(address)), '\pL+') AS words,
           len(list_intersect(words, {list(STRICT_TERMS)}))::INT AS strict_hits,
           list_intersect(words, {list(SOFT_TERMS)}) AS soft
    FROM pages
), weighed AS (
    SELECT *, len(soft)::INT AS soft_hits,
           coalesce(list_sum([MAP {SOFT_TERMS}[term] FOR term IN soft]), 0)::DOUBLE AS soft_weight
    FROM urls
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule,
       coalesce(r.verdict, IF(strict_hits > 0 OR soft_hits >= 2 AND soft_weight >= 2,
                              'block', 'allow')) AS verdict,
       strict_hits, soft_hits, soft_weight
FROM weighed u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact deduplication with a new index, mapping each document to the copy that is kept."""
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    return index.add(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, sha256(translate(coalesce(text, ''), {_LOWERCASE_ARGS_SQL})) AS text_sha256 FROM documents)
WINDOW equal AS (PARTITION BY text_sha256)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of near-duplicates."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_ARGS_SQL}), {_WORD_PATTERN_SQL}) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards, with its position there as ``slot``."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    sizes_df = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
        )
    )
    key_columns = ["doc_id", "text_crc32"]
    slot_map = SlotMapStore(spark, new_scratch_path(spark, "slots")).rebalance(
        sizes_df, key_columns, "size", NUM_SHARDS
    )
    return assign_shard_positions(
        assign_shards(sizes_df, key_columns, slot_map), key_columns
    ).selectExpr(
        *sizes_df.columns,
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(
        docs, get_tokenizer_path(PIECE_MODEL), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
