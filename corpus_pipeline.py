"""Pipeline from raw documents to packed training sequences: filter, deduplicate, pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus
tables. Every stage except the last returns a subset of its input rows and preserves the input
columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from ledgerlake.llm.exact_dedup import DigestIndex
from ledgerlake.llm.jaccard_join import drop_near_duplicates
from ledgerlake.llm.quality import drop_low_quality
from ledgerlake.llm.queries import packing_layout, read_table, toxicity_model
from ledgerlake.llm.toxicity import score_toxicity
from ledgerlake.scratch import materialize, new_scratch_path, materialize_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents, including those with null or empty text."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Empty text gives the model no features to score.
    """
    nested_df = docs.select(struct("*").alias("doc"), "text")
    scored_df = score_toxicity(nested_df, toxicity_model(spark, sf_dir))
    return scored_df.where("predicted = 0").select("doc.*")


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null and empty text compare equal."""
    return DigestIndex(spark, new_scratch_path(spark, "digests")).drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence.

    Null or empty text contributes only its end-of-document token.
    """
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return docs

    return materialize_and_clean_up(spark, run_stages)
