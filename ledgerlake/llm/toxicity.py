"""Toxicity classification based on compression distance.

Each text is split into windows of a few words. A window is *flagged* if a dictionary trained on
toxic text compresses it better than one trained on non-toxic text by at least a given margin. The
margin and the mapping from flag count and text length to a score are calibrated on out-of-fold
results for all labelled texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    lit,
    log1p,
    pmod,
    posexplode,
    rint,
    when,
    xxhash64,
)

from ledgerlake.functions.text import column
from ledgerlake.llm.columns import (
    append_computed_columns,
    columns_except,
    sanitized_text,
)
from ledgerlake.llm.dictionaries import (
    CompressionDictionaries,
    WindowCompressor,
    count_segments,
    train_dictionaries,
)
from ledgerlake.llm.words import chunks, segment_sums
from ledgerlake.llm.workers import WorkerSingleton
from ledgerlake.operators.joins import LookupTable

MARGINS = range(1, 7)

# Keep the labels small enough to broadcast, so the join doesn't shuffle the whole corpus.
MAX_TRAINING_LABELS = 500_000

# Bins per unit of log count. Binning bounds the size of the histogram.
_BINS_PER_LOG = 8


class Calibration(NamedTuple):
    """Score calibration. Texts with no flagged windows score ``unflagged``. Others use a logistic
    model with ``weights`` for log1p(flagged windows), log1p(total windows) and the intercept.
    """

    loss: float
    margin: int
    unflagged: float
    weights: tuple[float, float, float]


class ToxicityModel(NamedTuple):
    dictionaries: CompressionDictionaries
    window_words: int
    calibration: Calibration


def _fit_calibration(margin: int, histogram: np.ndarray) -> Calibration:
    """Fit a calibration to histogram rows of (flagged bin, window bin, label, text count)."""
    no_flags = histogram[histogram[:, 0] == 0]
    histogram = histogram[histogram[:, 0] > 0]
    unflagged_score = (no_flags[:, 2] @ no_flags[:, 3] + 0.5) / (
        no_flags[:, 3].sum() + 2
    )
    loss = -no_flags[:, 3] @ np.log(
        np.where(no_flags[:, 2], unflagged_score, 1 - unflagged_score)
    )

    features = np.column_stack(
        [histogram[:, :2] / _BINS_PER_LOG, np.ones(len(histogram))]
    )
    labels = histogram[:, 2]
    counts = histogram[:, 3]
    weights = np.zeros(3)
    ridge = 0.1
    for _ in range(50):
        probs = 0.5 + np.tanh(features @ weights / 2) / 2
        gradient = features.T @ (counts * (labels - probs)) - ridge * weights
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + ridge * np.eye(3)
        weights += np.linalg.solve(hessian, gradient)
    loss += counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
    return Calibration(
        float(loss), margin, float(unflagged_score), tuple(weights.tolist())
    )


def _out_of_fold_histogram(
    labelled_df: DataFrame,
    fold_dictionaries: list[CompressionDictionaries],
    window_words: int,
) -> np.ndarray:
    """Return histogram rows of (margin, flagged bin, window bin, label, distinct text count)."""
    spark = labelled_df.sparkSession
    compressors = [
        WorkerSingleton(spark, WindowCompressor, *pair, window_words)
        for pair in fold_dictionaries
    ]

    def count_flags(batches):
        for batch in batches:
            fold_ids = batch["text_hash"].to_numpy() % len(compressors)
            for fold, compressor in enumerate(compressors):
                fold_batch = batch.filter(fold_ids == fold)
                for chunk in chunks(fold_batch["text"]):
                    gains, offsets = compressor.get().gains(fold_batch["text"][chunk])
                    labels = fold_batch[chunk].select(["text_hash", "toxic"])
                    flag_counts = [
                        segment_sums(gains >= margin, offsets) for margin in MARGINS
                    ]
                    yield labels.append_column(
                        "windows", np.diff(offsets)
                    ).append_column(
                        "flags", pa.array(list(np.column_stack(flag_counts)))
                    )

    histogram_df = (
        labelled_df.mapInArrow(
            count_flags,
            "text_hash long, toxic boolean, windows long, flags array<long>",
        )
        .distinct()
        .select("toxic", "windows", posexplode("flags").alias("place", "flagged"))
        .groupBy(
            col("place") + MARGINS.start,
            rint(log1p("flagged") * _BINS_PER_LOG),
            rint(log1p("windows") * _BINS_PER_LOG),
            "toxic",
        )
        .count()
    )
    return np.array(sorted(histogram_df.collect()), float).reshape(-1, 5)


def select_training_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "toxic",
    text_column: str = "text",
    training_labels: int = MAX_TRAINING_LABELS,
) -> DataFrame:
    """Return the ``text`` and ``toxic`` label of each training document.

    If more than ``training_labels`` IDs are labelled, about that many are sampled deterministically
    by ID hash, at the same rate for both classes. An ID is toxic if any of its labels is. Null IDs
    and null labels are ignored, and duplicate documents are retained.
    """
    selected_df = labels.select(column(id_column), column(label_column).cast("boolean"))
    labels_by_id = (
        selected_df.toDF("id", "toxic")
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    label_lookup = LookupTable.of(labels_by_id, ["id"])
    if label_lookup.totals["rows"] > training_labels:
        is_sampled = (
            pmod(xxhash64("id"), lit(label_lookup.totals["rows"])) < training_labels
        )
        label_lookup = LookupTable.of(label_lookup.table.where(is_sampled), ["id"])
    texts_df = docs.select(column(id_column), column(text_column)).toDF("id", "text")
    return label_lookup.join(texts_df, "inner").select("text", "toxic")


def train_toxicity_model(
    docs: DataFrame,
    label_column: str = "toxic",
    text_column: str = "text",
    window_words: int = 8,
    dictionary_bytes: int = 100_000,
    max_candidates: int = 60_000,
    num_folds: int = 5,
) -> ToxicityModel:
    """Train on the full text of every labelled document. A label of 0 or false means non-toxic.

    No rows are sampled. Only the top ``max_candidates`` segments per class and a bounded histogram
    are collected to the driver. Duplicate texts share a fold and count once in calibration. If
    either class is missing nothing is flagged, and with no labels every text scores 0.25.
    """
    text = sanitized_text(text_column)
    labelled_df = docs.select(
        text.alias("text"),
        xxhash64(text).alias("text_hash"),
        column(label_column).cast("boolean").alias("toxic"),
    ).where("toxic IS NOT NULL")
    counts = count_segments(labelled_df, num_folds, max_candidates)

    def train_excluding(fold: int | None) -> CompressionDictionaries:
        return train_dictionaries(
            counts, [f for f in range(num_folds) if f != fold], dictionary_bytes
        )

    histogram = _out_of_fold_histogram(
        labelled_df, list(map(train_excluding, range(num_folds))), window_words
    )
    calibration = min(
        _fit_calibration(margin, histogram[histogram[:, 0] == margin, 1:])
        for margin in MARGINS
    )
    return ToxicityModel(train_excluding(None), window_words, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``n_windows``, ``n_flagged``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5).

    Windows cover the full text, and no other column affects the score. Null or empty text has no
    windows and gets the same score as any unflagged text.
    """
    spark, (_, margin, unflagged_score, weights) = docs.sparkSession, model.calibration
    compressor = WorkerSingleton(
        spark, WindowCompressor, *model.dictionaries, model.window_words
    )

    def count_flags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        gains, offsets = compressor.get().gains(texts)
        return np.diff(offsets), segment_sums(gains >= margin, offsets)

    counts_df = append_computed_columns(
        docs,
        sanitized_text(text_column),
        count_flags,
        "n_windows bigint, n_flagged bigint",
    )
    logit = (
        weights[0] * log1p("n_flagged") + weights[1] * log1p("n_windows") + weights[2]
    )
    score = when(col("n_flagged") > 0, 1 / (1 + exp(-logit))).otherwise(unflagged_score)
    return counts_df.select(
        *columns_except(counts_df, "score", "predicted"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )
