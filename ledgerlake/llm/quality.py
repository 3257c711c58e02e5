"""Filter out low-quality documents by multivariate outlier detection on their text statistics.

Two fixed rules apply first. The remaining documents are scored by their Mahalanobis distance under
a robust mean and covariance estimate fitted per language and source.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    to_json,
)

from ledgerlake.functions.text import column
from ledgerlake.llm.columns import columns_except, unique_column_name
from ledgerlake.llm.robust_covariance import (
    chi_square_quantile,
    fit_covariances,
    squared_mahalanobis_distance,
)
from ledgerlake.llm.text_statistics import with_text_statistics
from ledgerlake.operators.joins import LookupTable
from ledgerlake.scratch import materialize

BASE_FAILED_SQL = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Maps each feature expression to a minimum standard deviation, which applies even to a uniform source.
# Log and square-root transforms stabilize the variances, and the smoothing constants in the
# denominators keep a single address or heading from dominating a short text.
FEATURE_SCALES = {
    "ln(n_words)": 0.8,
    "ln((word_chars + 100) / (n_words + 20))": 0.12,
    "sqrt(n_symbols / (word_chars + 200))": 0.03,
    "sqrt(n_punctuation / (word_chars + 200))": 0.04,
    "sqrt(n_digits / (word_chars + 200))": 0.08,
    "sqrt(n_upper_words / (n_words + 40))": 0.08,
    "sqrt(n_doubled_words / (n_words + 40))": 0.05,
    "sqrt(n_repeat_words / (n_words + 40))": 0.12,
    "sqrt(n_dup_lines / (n_lines + 10))": 0.12,
}


class QualityModel(NamedTuple):
    """Per-group estimates for the ``by`` columns and for each shorter prefix of them."""

    by: Sequence[str]
    estimates: LookupTable


def _with_features_and_scopes(
    stats_df: DataFrame, by: Sequence[str], *extra_columns
) -> DataFrame:
    """Select the feature vector ``point`` (null if a fixed rule fails) and ``scopes``, narrowest first."""
    # Quantize the features so that sums are exact and estimates don't depend on row order.
    features_sql = ", ".join(
        f"rint({feature} * 1024) / 1024" for feature in FEATURE_SCALES
    )
    group_keys = [column(name).cast("string") for name in by]
    scopes = [
        to_json(array(*group_keys[:prefix_length]))
        for prefix_length in range(len(by), 0, -1)
    ]
    return stats_df.select(
        *extra_columns,
        expr(f"IF({BASE_FAILED_SQL}, NULL, array({features_sql}))").alias("point"),
        array(*scopes).alias("scopes"),
    )


def fit_quality_model(
    stats_df: DataFrame, by: Sequence[str] = ("lang", "source")
) -> QualityModel:
    """Fit a model on all rows from ``with_text_statistics`` that pass the fixed rules.

    Feature vectors are deduplicated per group, so a heavily duplicated text doesn't skew the
    estimate. A null language or source is treated as a regular group key.
    """
    points_df = _with_features_and_scopes(stats_df, by).select(
        explode("scopes").alias("scope"), "point"
    )
    distinct_df = materialize(points_df.where("point IS NOT NULL").distinct())
    return QualityModel(by, fit_covariances(distinct_df, list(FEATURE_SCALES.values())))


def score_quality(
    stats_df: DataFrame,
    model: QualityModel,
    false_positive_rate: float = 1e-6,
    min_points: int = 50,
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to the output of ``with_text_statistics``.

    A document fails the fixed rules if it has fewer than ten words (including null and empty texts)
    or over 20% repeated words. Any other is kept unless the tail probability of its distance under
    a normal distribution is below ``false_positive_rate``. A source with fewer than ``min_points``
    distinct documents falls back to its language's estimate. If that group is also too small, or a
    fixed rule fails, ``distance`` is null. Identical rows get identical results.
    """
    passthrough_columns = columns_except(stats_df, "base_failed", "distance", "kept")
    scored_df = _with_features_and_scopes(
        stats_df, model.by, struct(*passthrough_columns).alias("row")
    )
    scored_df = scored_df.withColumn("squared", lit(None).cast("double"))
    reliable_estimates = model.estimates.transform(
        lambda df: df.where(col("points") >= min_points)
    )
    for level in range(len(model.by)):
        joined_df = reliable_estimates.join(
            scored_df.withColumn("scope", col("scopes")[level])
        )
        squared_distance = coalesce(
            "squared", squared_mahalanobis_distance(len(FEATURE_SCALES))
        )
        scored_df = joined_df.select(
            "row", "point", "scopes", squared_distance.alias("squared")
        )
    is_inlier = col("squared") <= chi_square_quantile(
        1 - false_positive_rate, len(FEATURE_SCALES)
    )
    return scored_df.select(
        "row.*",
        col("point").isNull().alias("base_failed"),
        sqrt("squared").alias("distance"),
        (col("point").isNotNull() & coalesce(is_inlier, lit(True))).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, by: Sequence[str] = ("lang", "source"), text_column: str = "text"
) -> DataFrame:
    """Fit a quality model on ``docs`` and return the documents that pass, with their original columns.

    The texts are scanned twice, to fit and to score, which avoids shuffling them to join the scores.
    """
    doc_column = unique_column_name("doc")
    key_columns = [unique_column_name("key") for _ in by]
    projected_df = docs.select(struct("*"), column(text_column), *map(column, by))
    stats_df = with_text_statistics(
        projected_df.toDF(doc_column, "text", *key_columns)
    ).drop("text")
    return (
        score_quality(stats_df, fit_quality_model(stats_df, key_columns))
        .where("kept")
        .select(f"{doc_column}.*")
    )
