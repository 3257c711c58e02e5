"""Suggest a posting account for each ledger line."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from ledgerlake.operators.joins import LookupTable, salted_join
from ledgerlake.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

SMOOTHING = 0.01

_ACCOUNT_KEY = ["client_id", "account_id"]


def _build_features() -> dict[str, Column]:
    """Build the feature columns ``words`` (memo tokens) and ``traits`` (line type, magnitude)."""
    words = regexp_extract_all(lower(coalesce("memo", lit(""))), lit(r"\p{L}+"), 0)
    traits = expr("""array(
            concat_ws(' ', 'kind', sign(amount), customer_id IS NULL, idcommessa IS NULL),
            concat_ws(' ', 'size of', floor(2 * log10(abs(amount))))
        )""")
    return {"words": sort_array(array_distinct(words)), "traits": traits}


@dataclass(frozen=True)
class AccountModel:
    """Naive Bayes classifier predicting an account code from a line's memo, amount and references.

    The model is a table of co-occurring terms and codes, and lines are scored by joining against
    it, so there is no limit on the size of the vocabulary or the chart of accounts.
    """

    weights: DataFrame
    codes: LookupTable
    vocabulary: int

    @classmethod
    def fit(cls, lines: DataFrame) -> AccountModel:
        """Train the model. Every line must have a ``booked_code``."""
        terms = explode(concat(*_build_features().values())).alias("term")
        code_terms = lines.select(col("booked_code").alias("code"), terms)
        term_counts = materialize(code_terms.groupBy("term", "code").count())
        code_totals = term_counts.groupBy("code").agg(
            F.sum("count").alias("terms"),
            expr("sum(count) FILTER (WHERE startswith(term, 'kind ')) AS lines"),
        )
        return cls(
            term_counts.select(
                "term", "code", log1p(col("count") / SMOOTHING).alias("weight")
            ),
            LookupTable.of(
                code_totals, ["code"], usual=F.max(struct("lines", "code"))["code"]
            ),
            term_counts.select("term").distinct().count(),
        )

    def _evidence(self, distinct_features: DataFrame, feature: str) -> DataFrame:
        """Sum the matching term weights per distinct ``feature`` value and account code."""
        terms = (
            distinct_features.select(feature)
            .distinct()
            .withColumn("term", explode(feature))
        )
        matches = salted_join(materialize(terms), self.weights, ["term"], "inner")
        weight = F.sum("weight").alias(f"by_{feature}")
        return materialize(matches.groupBy(feature, "code").agg(weight))

    def _best(
        self,
        candidates: DataFrame,
        group_keys: list[str],
        weight_expr: str,
        output_column: str,
    ) -> LookupTable:
        log_normalizer = size(concat(*group_keys)) * F.log(
            col("terms") + SMOOTHING * self.vocabulary
        )
        # Round so that floating-point summation order can't affect tie-breaking.
        score = F.round(F.log("lines") + expr(weight_expr) - log_normalizer, 9)
        prediction = struct(
            F.max(struct("odds", "code"))["code"].alias("code"),
            (1 / F.sum("odds")).alias("confidence"),
        )
        odds = exp(score - F.max(score).over(Window.partitionBy(*group_keys)))
        scored_df = self.codes.join(candidates).withColumn("odds", odds)
        return LookupTable.of(
            scored_df.groupBy(*group_keys).agg(prediction.alias(output_column)),
            group_keys,
        )

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``suggested_code`` and ``confidence`` columns.

        Candidates are the codes that co-occurred with a word in the memo, falling back to those
        that co-occurred with one of the line's ``traits``, then to the most frequent code. Each
        distinct feature combination is scored once.
        """
        features_df = lines.withColumns(_build_features())
        distinct_features = materialize(
            features_df.select("words", "traits").distinct()
        )
        trait_scores = self._evidence(distinct_features, "traits")
        word_scores = salted_join(
            distinct_features,
            self._evidence(distinct_features, "words"),
            ["words"],
            "inner",
        )
        combined_scores = LookupTable.of(trait_scores, ["traits", "code"]).join(
            word_scores
        )
        primary = self._best(
            combined_scores,
            distinct_features.columns,
            "by_words + coalesce(by_traits, 0)",
            "first",
        )
        fallback = self._best(trait_scores, ["traits"], "by_traits", "second")
        most_frequent_code = lit(self.codes.totals["usual"]).cast("string")
        return fallback.join(primary.join(features_df)).select(
            *lines.columns,
            coalesce("first.code", "second.code", most_frequent_code).alias(
                "suggested_code"
            ),
            coalesce("first.confidence", "second.confidence", lit(0.0)).alias(
                "confidence"
            ),
        )


class AccountSuggestions(NamedTuple):
    """Suggested account codes and their accuracy on lines that are already booked."""

    lines: DataFrame
    accuracy: float | None


def suggest_posting_accounts(
    lines: DataFrame, accounts: DataFrame, cutoff_date: date
) -> AccountSuggestions:
    """Train on all tenants' lines booked before ``cutoff_date`` and suggest codes for the rest."""
    code_lookup = LookupTable.of(
        accounts.selectExpr(*_ACCOUNT_KEY, "account_code AS booked_code"), _ACCOUNT_KEY
    )
    lines = code_lookup.join(lines)
    is_before_cutoff = col("posting_date") < lit(cutoff_date.isoformat()).cast("date")
    is_training_row = col("booked_code").isNotNull() & is_before_cutoff.eqNullSafe(True)
    suggestions, metrics = materialize_with_metrics(
        AccountModel.fit(lines.where(is_training_row))
        .predict(lines.where(~is_training_row))
        .select(
            "client_id", "transaction_id", "booked_code", "suggested_code", "confidence"
        ),
        accuracy=expr("avg(int(suggested_code = booked_code))"),
        checked=count("booked_code"),
    )
    log.info("accuracy on %(checked)d later lines: %(accuracy)s", metrics)
    return AccountSuggestions(suggestions, metrics["accuracy"])
