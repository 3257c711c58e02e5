"""Estimate final order values from quotes."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    exp,
    expr,
    lit,
    percentile_approx,
)

from ledgerlake.functions.text import parse_day
from ledgerlake.operators.cleaning import (
    QUOTE_COLUMN,
    VALUE_COLUMN,
    keep_positive,
    parse_amounts,
)
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.leading_rows import POSITION_COLUMNS
from ledgerlake.operators.sequences import binned_quantiles
from ledgerlake.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Ratios are estimated at a resolution of 0.1%.
_BIN_WIDTH = 0.001
# Weight of the prior (the ratio across all tenants), in orders.
_PRIOR_ORDERS = 3


def _log_ratio(numerator: str, denominator: str) -> Column:
    """Return the log ratio of two amounts, or null unless both are positive."""
    return F.log(numerator) - F.log(denominator)


@dataclass(frozen=True)
class QuoteModel:
    """Predicts order values from each tenant's median value-to-quote ratio.

    The median is robust to data entry errors. It is shrunk towards the overall ratio, more strongly
    for tenants with fewer orders. Unseen tenants get the overall ratio.
    """

    tenants: LookupTable
    overall_log_ratio: float

    @classmethod
    def fit(cls, orders: DataFrame) -> QuoteModel:
        medians = binned_quantiles(
            orders,
            ["client_id"],
            _log_ratio(VALUE_COLUMN, QUOTE_COLUMN),
            _BIN_WIDTH,
            log_ratio=0.5,
        )
        weighted_mean = expr("sum(log_ratio * row_count) / sum(row_count)")
        tenant_lookup = LookupTable.of(
            medians, ["client_id"], overall=bround(weighted_mean, 6)
        )
        return cls(tenant_lookup, tenant_lookup.totals["overall"] or 0.0)

    def predict(self, quotes: DataFrame) -> DataFrame:
        """Add an ``estimated_value`` column."""
        weight = col("row_count") / (col("row_count") + _PRIOR_ORDERS)
        tenant_offset = coalesce(
            weight * (col("log_ratio") - self.overall_log_ratio), lit(0.0)
        )
        estimate = col(QUOTE_COLUMN) * exp(self.overall_log_ratio + tenant_offset)
        return self.tenants.join(quotes).select(
            *quotes.columns, estimate.alias("estimated_value")
        )


def median_log_error(estimate_column: str) -> Column:
    """Return an aggregate for the median absolute log error over orders that have a value."""
    return percentile_approx(F.abs(_log_ratio(estimate_column, VALUE_COLUMN)), 0.5)


class OrderValueEstimates(NamedTuple):
    """Estimates, with the median log error of the model and of the unadjusted-quote baseline."""

    quotes: DataFrame
    error: float | None
    quote_error: float | None


def estimate_order_values(raw_df: DataFrame, cutoff_date: date) -> OrderValueEstimates:
    """Train on orders dated before ``cutoff_date`` and predict for quotes dated on or after it."""
    quotes = keep_positive(parse_amounts(raw_df), QUOTE_COLUMN)
    is_before_cutoff = parse_day(col("order_date_raw")) < lit(
        cutoff_date.isoformat()
    ).cast("date")
    holdout_df = quotes.where(~is_before_cutoff).select(
        "client_id", *POSITION_COLUMNS, QUOTE_COLUMN, VALUE_COLUMN
    )
    estimates, metrics = materialize_with_metrics(
        QuoteModel.fit(quotes.where(is_before_cutoff)).predict(holdout_df),
        model=median_log_error("estimated_value"),
        quote=median_log_error(QUOTE_COLUMN),
    )
    log.info(
        "median log error on later orders: %(model)s, against %(quote)s for quotes",
        metrics,
    )
    estimates = estimates.drop(VALUE_COLUMN).withColumnRenamed(
        QUOTE_COLUMN, "quote_total"
    )
    return OrderValueEstimates(estimates, metrics["model"], metrics["quote"])
