"""Score clean orders by how likely their value is a data entry error.

Each order value is compared on a log scale with three baselines: the tenant's typical order, the
customer's typical order, and the order's quote scaled by the tenant's typical value-to-quote ratio.
Medians and interquartile ranges are used so that outliers don't mask themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    rint,
    struct,
    when,
)

from ledgerlake.concurrency import run_concurrently
from ledgerlake.functions.amounts import MONEY_TYPE
from ledgerlake.operators.cleaning import ORDER_ID, QUOTE_COLUMN, VALUE_COLUMN
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.leading_rows import POSITION_COLUMNS
from ledgerlake.operators.sequences import binned_quantiles
from ledgerlake.scratch import materialize

# Flag orders at least this many standard deviations from their expected value.
DEFAULT_THRESHOLD = 6.0

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Allow for normal price negotiation even when a tenant's orders are all alike.
_MIN_SPREAD = 0.1
# Weight of the prior, in orders. Shrinks the statistics of small groups towards the defaults.
_PRIOR_ORDERS = 3
_PRIOR_SPREAD = 1.0

_CUSTOMER_KEY = ["client_id", "customer_code"]


def _compute_group_stats(
    orders: DataFrame,
    group_keys: list[str],
    value: Column,
    bin_width: float,
    output_column: str,
) -> LookupTable:
    """Compute each group's median (``centre``), ``spread`` and shrinkage weight (``trust``)."""
    quartiles = binned_quantiles(
        orders, group_keys, value, bin_width, low=0.25, centre=0.5, high=0.75
    )
    weight = col("row_count") / (col("row_count") + _PRIOR_ORDERS)
    spread = (
        weight * (col("high") - col("low")) / _NORMAL_IQR + (1 - weight) * _PRIOR_SPREAD
    )
    stats = struct(
        "centre",
        greatest(spread, lit(_MIN_SPREAD)).alias("spread"),
        weight.alias("trust"),
    )
    return LookupTable.of(
        quartiles.select(*group_keys, stats.alias(output_column)), group_keys
    )


def score_order_anomalies(
    orders: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute robust z-scores for each clean order against its tenant, customer and quote.

    ``anomaly_score`` is the distance from ``expected_value``, the precision-weighted mean of the
    customer and quote baselines, so a large order with a matching quote scores low. Orders at or
    above ``threshold`` are marked ``suspicious``. If a misplaced decimal separator explains the
    deviation, ``suggested_value`` holds the corrected value.
    """
    base_columns = [
        "client_id",
        *POSITION_COLUMNS,
        ORDER_ID,
        "customer_code",
        VALUE_COLUMN,
        QUOTE_COLUMN,
    ]
    orders = materialize(orders.select(*base_columns))
    log_value, log_quote = log(VALUE_COLUMN), log(QUOTE_COLUMN)
    stats_lookups = run_concurrently(
        orders.sparkSession,
        lambda: _compute_group_stats(orders, ["client_id"], log_value, 0.01, "tenant"),
        lambda: _compute_group_stats(
            orders, ["client_id"], log_value - log_quote, 0.001, "ratio"
        ),
        lambda: _compute_group_stats(
            orders, _CUSTOMER_KEY, log_value, 0.05, "customer"
        ),
    )
    for lookup in stats_lookups:
        orders = lookup.join(orders)

    customer_offset = coalesce(
        expr("customer.trust * (customer.centre - tenant.centre)"), lit(0.0)
    )
    customer_baseline = col("by_customer")
    quote_baseline = col("by_quote")
    orders = orders.withColumns(
        {
            "size": log_value,
            "by_customer": col("tenant.centre") + customer_offset,
            "by_quote": log_quote + col("ratio.centre"),
        }
    )
    log_value = col("size")
    quote_weight = when(
        quote_baseline.isNotNull(), F.pow("ratio.spread", -2)
    ).otherwise(0.0)
    total_weight = F.pow("tenant.spread", -2) + quote_weight
    expected = (
        customer_baseline
        + coalesce(quote_baseline - customer_baseline, lit(0.0))
        * quote_weight
        / total_weight
    )
    orders = orders.withColumns(
        {"excess": log_value - expected, "spread": F.pow(total_weight, -0.5)}
    )

    residual = col("excess")
    spread = col("spread")
    score = F.abs(residual) / spread
    decimal_shift = rint(residual / math.log(10))
    is_decimal_error = (score >= threshold) & (
        F.abs(residual - decimal_shift * math.log(10)) < 2 * spread
    )
    return orders.select(
        *base_columns,
        exp(log_value - residual).alias("expected_value"),
        expr("(size - tenant.centre) / tenant.spread AS tenant_score"),
        expr(
            "IF(customer IS NULL, NULL, size - by_customer) / tenant.spread AS customer_score"
        ),
        expr("(size - by_quote) / ratio.spread AS quote_score"),
        score.alias("anomaly_score"),
        (score >= threshold).alias("suspicious"),
        when(
            is_decimal_error,
            (col(VALUE_COLUMN) / F.pow(10.0, decimal_shift)).try_cast(MONEY_TYPE),
        ).alias("suggested_value"),
    )
