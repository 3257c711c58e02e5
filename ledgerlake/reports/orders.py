"""Business reports on the cleaned orders returned by ``operators.cleaning.filter_valid_orders``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    log,
    map_from_arrays,
    min_by,
    percentile_approx,
    row_number,
    substring,
    when,
    xxhash64,
)

from ledgerlake.functions.amounts import MONEY_TYPE, total
from ledgerlake.functions.text import parse_day
from ledgerlake.operators.cleaning import ORDER_ID, QUOTE_COLUMN, VALUE_COLUMN
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.sequences import exact_medians, with_running_aggregate
from ledgerlake.scratch import materialize

_CUSTOMER_KEY_COLUMNS = ["client_id", "customer_code"]

# Log-scale bin width. Ratios of two amounts span fewer than 100,000 such bins.
_RATIO_BIN_WIDTH = 0.001
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Below this amount, a double retains cent precision.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13


def monthly_order_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate orders by tenant and month, with ``unknown`` for invalid dates and ``all`` for totals."""
    raw_date = col("order_date_raw")
    month = when(parse_day(raw_date).isNotNull(), substring(raw_date, 1, 7)).otherwise(
        "unknown"
    )
    return (
        orders.withColumn("order_month", month)
        .groupingSets(
            [["client_id", "order_month"], ["client_id"]], "client_id", "order_month"
        )
        .agg(
            count("*").alias("order_count"),
            count_distinct(ORDER_ID).alias("distinct_orders"),
            total(col(VALUE_COLUMN)).alias("total_value"),
            F.max(VALUE_COLUMN).alias("max_value"),
        )
        .fillna("all", "order_month")
    )


def order_quote_variance(orders: DataFrame) -> DataFrame:
    """Compare each tenant's order values with their quotes, including the exact median ratio."""
    value, quote = col(VALUE_COLUMN), col("quote")
    orders = (
        orders.withColumn("quote", when(col(QUOTE_COLUMN) > 0, col(QUOTE_COLUMN)))
        .withColumn("ratio", value.cast("double") / quote.cast("double"))
        .withColumn("bin", floor(log("ratio") / _RATIO_BIN_WIDTH))
    )
    metrics = {
        "unquoted_orders": count_if(quote.isNull()),
        "below_quote": count_if(value < quote),
        "at_quote": count_if(value == quote),
        "above_quote": count_if(value > quote),
        "total_variance": total(value - quote),
    }
    histogram = materialize(
        orders.groupBy("client_id", "bin").agg(
            count("*").alias("row_count"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    tenant_totals = histogram.groupBy("client_id").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    medians = exact_medians(
        orders, histogram, ["client_id"], "ratio", into="median_ratio"
    )
    return tenant_totals.join(medians, "client_id", "left")


def top_customers_by_value(
    orders: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each tenant's top customers by order value, with their name and share of the total.

    Ties are broken by ascending code. If several customers share a code, the name comes from the
    one with the lowest id.
    """
    customer_totals = materialize(
        orders.groupBy(*_CUSTOMER_KEY_COLUMNS).agg(
            count("*").alias("order_count"),
            total(col(VALUE_COLUMN)).alias("total_value"),
        )
    )
    tenant_totals = customer_totals.groupBy("client_id").agg(
        F.sum("total_value").alias("tenant_value")
    )
    customer_names = customers.groupBy(*_CUSTOMER_KEY_COLUMNS).agg(
        min_by("company_name", "customer_id").alias("company_name")
    )
    # Spark also applies the rank limit before the shuffle, so no task gets all of a tenant's codes.
    rank_window = Window.partitionBy("client_id").orderBy(
        desc("total_value"), "customer_code"
    )
    return (
        customer_totals.where("customer_code IS NOT NULL")
        .withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .join(tenant_totals, "client_id")
        .join(customer_names, _CUSTOMER_KEY_COLUMNS, "left")
        .selectExpr(
            "client_id",
            "rank_no",
            "customer_code",
            "company_name",
            "order_count",
            "total_value",
            "double(total_value) / double(tenant_value) AS value_share",
        )
    )


def _compute_exact_quantiles(
    orders: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    frequencies = orders.groupBy("client_id", VALUE_COLUMN).count()
    return (
        with_running_aggregate(
            frequencies,
            ["client_id"],
            [VALUE_COLUMN],
            "sum",
            col("count"),
            "up_to",
            "order_count",
        )
        .withColumn("pct", explode(lit(list(percentiles))))
        .where(
            "greatest(pct * order_count, 1) BETWEEN 100 * (up_to - count) + 1 AND 100 * up_to"
        )
        .select(
            "client_id", "order_count", "pct", col(VALUE_COLUMN).alias("approx_value")
        )
    )


def approx_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Return approximate quantiles per tenant and ``pct``. Each is an actual order value."""
    value_as_double = col(VALUE_COLUMN).cast("double")
    sketch = percentile_approx(
        value_as_double, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    tenant_stats = orders.groupBy("client_id").agg(
        count("*").alias("order_count"), sketch.alias("at")
    )
    exploded_quantiles = explode(map_from_arrays(lit(list(percentiles)), "at")).alias(
        "pct", "near"
    )
    quantiles = LookupTable.of(
        tenant_stats.select("client_id", "order_count", exploded_quantiles),
        [],
        largest=F.max("near"),
    )

    result = quantiles.table.withColumn(
        "approx_value", col("near").try_cast(MONEY_TYPE)
    ).drop("near")
    if (quantiles.totals["largest"] or 0) >= _MAX_EXACT_DOUBLE_AMOUNT:
        # The sketch loses cent precision on amounts this large, so use exact quantiles for those tenants.
        imprecise_tenants = quantiles.table.where(
            col("near") >= _MAX_EXACT_DOUBLE_AMOUNT
        ).select("client_id")
        imprecise_tenants = LookupTable.of(imprecise_tenants.distinct(), ["client_id"])
        exact_quantiles = _compute_exact_quantiles(
            imprecise_tenants.join(orders, "left_semi"), percentiles
        )
        result = imprecise_tenants.join(result, "left_anti").unionByName(
            exact_quantiles
        )
    return result.select("client_id", "pct", "order_count", "approx_value")


def approx_distinct_orders(history: DataFrame) -> DataFrame:
    """Estimate distinct order ids per snapshot and, by merging the HLL sketches, per tenant."""
    # Hash the ids first, because the sketch ignores empty strings.
    order_id_hash = when(col(ORDER_ID).isNotNull(), xxhash64(ORDER_ID))
    snapshots = history.groupBy("client_id", "snapshot_hour").agg(
        count("*").alias("rows"),
        hll_sketch_agg(order_id_hash, _SKETCH_BITS).alias("sketch"),
    )
    return (
        snapshots.groupingSets(
            [["client_id", "snapshot_hour"], ["client_id"]],
            "client_id",
            "snapshot_hour",
        )
        .agg(F.sum("rows").alias("row_count"), hll_union_agg("sketch").alias("sketch"))
        .selectExpr(
            "client_id",
            "IF(snapshot_hour IS NULL, 'tenant', 'snapshot') AS scope",
            "coalesce(snapshot_hour, '') AS snapshot_hour",
            "row_count",
            "hll_sketch_estimate(sketch) AS approx_orders",
        )
    )
