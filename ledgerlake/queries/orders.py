"""Business reports and models on the clean orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.models import anomalies, order_values
from ledgerlake.operators.cleaning import filter_valid_orders
from ledgerlake.queries.sql_parts import CLEAN_ORDERS, parse_date_sql
from ledgerlake.queries.tables import LEARN_BEFORE, read_raw_orders, read_table
from ledgerlake.reports import orders


def monthly_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each tenant's valid order counts and values, per month and in total."""
    return orders.monthly_order_rollup(
        filter_valid_orders(read_raw_orders(spark, data_dir))
    )


MONTHLY_ORDER_ROLLUP_SQL = f"""
    SELECT client_id, order_month, count(*) AS order_count,
           count(DISTINCT idcommessa) AS distinct_orders, sum(valore_ordine) AS total_value,
           max(valore_ordine) AS max_value
    FROM (SELECT *, unnest([coalesce(strftime({parse_date_sql("order_date_raw")}, '%Y-%m'), 'unknown'),
                            'all']) AS order_month
          FROM {CLEAN_ORDERS})
    GROUP BY ALL
"""


def order_quote_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the variance between order values and quoted amounts for each tenant."""
    return orders.order_quote_variance(
        filter_valid_orders(read_raw_orders(spark, data_dir))
    )


ORDER_QUOTE_VARIANCE_SQL = f"""
    SELECT client_id, count(*) - count(quoted) AS unquoted_orders,
           count(*) FILTER (valore_ordine < quoted) AS below_quote,
           count(*) FILTER (valore_ordine = quoted) AS at_quote,
           count(*) FILTER (valore_ordine > quoted) AS above_quote,
           coalesce(sum(valore_ordine - quoted), 0) AS total_variance,
           median(valore_ordine::DOUBLE / quoted::DOUBLE) AS median_ratio
    FROM (SELECT *, IF(totale_preventivo_commerciale > 0, totale_preventivo_commerciale, NULL)
                        AS quoted
          FROM {CLEAN_ORDERS})
    GROUP BY client_id
"""


def top_customers_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's top ten customers by total order value."""
    customers_df = read_table(spark, data_dir, "customer_masters")
    return orders.top_customers_by_value(
        filter_valid_orders(read_raw_orders(spark, data_dir)), customers_df
    )


TOP_CUSTOMERS_BY_VALUE_SQL = f"""
    SELECT client_id,
           row_number() OVER (PARTITION BY client_id ORDER BY total_value DESC, customer_code)::INT
               AS rank_no,
           customer_code, company_name, order_count, total_value,
           total_value::DOUBLE / tenant_value::DOUBLE AS value_share
    FROM (SELECT client_id, customer_code, count(*) AS order_count,
                 sum(valore_ordine) AS total_value,
                 sum(total_value) OVER (PARTITION BY client_id) AS tenant_value
          FROM {CLEAN_ORDERS} GROUP BY client_id, customer_code)
    LEFT JOIN (SELECT client_id, customer_code,
                      first(company_name ORDER BY customer_id) AS company_name
               FROM customer_masters GROUP BY ALL) USING (client_id, customer_code)
    WHERE customer_code IS NOT NULL QUALIFY rank_no <= 10
"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each tenant's order values in a single pass."""
    return orders.approx_order_value_quantiles(
        filter_valid_orders(read_raw_orders(spark, data_dir))
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct job order count per snapshot and across each tenant's history."""
    return orders.approx_distinct_orders(
        read_table(spark, data_dir, "historical_raw_orders")
    )


def estimate_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the order value of recent quotes from historical orders."""
    return order_values.estimate_order_values(
        read_raw_orders(spark, data_dir), LEARN_BEFORE
    ).quotes


def score_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean order's value for anomalies relative to its tenant, customer and quote."""
    return anomalies.score_order_anomalies(
        filter_valid_orders(read_raw_orders(spark, data_dir))
    )
