"""Data quality reports on each tenant's raw order table and the effect of the cleaning rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from ledgerlake.functions.amounts import (
    amount_format_mask,
    as_stored_in_float,
    parse_decimal,
    parse_grouped,
    total,
)
from ledgerlake.functions.evaluation import with_pushdown_barrier
from ledgerlake.functions.text import normalize_code, parse_day
from ledgerlake.operators.cleaning import (
    ORDER_ID,
    RAW_COLUMNS,
    RAW_QUOTE_COLUMN,
    RAW_VALUE_COLUMN,
    VALUE_COLUMN,
)
from ledgerlake.operators.frequencies import value_counts
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.leading_rows import POSITION_COLUMNS

_CUSTOMER_KEY_COLUMNS = ["client_id", "customer_code"]


def leading_row_audit(raw_orders: DataFrame) -> DataFrame:
    """Report per tenant whether the row dropped by cleaning was a header, and how many headers remain."""
    is_header = coalesce(col(ORDER_ID).rlike(rf"(?i)^ *{ORDER_ID} *\z"), lit(False))
    file_stats = raw_orders.groupBy("client_id", "file_name").agg(
        F.min("line_no").alias("line_no"), count_if(is_header).alias("headers")
    )
    tenant_stats = file_stats.groupBy("client_id").agg(
        F.min(struct(*POSITION_COLUMNS)).alias("first"),
        F.sum("headers").alias("headers"),
        count("*").alias("file_count"),
    )
    tenant_stats = tenant_stats.select("client_id", "first.*", "headers", "file_count")
    value = parse_decimal(col(RAW_VALUE_COLUMN))
    return (
        LookupTable.of(tenant_stats, ["client_id", *POSITION_COLUMNS])
        .join(raw_orders, "inner")
        .select(
            "client_id",
            "file_name",
            ORDER_ID,
            is_header.alias("was_header"),
            when(value > 0, value).alias("lost_value"),
            (col("headers") - is_header.cast("int")).alias("other_header_rows"),
            "file_count",
        )
    )


def recover_grouped_amounts(raw_orders: DataFrame) -> DataFrame:
    """Recover order values that fail to parse only because of thousands separators or a euro sign."""
    raw_value = col(RAW_VALUE_COLUMN)
    return (
        raw_orders.where(raw_value.isNotNull() & parse_decimal(raw_value).isNull())
        .select("client_id", *POSITION_COLUMNS, ORDER_ID, raw_value)
        .withColumn("recovered_value", with_pushdown_barrier(parse_grouped(raw_value)))
        .where("recovered_value IS NOT NULL")
    )


def default_order_rules() -> dict[str, Column]:
    """Return the default validation rules for raw orders, keyed by rule name."""
    return {
        "id_present": trim(ORDER_ID) != "",
        "value_positive": parse_decimal(col(RAW_VALUE_COLUMN)) > 0,
        "quote_readable": col(RAW_QUOTE_COLUMN).isNull()
        | parse_decimal(col(RAW_QUOTE_COLUMN)).isNotNull(),
        "date_valid": parse_day(col("order_date_raw")).isNotNull(),
    }


def order_rule_report(
    raw_orders: DataFrame,
    customers: DataFrame,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count failing rows per tenant and rule. A rule that evaluates to null counts as failed.

    ``customer_known`` is always checked as well. Rows are pre-aggregated by customer code, so the
    customer join sees each code once regardless of how many orders use it.
    """
    rules = default_order_rules() if rules is None else rules
    customer_counts = raw_orders.groupBy(*_CUSTOMER_KEY_COLUMNS).agg(
        count("*").alias("checked_rows"),
        *(count(when(rule, 1)).alias(name) for name, rule in rules.items()),
    )
    known_customers = customers.select(
        *_CUSTOMER_KEY_COLUMNS, lit(True).alias("known")
    ).distinct()
    rule_names = [*rules, "customer_known"]
    return (
        customer_counts.join(known_customers, _CUSTOMER_KEY_COLUMNS, "left")
        .withColumn("customer_known", expr("IF(known, checked_rows, 0)"))
        .groupBy("client_id")
        .agg(*(F.sum(name).alias(name) for name in ["checked_rows", *rule_names]))
        .unpivot(["client_id", "checked_rows"], rule_names, "rule_name", "passed")
        .selectExpr(
            "client_id",
            "rule_name",
            "checked_rows",
            "checked_rows - passed AS failed_rows",
        )
    )


def amount_format_profile(
    raw_orders: DataFrame, columns: Sequence[str] = (RAW_VALUE_COLUMN, RAW_QUOTE_COLUMN)
) -> DataFrame:
    """Count total and parseable values per tenant, column and amount format."""
    raw_amount = col("text")
    return (
        raw_orders.unpivot("client_id", list(columns), "column_name", "text")
        .groupBy(
            "client_id", "column_name", amount_format_mask(raw_amount).alias("shape")
        )
        .agg(
            count("*").alias("row_count"),
            count(parse_decimal(raw_amount)).alias("readable_count"),
        )
    )


def raw_column_profile(
    raw_orders: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Return null, blank and distinct counts, maximum length and mode per tenant and column."""
    value, row_count = col("value"), col("rows")
    frequencies = value_counts(raw_orders, columns)
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("rarity"), value))
    )
    return frequencies.groupBy("client_id", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.sum(when(trim(value) == "", row_count).otherwise(0)).alias("blank_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
    )


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Find duplicate ids in cleaned orders, ignoring padding, case and a ``.0`` suffix."""
    order_key = regexp_replace(normalize_code(col(ORDER_ID)), r"\.0\z", "")
    return (
        orders.withColumn("order_key", with_pushdown_barrier(order_key))
        .where("order_key != ''")
        .groupBy("client_id", "order_key")
        .agg(
            count("*").alias("row_count"),
            count_distinct(VALUE_COLUMN).alias("distinct_values"),
            F.min(VALUE_COLUMN).alias("min_value"),
            F.max(VALUE_COLUMN).alias("max_value"),
            total(col(VALUE_COLUMN)).alias("total_value"),
        )
        .where("row_count > 1")
    )


def float_rounding_loss(orders: DataFrame) -> DataFrame:
    """Measure each tenant's rounding error from storing cleaned order values as 32-bit floats."""
    error = col("error")
    return (
        orders.withColumn(
            "error", as_stored_in_float(col(VALUE_COLUMN)) - col(VALUE_COLUMN)
        )
        .groupBy("client_id")
        .agg(
            count("*").alias("order_count"),
            count_if(error != 0).alias("changed_count"),
            total(error).alias("net_error"),
            F.max(F.abs(error)).alias("max_abs_error"),
        )
    )
