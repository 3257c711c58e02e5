"""Data quality reports on the raw orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.cleaning import filter_valid_orders
from ledgerlake.queries.sql_parts import (
    CLEAN_ORDERS,
    PARSED_ORDERS,
    parse_date_sql,
    decimal_of,
)
from ledgerlake.queries.tables import read_raw_orders, read_table
from ledgerlake.reports import quality


def recover_grouped_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover order values that fail to parse only due to thousands separators or a euro sign."""
    return quality.recover_grouped_amounts(read_raw_orders(spark, data_dir))


RECOVER_GROUPED_AMOUNTS_SQL = rf"""
    SELECT client_id, file_name, line_no, idcommessa, valore_ordine_raw,
           (part.sign || digits || '.' || part.cents)::DECIMAL(18,2) AS recovered_value
    FROM (SELECT *, regexp_extract(regexp_replace(valore_ordine_raw, '[€ \x{{a0}}]', '', 'g'),
                                   '^(-?)([\d.,]+)([.,])(\d\d?)$',
                                   ['sign', 'whole', 'mark', 'cents']) AS part,
                 replace(part['whole'], IF(part['mark'] = '.', ',', '.'), '_') AS grouped,
                 replace(grouped, '_', '') AS digits
          FROM {PARSED_ORDERS} WHERE valore_ordine IS NULL)
    WHERE regexp_full_match(grouped, '\d+|\d{{1,3}}(_\d{{3}})+') AND length(digits) <= 16
"""


def leading_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each tenant's dropped first row was actually a header."""
    return quality.leading_row_audit(read_raw_orders(spark, data_dir))


LEADING_ROW_AUDIT_SQL = f"""
    SELECT client_id, file_name, idcommessa,
           coalesce(upper(trim(idcommessa, ' ')) = 'IDCOMMESSA', false) AS was_header,
           IF(valore_ordine > 0, valore_ordine, NULL) AS lost_value,
           count(*) FILTER (was_header AND NOT is_leading) OVER tenant AS other_header_rows,
           count(DISTINCT file_name) OVER tenant AS file_count
    FROM {PARSED_ORDERS} WINDOW tenant AS (PARTITION BY client_id) QUALIFY is_leading
"""


def float_rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each tenant's rounding error from storing order values as 32-bit floats."""
    return quality.float_rounding_loss(
        filter_valid_orders(read_raw_orders(spark, data_dir))
    )


FLOAT_ROUNDING_LOSS_SQL = f"""
    SELECT client_id, count(*) AS order_count, count(*) FILTER (error <> 0) AS changed_count,
           sum(error) AS net_error, max(abs(error))::DECIMAL(38,2) AS max_abs_error
    FROM (SELECT client_id,
                 printf('%.40f', valore_ordine::VARCHAR::FLOAT::DOUBLE)::DECIMAL(30,2)
                     - valore_ordine AS error
          FROM {CLEAN_ORDERS})
    GROUP BY client_id
"""


def order_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw orders that fail each validation rule, per tenant."""
    customers_df = read_table(spark, data_dir, "customer_masters")
    return quality.order_rule_report(read_raw_orders(spark, data_dir), customers_df)


ORDER_RULE_REPORT_SQL = f"""
    SELECT client_id, rule_name, count(*) AS checked_rows,
           count(*) FILTER (holds IS NOT TRUE) AS failed_rows
    FROM (SELECT client_id, trim(idcommessa, ' ') <> '' AS id_present,
                 valore_ordine > 0 AS value_positive,
                 totale_preventivo_commerciale_raw IS NULL
                     OR totale_preventivo_commerciale IS NOT NULL AS quote_readable,
                 {parse_date_sql("order_date_raw")} IS NOT NULL AS date_valid,
                 EXISTS (SELECT 1 FROM customer_masters c WHERE c.client_id = o.client_id
                         AND c.customer_code = o.customer_code) AS customer_known
          FROM {PARSED_ORDERS} o)
    UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (
        id_present, value_positive, quote_readable, date_valid, customer_known))
    GROUP BY ALL
"""


def amount_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns in each tenant's raw amount columns."""
    return quality.amount_format_profile(read_raw_orders(spark, data_dir))


AMOUNT_FORMAT_PROFILE_SQL = f"""
    SELECT client_id, column_name,
           coalesce(regexp_replace(regexp_replace(amount, '[0-9]+', '9', 'g'),
                                   '[A-Za-z]+', 'a', 'g'), 'NULL') AS shape,
           count(*) AS row_count, count({decimal_of("amount")}) AS readable_count
    FROM sales_and_accounting_raw UNPIVOT INCLUDE NULLS (
        amount FOR column_name IN (valore_ordine_raw, totale_preventivo_commerciale_raw))
    GROUP BY ALL
"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every data column of each tenant's raw orders."""
    return quality.raw_column_profile(read_raw_orders(spark, data_dir))


RAW_COLUMN_PROFILE_SQL = """
    SELECT client_id, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
           count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
           count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length,
           first(cell ORDER BY frequency DESC, cell) AS top_value, max(frequency) AS top_count
    FROM (SELECT *, count(cell) OVER (PARTITION BY client_id, column_name, cell) AS frequency
          FROM sales_and_accounting_raw UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
              idcommessa, valore_ordine_raw, totale_preventivo_commerciale_raw, customer_code,
              order_date_raw, note)))
    GROUP BY ALL
"""


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate job order IDs in the clean table."""
    return quality.duplicate_order_ids(
        filter_valid_orders(read_raw_orders(spark, data_dir))
    )


DUPLICATE_ORDER_IDS_SQL = rf"""
    SELECT client_id, order_key,
           count(*) AS row_count, count(DISTINCT valore_ordine) AS distinct_values,
           min(valore_ordine) AS min_value, max(valore_ordine) AS max_value,
           sum(valore_ordine) AS total_value
    FROM (SELECT *, regexp_replace(upper(trim(idcommessa, ' ')), '\.0$', '') AS order_key
          FROM {CLEAN_ORDERS})
    GROUP BY ALL HAVING count(nullif(order_key, '')) > 1
"""
