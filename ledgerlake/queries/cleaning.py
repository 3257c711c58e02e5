"""The cleaning job and its variants."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ledgerlake.functions.amounts import total
from ledgerlake.operators import cleaning
from ledgerlake.operators.cleaning import (
    ORDER_ID,
    ORDER_TABLE,
    RAW_VALUE_COLUMN,
    VALUE_COLUMN,
)
from ledgerlake.operators.leading_rows import drop_leading_rows_per_file
from ledgerlake.plans.clean import (
    ORDER_QUARANTINE,
    clean_orders,
    clean_with_quarantine,
    run_clean_job,
)
from ledgerlake.queries.sql_parts import (
    CLEAN_COLUMNS,
    CLEAN_FLOATS,
    CLEAN_ORDERS,
    PARSED_FLOATS,
    PARSED_ORDERS,
)
from ledgerlake.queries.tables import RUN_TIME, SCHEMAS, TableFolder, read_raw_orders
from ledgerlake.sources.store import WorkingCopy
from ledgerlake.sources.tenant_tables import read_clean_orders


def clean_financials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every tenant's orders from the catalog, write them to Parquet and read them back."""
    clean = WorkingCopy(spark)
    with TableFolder(spark, data_dir).catalog_database(ORDER_TABLE) as database:
        run_clean_job(database, clean, RUN_TIME)
    return read_clean_orders(clean)


CLEAN_FINANCIALS_JOB_SQL = f"SELECT {CLEAN_COLUMNS} FROM {CLEAN_FLOATS}"


def clean_financials_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean orders with decimal amounts instead of floats."""
    clean = WorkingCopy(spark)
    clean_orders(
        read_raw_orders(spark, data_dir), clean, RUN_TIME, amount_type="decimal"
    )
    return read_clean_orders(clean, "decimal")


CLEAN_FINANCIALS_DECIMAL_SQL = f"SELECT {CLEAN_COLUMNS} FROM {CLEAN_ORDERS}"


def validation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning job's input, valid and dropped row counts per tenant."""
    return cleaning.validation_audit(read_raw_orders(spark, data_dir))


VALIDATION_AUDIT_SQL = f"""
    SELECT client_id, count(*) - 1 AS rows_in,
           count(*) FILTER (NOT is_leading AND valore_ordine > 0) AS rows_valid,
           rows_in - rows_valid AS rows_dropped, rows_dropped > 0 AS warning
    FROM {PARSED_FLOATS} GROUP BY client_id
"""


def drop_leading_row_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders without the first row of each file."""
    return drop_leading_rows_per_file(read_raw_orders(spark, data_dir))


DROP_LEADING_ROW_PER_FILE_SQL = """
    SELECT * FROM sales_and_accounting_raw
    QUALIFY line_no > min(line_no) OVER (PARTITION BY client_id, file_name)
"""


def append_clean_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per tenant after appending two daily runs and rerunning the second."""
    raw_orders = read_raw_orders(spark, data_dir)
    clean = WorkingCopy(spark)
    next_day = RUN_TIME + timedelta(days=1)
    for run_ts in (RUN_TIME, next_day, next_day):
        clean_orders(raw_orders, clean, run_ts, amount_type="decimal", append=True)
    orders_by_day = read_clean_orders(clean, "decimal").groupBy(
        "client_id_fk", "processed_date"
    )
    return orders_by_day.agg(
        count("*").alias("row_count"), total(col(VALUE_COLUMN)).alias("total_value")
    )


APPEND_CLEAN_RUNS_SQL = f"""
    SELECT client_id AS client_id_fk, unnest(['2024-01-02', '2024-01-03']) AS processed_date,
           count(*) AS row_count, sum(valore_ordine) AS total_value
    FROM {CLEAN_ORDERS} GROUP BY client_id
"""


def quarantine_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined by a cleaning run, each with its rejection reason."""
    clean = WorkingCopy(spark)
    clean_with_quarantine(read_raw_orders(spark, data_dir), clean, RUN_TIME)
    rejected = clean.read_parquet(
        f"{ORDER_QUARANTINE}/", f"{SCHEMAS[ORDER_TABLE]}, reason string"
    )
    return rejected.select(
        "client_id", "file_name", "line_no", ORDER_ID, RAW_VALUE_COLUMN, "reason"
    )


QUARANTINE_REJECTED_ORDERS_SQL = rf"""
    SELECT client_id, file_name, line_no, idcommessa, valore_ordine_raw,
           CASE WHEN is_leading THEN 'leading_row'
                WHEN regexp_full_match(coalesce(valore_ordine_raw, ''), '[\s\v]*') THEN 'missing'
                WHEN valore_ordine IS NULL THEN 'unreadable'
                WHEN valore_ordine = 0 THEN 'zero'
                WHEN valore_ordine < 0 THEN 'negative' END AS reason
    FROM {PARSED_ORDERS} WHERE reason IS NOT NULL
"""
