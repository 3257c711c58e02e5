"""Cleaning and validation rules for the raw order table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from ledgerlake.functions import text
from ledgerlake.functions.amounts import MONEY_TYPE, AmountType, parse_amount
from ledgerlake.functions.evaluation import with_pushdown_barrier
from ledgerlake.operators.leading_rows import (
    POSITION_COLUMNS,
    SCAN_POSITION_COLUMNS,
    LeadingRows,
    drop_leading_rows,
    with_scan_position,
)

# The raw order table and the column names that downstream consumers depend on: job order ID,
# order value and sales quote total.
ORDER_TABLE = "sales_and_accounting_raw"
ORDER_ID = "idcommessa"
VALUE_COLUMN = "valore_ordine"
QUOTE_COLUMN = "totale_preventivo_commerciale"
RAW_VALUE_COLUMN = "valore_ordine_raw"
RAW_QUOTE_COLUMN = "totale_preventivo_commerciale_raw"

RAW_COLUMNS = (
    ORDER_ID,
    RAW_VALUE_COLUMN,
    RAW_QUOTE_COLUMN,
    "customer_code",
    "order_date_raw",
    "note",
)
AMOUNT_COLUMNS = {VALUE_COLUMN: RAW_VALUE_COLUMN, QUOTE_COLUMN: RAW_QUOTE_COLUMN}
CLEAN_COLUMNS = (
    ORDER_ID.upper(),
    VALUE_COLUMN.upper(),
    QUOTE_COLUMN.upper(),
    "client_id_fk",
    "processed_date",
)


def clean_schema(amount_type: AmountType = "float") -> str:
    """Return the DDL schema of a clean output file."""
    amount_sql_type = MONEY_TYPE if amount_type == "decimal" else amount_type
    types = ("string", amount_sql_type, amount_sql_type, "string", "string")
    return ", ".join(
        f"{name} {data_type}"
        for name, data_type in zip(CLEAN_COLUMNS, types, strict=True)
    )


def parse_amounts(
    rows: DataFrame,
    amount_type: AmountType = "decimal",
    columns: Mapping[str, str] = AMOUNT_COLUMNS,
) -> DataFrame:
    """Parse amounts using the target-to-source map ``columns``. Unparseable values become null."""
    return rows.withColumns(
        {
            target: parse_amount(col(source).cast("string"), amount_type)
            for target, source in columns.items()
        }
    )


def is_positive(column: str = VALUE_COLUMN) -> Column:
    """Return the validation predicate. Null fails; NaN passes, as it sorts above all numbers."""
    return col(column) > 0


def keep_positive(rows: DataFrame, column: str = VALUE_COLUMN) -> DataFrame:
    """Filter to rows where the newly parsed ``column`` is positive."""
    return rows.withColumn(column, with_pushdown_barrier(col(column))).where(
        is_positive(column)
    )


def stamp_lineage(
    rows: DataFrame, processed_date: Column | str, client_id: str | None = None
) -> DataFrame:
    """Add ``processed_date`` and ``client_id_fk``, which defaults to the row's ``client_id``."""
    tenant_id = col("client_id") if client_id is None else lit(client_id)
    return rows.withColumns(
        {"client_id_fk": tenant_id, "processed_date": lit(processed_date)}
    )


def _apply_column_mapping(
    rows: DataFrame, mapping: Mapping[str, str] | None
) -> DataFrame:
    return rows.withColumns(
        {target: text.column(source) for target, source in (mapping or {}).items()}
    )


def conform_columns(
    rows: DataFrame, keep: Sequence[str] = (), mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the five clean columns in schema order and casing, followed by ``keep``.

    ``mapping`` maps clean column names to their source columns in ``rows`` where they differ.
    """
    rows = _apply_column_mapping(rows, mapping).withColumn(
        ORDER_ID, col(ORDER_ID).cast("string")
    )
    return rows.select(
        *(col(name.lower()).alias(name) for name in CLEAN_COLUMNS), *keep
    )


def as_raw_orders(
    df: DataFrame,
    client_id: str | None = None,
    mapping: Mapping[str, str] | None = None,
) -> tuple[DataFrame, Sequence[str]]:
    """Adapt a DataFrame to the raw order schema and return it with its ordering columns.

    If ``client_id`` is given, all rows are assigned to that tenant. ``mapping`` maps raw column
    names to their source columns where they differ. If ``file_name`` or ``line_no`` is missing,
    rows are ordered by their position in the source files.
    """
    order_by = POSITION_COLUMNS
    if not {*POSITION_COLUMNS} <= {name.lower() for name in df.columns}:
        df, order_by = with_scan_position(df), SCAN_POSITION_COLUMNS
    if client_id is not None:
        df = df.withColumn("client_id", lit(client_id))
    return _apply_column_mapping(df, mapping), order_by


def clean_financials(
    raw_df: DataFrame,
    run_ts: datetime,
    amount_type: AmountType = "float",
    skip_rows: int = 1,
    keep: Sequence[str] = (),
    client_id: str | None = None,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean the raw orders of all tenants, or a single tenant's table (see ``as_raw_orders``).

    Drops each tenant's first ``skip_rows`` rows, parses both amounts, keeps orders with a positive
    value and adds lineage columns. Quotes are not validated and orders are not deduplicated.
    """
    if skip_rows:
        raw_df, order_by = as_raw_orders(raw_df, client_id)
        raw_df = drop_leading_rows(raw_df, order_by=order_by, n=skip_rows)
    return (
        _apply_column_mapping(raw_df, mapping)
        .transform(parse_amounts, amount_type)
        .transform(keep_positive)
        .transform(stamp_lineage, text.day_stamp(run_ts), client_id)
        .transform(conform_columns, keep)
    )


def filter_valid_orders(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that pass cleaning, with all columns and both amounts as decimals."""
    return drop_leading_rows(raw_df).transform(parse_amounts).transform(keep_positive)


def rejection_reason() -> Column:
    """Return the rejection reason, or null if valid. Requires ``is_leading`` and parsed amounts."""
    return (
        when(col("is_leading"), "leading_row")
        .when(
            col(RAW_VALUE_COLUMN).isNull() | col(RAW_VALUE_COLUMN).rlike(r"^\s*\z"),
            "missing",
        )
        .when(col(VALUE_COLUMN).isNull(), "unreadable")
        .when(col(VALUE_COLUMN) == 0, "zero")
        .when(col(VALUE_COLUMN) < 0, "negative")
    )


def with_dropped_row_count(counts: DataFrame) -> DataFrame:
    """Add ``rows_dropped`` and ``warning``, derived from ``rows_in`` and ``rows_valid``."""
    dropped_count = col("rows_in") - col("rows_valid")
    return counts.withColumns(
        {"rows_dropped": dropped_count, "warning": dropped_count > 0}
    )


def validation_audit(
    raw_df: DataFrame, amount_type: AmountType = "float", skip_rows: int = 1
) -> DataFrame:
    """Count the rows that cleaning would validate, keep and drop per tenant. Nothing is written."""
    parsed_df = parse_amounts(LeadingRows(raw_df, n=skip_rows).marked(), amount_type)
    is_data_row = ~col("is_leading")
    counts = parsed_df.groupBy("client_id").agg(
        count_if(is_data_row).alias("rows_in"),
        count(when(is_data_row & is_positive(), 1)).alias("rows_valid"),
    )
    return with_dropped_row_count(counts)
