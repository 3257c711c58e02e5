"""Schema and data quality checks on the contents of landed and clean files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_if,
    expr,
    sort_array,
    when,
)

from ledgerlake.functions import keys
from ledgerlake.operators.cleaning import is_positive
from ledgerlake.operators.joins import LookupTable
from ledgerlake.scratch import materialize
from ledgerlake.sources.csv_blocks import BlockTable
from ledgerlake.sources.csv_dialect import SEPARATOR
from ledgerlake.sources.csv_records import describe_columns, read_headers
from ledgerlake.sources.parquet_files import summarize_files


def infer_raw_column_types(blocks: BlockTable) -> DataFrame:
    """Infer the narrowest type for each tenant's landed columns from all of their values."""
    columns = describe_columns(blocks, ["client_id", "table_name"], pool_repeats=True)
    return columns.select("client_id", "table_name", "column_name", "data_type")


def header_drift_report(blocks: BlockTable) -> DataFrame:
    """Find landed files whose header differs from the most common header for their table.

    If the columns are only reordered, both ``added_columns`` and ``missing_columns`` are empty.
    """
    files = materialize(read_headers(blocks, ["object_key", "client_id", "table_name"]))
    files = files.withColumn("signature", array_join("header", SEPARATOR))
    expected_headers = (
        files.groupBy("table_name", "signature")
        .agg(count("*").alias("files"), F.min("header").alias("header"))
        .groupBy("table_name")
        .agg(expr("min(struct(-files AS rarity, signature, header)) AS usual"))
    )

    def diff_headers(left: str, right: str) -> Column:
        return array_join(sort_array(array_except(left, right)), SEPARATOR)

    return (
        LookupTable.of(expected_headers, ["table_name"])
        .join(files)
        .where("signature != usual.signature")
        .select(
            "object_key",
            "client_id",
            "table_name",
            diff_headers("header", "usual.header").alias("added_columns"),
            diff_headers("usual.header", "header").alias("missing_columns"),
        )
    )


def validate_clean_files(decoded: DataFrame) -> DataFrame:
    """Validate clean files decoded by ``sources.parquet_files`` and return a ``verdict`` each."""
    tenant_folder = keys.segment(col("object_key"), 2)
    is_row = col("is_row")
    file_stats = summarize_files(
        decoded,
        count_if(is_row & ~is_positive().eqNullSafe(True)).alias("invalid"),
        count_if(
            is_row & ~keys.tenant_folder(col("client_id_fk")).eqNullSafe(tenant_folder)
        ).alias("foreign"),
    )
    has_valid_schema = expr("error IS NULL AND exact_schema")
    verdict = (
        when(col("error").isNotNull(), "unreadable")
        .when(~col("exact_schema"), "wrong_schema")
        .when(col("foreign") > 0, "foreign_rows")
        .when(col("invalid") > 0, "invalid_rows")
        .otherwise("ok")
    )
    return file_stats.select(
        "object_key",
        tenant_folder.alias("tenant_folder"),
        "row_count",
        when(has_valid_schema, col("invalid")).alias("invalid_rows"),
        when(has_valid_schema, col("foreign")).alias("foreign_rows"),
        verdict.alias("verdict"),
    )
