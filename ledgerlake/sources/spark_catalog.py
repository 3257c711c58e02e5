"""Read and register tables in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.sources.csv_dialect import SEPARATOR

# Spark CSV reader options for the raw dialect.
_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
}


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a Spark catalog table. Identifiers are quoted, so they may contain any character."""
    return spark.table(_quote_identifier(database, table))


def register_csv_table(
    spark: SparkSession, database: str, table: str, location: str, schema: StructType
) -> None:
    """Register a raw CSV folder as a table, replacing any external table with the same name."""
    qualified_name = _quote_identifier(database, table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    if spark.catalog.tableExists(qualified_name):
        # Only external tables are safe to drop: dropping a managed table deletes its files.
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{qualified_name} exists and isn't an external table")
        spark.sql(f"DROP TABLE {qualified_name}")
    spark.catalog.createTable(qualified_name, location, "csv", schema, **_CSV_OPTIONS)
