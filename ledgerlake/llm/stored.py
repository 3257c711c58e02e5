"""Helpers for small state tables that operators persist between runs, using only Spark for I/O."""

from __future__ import annotations

import json
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def records(spark: SparkSession, rows: list[dict[str, Any]], schema: str) -> DataFrame:
    """Create a small DataFrame from a query plan literal, without Python workers or Arrow."""
    literal = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(literal))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path doesn't exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return records(spark, [], schema)
