"""Helpers for selecting which tenants a job processes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.operators.joins import LookupTable
from ledgerlake.scratch import literal_frame

# A DataFrame with one row per ``client_id``, a list of ids, or None for all tenants that have data.
Tenants = DataFrame | Sequence[str] | None

MAX_FILTERED_TENANTS = 1_000


def build_tenant_ids_df(
    spark: SparkSession, tenants: DataFrame | Sequence[str]
) -> DataFrame:
    if isinstance(tenants, DataFrame):
        return tenants.select("client_id")
    if isinstance(tenants, str):
        raise TypeError(f"expected a list of tenants, such as [{tenants!r}]")
    return literal_frame(
        spark, [(client_id,) for client_id in sorted(set(tenants))], "client_id string"
    )


def filter_tenants(df: DataFrame, tenants: Tenants) -> DataFrame:
    """Filter to ``tenants``, using predicate pushdown for small sets and a semi join otherwise."""
    if tenants is None:
        return df
    tenant_ids_df = build_tenant_ids_df(df.sparkSession, tenants)
    tenant_rows = tenant_ids_df.take(MAX_FILTERED_TENANTS + 1)
    if len(tenant_rows) <= MAX_FILTERED_TENANTS:
        return df.where(col("client_id").isin([row.client_id for row in tenant_rows]))
    return (
        LookupTable.of(tenant_ids_df, ["client_id"])
        .join(df, "left_semi")
        .select(*df.columns)
    )
