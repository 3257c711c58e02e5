"""Parquet tables in the clean store, partitioned into per-tenant folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from ledgerlake.functions import keys
from ledgerlake.functions.amounts import AmountType
from ledgerlake.operators.cleaning import clean_schema
from ledgerlake.sources.datasets import (
    DATASET,
    UNKNOWN_LAYOUT,
    RowLayout,
    write_datasets,
)
from ledgerlake.sources.store import Store


def write_tenant_table(
    df: DataFrame,
    store: Store,
    table: str,
    tenants: DataFrame,
    label: str = "",
    tenant_column: str = "client_id",
    layout: RowLayout = UNKNOWN_LAYOUT,
) -> tuple[DataFrame, int]:
    """Overwrite the rows of ``tenants`` under ``{table}/{tenant_folder}/``.

    File names include the tenant's tag, so other tenants' rows are preserved even in a shared
    folder. With a ``label``, such as a date, only rows written with that label are overwritten.
    Returns the result of ``write_datasets``, with the dataset column renamed to ``client_id``.
    """
    client_id = col("client_id")
    prefix = keys.tenant_file_prefix(keys.zone_folder(table, client_id), client_id)
    datasets = tenants.select(
        client_id.alias(DATASET),
        concat(prefix, lit(label and f"{label}-")).alias("prefix"),
    )
    df = df.withColumn(DATASET, col(tenant_column))
    part_files, count = write_datasets(store, df, datasets, layout=layout)
    return part_files.withColumnRenamed(DATASET, "client_id"), count


def write_clean_parquet(
    orders: DataFrame,
    clean_store: Store,
    tenants: DataFrame,
    label: str = "",
    layout: RowLayout = UNKNOWN_LAYOUT,
) -> tuple[DataFrame, int]:
    """Write cleaned orders to the clean zone."""
    return write_tenant_table(
        orders, clean_store, keys.CLEAN, tenants, label, "client_id_fk", layout
    )


def read_clean_orders(
    clean_store: Store, amount_type: AmountType = "float"
) -> DataFrame:
    """Read all tenants' orders from the clean zone, with lowercase column names."""
    return clean_store.read_parquet(f"{keys.CLEAN}/", clean_schema(amount_type).lower())
