"""Read, validate and load files directly from the landing zone."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, regexp_replace, when

from ledgerlake.concurrency import run_concurrently
from ledgerlake.functions import keys
from ledgerlake.functions.amounts import MONEY_TYPE
from ledgerlake.functions.text import parse_day, parse_id
from ledgerlake.operators.tenants import Tenants, build_tenant_ids_df
from ledgerlake.plans.raw_zone import list_landed_files
from ledgerlake.scratch import materialize_with_metrics
from ledgerlake.sources.csv_blocks import read_blocks
from ledgerlake.sources.csv_records import count_records, read_records
from ledgerlake.sources.datasets import RowLayout
from ledgerlake.sources.manifest import Manifest
from ledgerlake.sources.store import Store
from ledgerlake.sources.tenant_tables import write_tenant_table
from ledgerlake.sources.transfer import copy_files

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
_QUARANTINED_VERDICTS = ("empty", "bad_encoding", "ragged")


class FieldSpec(NamedTuple):
    """A column definition. ``parse`` converts a string column, returning null for invalid input."""

    name: str
    parse: Callable[[Column], Column]
    required: bool = False


def _parse_ledger_amount(text: Column) -> Column:
    """Parse a ledger amount strictly, returning null if it is invalid.

    Ledger extracts are machine-generated, so a value that would need rounding is an error.
    """
    return when(text.rlike(r"^-?\d{1,16}(?:\.\d{1,2})?\z"), text.try_cast(MONEY_TYPE))


LEDGER_TABLE = "transaction_details"
LEDGER_FIELDS = (
    FieldSpec("transaction_id", parse_id, required=True),
    FieldSpec("account_id", parse_id),
    FieldSpec("customer_id", parse_id),
    FieldSpec("posting_date", parse_day),
    FieldSpec("amount", _parse_ledger_amount),
)


def _read_table_records(
    raw: Store, landed_files: Manifest, table: str, columns: Sequence[str]
) -> DataFrame:
    blocks = read_blocks(raw, landed_files.where(col("table_name") == table))
    records_df = read_records(blocks, ["object_key", "client_id"], columns)
    return records_df.select(
        "object_key", "record_no", "client_id", "malformed", *columns
    )


def read_landed_table(
    raw: Store, table: str, columns: Sequence[str], tenants: Tenants = None
) -> DataFrame:
    """Read a table's landed files as strings, with each record's source file and record number."""
    return _read_table_records(raw, list_landed_files(raw, tenants), table, columns)


def load_landed_table(
    raw: Store,
    clean: Store,
    table: str = LEDGER_TABLE,
    fields: Sequence[FieldSpec] = LEDGER_FIELDS,
    tenants: Tenants = None,
) -> DataFrame:
    """Load a table's landed files as typed Parquet under ``{table}/`` in the clean store.

    Records that fail validation against ``fields`` go to ``quarantine/{table}/`` as strings, with
    their source and a ``reason``. Both outputs overwrite what earlier runs wrote for the same
    tenants. Returns the full typed table.
    """
    landed_files = list_landed_files(raw, tenants)
    raw_columns = {field: col(field.name) for field in fields}
    rejection_reasons = [when(col("malformed"), "wrong number of fields")]
    for field, raw_column in raw_columns.items():
        if field.required:
            rejection_reasons.append(
                when(raw_column.isNull(), f"{field.name} is missing")
            )
        is_unparseable = raw_column.isNotNull() & field.parse(raw_column).isNull()
        rejection_reasons.append(
            when(is_unparseable, f"{field.name} doesn't fit its type")
        )

    # Materialize the records so that the files are parsed only once for both outputs.
    records_df = _read_table_records(
        raw, landed_files, table, [field.name for field in fields]
    )
    records_df, metrics = materialize_with_metrics(
        records_df.withColumn("reason", coalesce(*rejection_reasons)).drop("malformed"),
        rows=count("*"),
    )
    typed_columns = (
        field.parse(raw_column).alias(field.name)
        for field, raw_column in raw_columns.items()
    )
    valid_df = records_df.where("reason IS NULL").select(
        "client_id", "object_key", *typed_columns
    )
    rejected_df = records_df.where("reason IS NOT NULL")

    if tenants is None:
        tenants = landed_files.files.select("client_id").distinct()
    tenants_df = build_tenant_ids_df(raw.spark, tenants)
    layout = RowLayout(metrics["rows"])
    _, (_, quarantined_count) = run_concurrently(
        raw.spark,
        lambda: write_tenant_table(valid_df, clean, table, tenants_df, layout=layout),
        lambda: write_tenant_table(
            rejected_df, clean, f"{QUARANTINE}/{table}", tenants_df, layout=layout
        ),
    )
    if quarantined_count:
        log.warning("%d records of %s were set aside", quarantined_count, table)
    return clean.read_parquet(f"{table}/", valid_df.schema.toDDL())


def validate_landed_files(raw: Store, tenants: Tenants = None) -> DataFrame:
    """Assign each landed file a ``verdict``, and copy those that would be misread to quarantine.

    The copies go to ``{client_id}/quarantine/``, followed by the rest of the landing key.
    """
    landed_files = list_landed_files(raw, tenants)
    file_stats_df = count_records(
        read_blocks(raw, landed_files), ["object_key", "client_id"]
    )
    verdict = (
        when(col("column_count") == 0, "empty")
        .when(~col("is_utf8"), "bad_encoding")
        .when(col("ragged_records") > 0, "ragged")
        .when(col("record_count") == 0, "header_only")
        .otherwise("ok")
    )
    is_invalid = col("verdict").isin(*_QUARANTINED_VERDICTS)
    report_df, metrics = materialize_with_metrics(
        file_stats_df.withColumn("verdict", verdict).drop("is_utf8"),
        bad=count_if(is_invalid),
    )
    if metrics["bad"]:
        log.warning(
            "%(bad)d landed files would be misread and are copied to quarantine",
            metrics,
        )
        quarantine_key = regexp_replace(
            "object_key", f"^([^/]*)/{keys.LANDING}/", f"$1/{QUARANTINE}/"
        )
        copy_files(
            landed_files.with_files(
                report_df.where(is_invalid).withColumn("dest_key", quarantine_key)
            ),
            raw,
            raw,
        )
    return report_df
