"""Catalog of each tenant's staged raw tables, with their locations and schemas."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    row_number,
    sha2,
    size,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerlake.functions import keys
from ledgerlake.operators.cleaning import ORDER_TABLE, RAW_COLUMNS
from ledgerlake.operators.joins import LookupTable
from ledgerlake.operators.routing import select_raw_zone_files
from ledgerlake.operators.tenants import Tenants, build_tenant_ids_df
from ledgerlake.scratch import literal_frame, materialize, materialize_with_metrics
from ledgerlake.sources.csv_blocks import read_header_blocks, read_blocks
from ledgerlake.sources.csv_records import describe_columns, read_records
from ledgerlake.sources.filesystem import INTERNAL_FOLDER
from ledgerlake.sources.manifest import Manifest, for_each_file
from ledgerlake.sources.raw_csv import build_schema, parse_typed_rows
from ledgerlake.sources.spark_catalog import register_csv_table
from ledgerlake.sources.store import Store
from ledgerlake.sources.zones import list_zones

log = logging.getLogger(__name__)

_CATALOG_PREFIX = f"{INTERNAL_FOLDER}catalog/"
_ENTRY_KEY_COLUMNS = ["client_id", "table_name"]
_PROFILE_COLUMNS = ("data_type", "filled_count", "good_records", "skipped_records")
# Each table has one row of file metadata, with a null ``column_name``, plus one row per column.
_SCHEMA = (
    "client_id string, table_name string, fingerprint bigint, size_bytes bigint, "
    "column_name string, position int, data_type string, file_count bigint, filled_count bigint, "
    "good_records bigint, skipped_records bigint"
)


def _select_staged_files(listing: Manifest) -> Manifest:
    """Select the staged files and derive each one's ``table_name`` from its folder."""
    files = select_raw_zone_files(listing.files, keys.STAGING).withColumn(
        "table_name", keys.segment(col("object_key"), 3)
    )
    in_table_folder = size(split("object_key", "/")) > 3
    columns = ("object_key", "size_bytes", "version", "file_name", *_ENTRY_KEY_COLUMNS)
    return listing.with_files(files.where(in_table_folder).select(*columns))


def _table_location(table_name: Column | str) -> Column:
    return keys.join(col("client_id"), keys.STAGING, table_name, "").alias("location")


def _catalog_file_key() -> Column:
    return concat(lit(_CATALOG_PREFIX), sha2("client_id", 256), lit(".json")).alias(
        "object_key"
    )


def tenant_database_name(client_id: str, prefix: str = "tenant") -> str:
    """Return a tenant's hashed database name, as Spark's catalog ignores case and limits characters."""
    return f"{prefix}_{hashlib.sha256(client_id.encode()).hexdigest()[:16]}"


class RawCatalog:
    """A catalog with one entry per tenant and table, persisted in the raw store.

    Each tenant's entries are stored in one small file that is fully overwritten, so crawls of
    different tenants can run concurrently. Names are preserved exactly, so ``Beta`` and ``BETA``
    never share an entry. A single job registers any number of entries, and a single scan reads a
    table for any number of tenants.
    """

    def __init__(self, raw: Store):
        self._raw = raw

    def _is_empty(self) -> bool:
        return not any(self._raw.tree.children(_CATALOG_PREFIX))

    def _rows(self, tenants: Tenants) -> DataFrame:
        spark, tree = self._raw.spark, self._raw.tree
        if tenants is None:
            files = self._raw.list_files(
                literal_frame(spark, [(_CATALOG_PREFIX,)], "folder string")
            )
            files = files.spread("object_key").select("object_key")
        else:
            files = build_tenant_ids_df(spark, tenants).select(_catalog_file_key())

        def read_if_exists(key: str) -> tuple[bytes | None]:
            return (tree.read(key) if tree.stat(key) else None,)

        file_contents = for_each_file(
            files, read_if_exists, ["object_key"], "body binary", waits=True
        )
        entries = from_json(col("body").cast("string"), f"array<struct<{_SCHEMA}>>")
        return file_contents.select(inline(entries))

    def register_raw_tables(
        self,
        tenants: Tenants = None,
        profile: bool = True,
        staged: Manifest | None = None,
    ) -> None:
        """Crawl the tenants' staged files and overwrite their catalog entries.

        If ``profile`` is false, only headers are read and record counts and types are left null,
        except for the order table, whose counts are reported by cleaning. Tables with unchanged
        files keep their entries and are not re-read. Pass ``staged`` to skip the file listing.
        """
        spark = self._raw.spark
        staged = _select_staged_files(
            staged or list_zones(self._raw, tenants, keys.STAGING)
        )
        table_stats = staged.files.groupBy(*_ENTRY_KEY_COLUMNS).agg(
            bit_xor(xxhash64("object_key", "version")).alias("fingerprint"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        existing_rows = reused_rows = literal_frame(spark, [], _SCHEMA)
        metrics = {"known": 0}
        if not self._is_empty():
            existing_rows, metrics = materialize_with_metrics(
                self._rows(tenants), known=count("*")
            )
        if metrics["known"]:
            unchanged_tables = table_stats.join(
                existing_rows, [*_ENTRY_KEY_COLUMNS, "fingerprint"], "left_semi"
            )
            reusable_rows = existing_rows.where(
                col("data_type" if profile else "column_name").isNotNull()
            )
            reused_rows = materialize(
                reusable_rows.join(unchanged_tables, _ENTRY_KEY_COLUMNS, "left_semi")
            )
            staged = staged.with_files(
                staged.files.join(reused_rows, _ENTRY_KEY_COLUMNS, "left_anti")
            )

        needs_full_scan = lit(profile) | (col("table_name") == ORDER_TABLE)
        crawl_results = [
            table_stats,
            describe_columns(
                read_blocks(self._raw, staged.where(needs_full_scan)),
                _ENTRY_KEY_COLUMNS,
            ),
        ]
        if not profile:
            headers = read_header_blocks(self._raw, staged.where(~needs_full_scan))
            crawl_results.append(
                describe_columns(headers, _ENTRY_KEY_COLUMNS).drop(*_PROFILE_COLUMNS)
            )
        catalog_rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            crawl_results,
            reused_rows,
        )

        crawled_tenants = build_tenant_ids_df(
            spark, existing_rows if tenants is None else tenants
        )
        entries = collect_list(
            when(col("table_name").isNotNull(), struct(*catalog_rows.columns))
        )
        self._raw.put(
            catalog_rows.unionByName(crawled_tenants, allowMissingColumns=True)
            .groupBy(_catalog_file_key())
            .agg(to_json(entries).cast("binary").alias("body"))
        )

    def tables(self, tenants: Tenants = None) -> DataFrame:
        """Return one row per table, with its ``location``, ``row_count`` and ``skipped_records``."""
        columns = self._rows(tenants).where("column_name IS NOT NULL")
        return columns.groupBy(
            *_ENTRY_KEY_COLUMNS, _table_location(col("table_name"))
        ).agg(
            F.sum("good_records").alias("row_count"),
            F.sum("skipped_records").alias("skipped_records"),
        )

    def columns(self, tenants: Tenants = None) -> DataFrame:
        """Return one row per registered column, with its 1-based ``ordinal`` and table row count."""
        table_window = Window.partitionBy(*_ENTRY_KEY_COLUMNS)
        columns = self._rows(tenants).where("column_name IS NOT NULL")
        return columns.select(
            *_ENTRY_KEY_COLUMNS,
            row_number()
            .over(table_window.orderBy("position", "column_name"))
            .alias("ordinal"),
            "column_name",
            "data_type",
            "file_count",
            "filled_count",
            F.sum("good_records").over(table_window).alias("row_count"),
        )

    def look_up(
        self,
        table_name: str,
        tenants: Tenants = None,
        staged: Manifest | None = None,
        **metrics: Column,
    ) -> tuple[Manifest, LookupTable]:
        """Return a table's files and per-tenant ``row_count`` and ``skipped_records``, with ``metrics``.

        Raises ``LookupError`` if a tenant has uncrawled files, since it would otherwise be
        indistinguishable from a tenant with no rows.
        """
        entries = self._rows(tenants).where(col("table_name") == table_name)
        tenant_ids = build_tenant_ids_df(
            self._raw.spark, entries if tenants is None else tenants
        )
        staged = _select_staged_files(
            staged
            or self._raw.list_files(tenant_ids.select(_table_location(table_name)))
        )
        staged = staged.where(col("table_name") == table_name)
        staged_sizes = staged.files.selectExpr(
            "client_id", "size_bytes AS staged_bytes"
        )
        summary = LookupTable.of(
            entries.unionByName(staged_sizes, allowMissingColumns=True)
            .groupBy("client_id")
            .agg(
                F.sum("good_records").alias("row_count"),
                F.sum("skipped_records").alias("skipped_records"),
                expr("sum(staged_bytes) <=> sum(size_bytes) AS is_current"),
            ),
            ["client_id"],
            uncrawled=expr("min(IF(is_current, NULL, client_id))"),
            **metrics,
        )
        if (client_id := summary.totals["uncrawled"]) is not None:
            raise LookupError(
                f"tenant {client_id!r} has files of {table_name!r} that weren't crawled"
            )
        return staged, summary

    def read(
        self, table_name: str, columns: Sequence[str], tenants: Tenants = None
    ) -> DataFrame:
        """Read the given columns of a table as strings, across all selected tenants.

        Each record also includes ``client_id``, ``file_name``, ``line_no`` and ``malformed``.
        """
        blocks = read_blocks(self._raw, self.look_up(table_name, tenants)[0])
        records = read_records(blocks, ["client_id", "file_name"], columns)
        return records.withColumnRenamed("record_no", "line_no")

    def raw_orders(
        self, tenants: Tenants = None, columns: Sequence[str] = RAW_COLUMNS
    ) -> DataFrame:
        """Return the well-formed records of the order tables, in the format the reports expect.

        The parsed records are materialized because the reports scan their input more than once.
        """
        records, metrics = materialize_with_metrics(
            self.read(ORDER_TABLE, columns, tenants), skipped=count_if("malformed")
        )
        if metrics["skipped"]:
            log.warning(
                "%(skipped)d records with a wrong number of fields were skipped",
                metrics,
            )
        return records.where("NOT malformed").drop("malformed")

    def _columns_of(self, client_id: str, table_name: str) -> DataFrame:
        is_table_column = (col("table_name") == table_name) & col(
            "column_name"
        ).isNotNull()
        columns = materialize(self._rows([client_id]).where(is_table_column))
        if columns.isEmpty():
            raise LookupError(f"tenant {client_id!r} has no table {table_name!r}")
        return columns

    def table(self, client_id: str, table_name: str, infer: bool = False) -> DataFrame:
        """Read all columns of one tenant's table, as strings or with inferred types."""
        columns = self._columns_of(client_id, table_name)
        blocks = read_blocks(self._raw, self.look_up(table_name, [client_id])[0])
        if infer and columns.first().data_type is None:
            columns = describe_columns(blocks, [])
        return parse_typed_rows(
            blocks, build_schema(columns, infer), skip_malformed=True
        )

    def publish(self, client_id: str, database: str) -> list[str]:
        """Register a tenant's tables in Spark's catalog as external CSV tables of string columns.

        Any Spark job can then read them by name. Unlike ``table`` and ``read``, Spark's reader
        requires all files of a table to have the same header. Returns the registered table names,
        skipping those that are invalid in Spark's catalog or differ only by case.
        """
        table_names = [row.table_name for row in self.tables([client_id]).collect()]
        lowercase_names = [name.lower() for name in table_names]
        valid_names = [
            name
            for name in table_names
            if name.isascii() and name.replace("_", "a").isalnum()
        ]
        valid_names = [
            name for name in valid_names if lowercase_names.count(name.lower()) == 1
        ]
        if len(valid_names) < len(table_names):
            log.warning(
                "Spark's catalog can't name the tables %s",
                sorted({*table_names} - {*valid_names}),
            )
        for name in valid_names:
            schema = build_schema(self._columns_of(client_id, name), infer=False)
            location = self._raw.pattern(f"{client_id}/{keys.STAGING}/{name}/")
            register_csv_table(self._raw.spark, database, name, location, schema)
        return valid_names
