"""Expose a folder of Parquet tables as job inputs: files, streams and databases."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import date, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    expr,
    lit,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from ledgerlake.concurrency import run_concurrently
from ledgerlake.operators.requests import REQUEST_SCHEMA
from ledgerlake.operators.routing import BATCH_KEY
from ledgerlake.plans.upload import outbox_key
from ledgerlake.scratch import new_scratch_path, qualify_path
from ledgerlake.sources.jdbc import Database
from ledgerlake.sources.store import WorkingCopy

# The fixed run timestamp for jobs, the earlier as-of timestamp for audits, and the train/test
# split date for models.
RUN_TIME = datetime(2024, 1, 2, 15, 4, 5)
AUDIT_TIME = datetime(2023, 12, 15)
LEARN_BEFORE = date(2023, 10, 1)

_RAW_ORDER = (
    "file_name string, line_no bigint, idcommessa string, valore_ordine_raw string, "
    "totale_preventivo_commerciale_raw string"
)
_OBJECT = "object_key string, last_modified timestamp_ntz, body binary"

SCHEMAS = {
    "tenants": "client_id string, source_system string, export_root string",
    "sales_and_accounting_raw": (
        f"client_id string, {_RAW_ORDER}, customer_code string, order_date_raw string, note string"
    ),
    "historical_raw_orders": f"client_id string, snapshot_hour string, {_RAW_ORDER}",
    "customer_masters": (
        "customer_id bigint, client_id string, customer_code string, company_name string, "
        "vat_number string, email string, credit_limit decimal(18,2), is_active boolean, "
        "note string, updated_at timestamp_ntz"
    ),
    "finance_accounts": (
        "account_id bigint, client_id string, account_code string, account_name string, "
        "account_type string, parent_account_id bigint"
    ),
    "transaction_details": (
        "transaction_id bigint, client_id string, journal_id bigint, account_id bigint, "
        "customer_id bigint, idcommessa string, posting_date date, amount decimal(18,2), "
        "memo string, updated_at timestamp_ntz"
    ),
    "complex_table": (
        "id bigint, client_id string, customer_id bigint, title string, opened_on date, "
        "budget decimal(18,2)"
    ),
    "simple_table": (
        "id bigint, client_id string, title string, work_hours double, updated_at timestamp_ntz"
    ),
    "outbox_files": (
        "client_id string, source_system string, file_name string, is_file boolean, body binary, "
        "request_status int, upload_status int"
    ),
    "ingest_requests": REQUEST_SCHEMA,
    "raw_objects": _OBJECT,
    "clean_objects": f"{_OBJECT}, drive_statuses array<int>",
    "drive_objects": _OBJECT,
    "mixed_uploads": _OBJECT,
}


def _to_derby_column(name: str, kind: str, database: Database) -> Column:
    value = col(name)
    if kind == "timestamp_ntz":
        # Spark shifts timestamps by the JVM time zone offset on write, so compensate beforehand.
        return convert_timezone(lit(database.jvm_zone), lit("UTC"), value)
    if kind == "double":
        # Like most databases, Derby supports neither NaN nor infinity.
        return when(F.abs(value) < math.inf, value)
    return value


class TableFolder:
    """Reader for the tables stored at ``{data_dir}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self._data_dir = spark, str(data_dir)

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def table(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a full table. ``split_by`` is ignored because Parquet is already splittable."""
        if name not in SCHEMAS:
            raise ValueError(f"there is no table {name!r}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def check_connection(self) -> None:
        """Do nothing, since a folder has no connection to check."""

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with a bounded number of files per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", 10_000
        )
        # Use a glob: file streams require a directory or pattern, and a table may be a single file.
        return reader.parquet(self._path(f"{{{name}}}"))

    def inventory(self, name: str) -> DataFrame:
        """Read an object table as a listing with each object's ``size_bytes`` and ``checksum``."""
        return self.table(name).selectExpr(
            "object_key",
            "last_modified",
            "bigint(length(body)) AS size_bytes",
            "sha2(body, 256) AS checksum",
        )

    def objects(self, name: str) -> DataFrame:
        """Read an object table, repartitioning across all cores if it has too few partitions."""
        df = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        needs_repartition = df.rdd.getNumPartitions() <= parallelism
        return df.repartition(parallelism, "object_key") if needs_repartition else df

    def store(self, name: str) -> WorkingCopy:
        """Write an object table as files in a new working copy."""
        store = WorkingCopy(self.spark, name)
        is_file = ~col("object_key").endswith("/")
        store.put(self.objects(name).withColumn("body", when(is_file, col("body"))))
        return store

    def outbox(self) -> WorkingCopy:
        """Write ``outbox_files`` as files and subfolders in a new working copy."""
        store = WorkingCopy(self.spark, "outbox")
        key = outbox_key(*map(col, (*BATCH_KEY, "file_name")))
        store.put(
            self.table("outbox_files").select(
                concat(key, expr("IF(is_file, '', '/')")).alias("object_key"),
                expr("IF(is_file, coalesce(body, X''), NULL) AS body"),
            )
        )
        return store

    def gateway(self, files: DataFrame) -> DataFrame:
        """Join the recorded upload responses. Unreadable files get a null ``upload_status``."""
        responses = self.table("outbox_files").selectExpr(
            *BATCH_KEY,
            "file_name",
            "request_status",
            "IF(body IS NULL, NULL, upload_status) AS upload_status",
        )
        return files.join(responses, [*BATCH_KEY, "file_name"], "left")

    def drive_answers(self, files: DataFrame) -> DataFrame:
        """Look up the external drive's recorded response status for each delivery attempt."""
        responses = self.table("clean_objects").select("object_key", "drive_statuses")
        return files.join(responses, "object_key", "left").select(
            *files.columns, try_element_at("drive_statuses", "tries").alias("status")
        )

    @contextmanager
    def catalog_database(self, *names: str) -> Iterator[str]:
        """Yield a temporary Spark catalog database with ``names`` registered as external tables."""
        database = f"ledgerlake_{uuid.uuid4().hex}"
        location = new_scratch_path(self.spark, "database")
        self.spark.sql(
            f"CREATE DATABASE {database} LOCATION :location", {"location": location}
        )
        try:
            for name in names:
                self.spark.catalog.createTable(
                    f"{database}.{name}",
                    path=qualify_path(self.spark, self._path(name)),
                    source="parquet",
                    schema=StructType.fromDDL(SCHEMAS[name]),
                )
            yield database
        finally:
            self.spark.sql(f"DROP DATABASE {database} CASCADE")

    @contextmanager
    def source_database(self, *names: str) -> Iterator[Database]:
        """Yield a temporary Derby database loaded with the given tables.

        Derby ships with Spark and needs no server. The database is held in the memory of a single
        process, so this works only in a ``local`` session.
        """
        url = f"jdbc:derby:memory:ledgerlake_{uuid.uuid4().hex}"
        database = Database(self.spark, url)

        def load_table(name: str) -> None:
            df = self.table(name)
            columns = {
                column: _to_derby_column(column, dtype, database)
                for column, dtype in df.dtypes
            }
            df.withColumns(columns).write.jdbc(
                url, name, properties={"batchsize": "10000"}
            )

        Database(self.spark, f"{url};create=true").check_connection()
        try:
            run_concurrently(self.spark, *(partial(load_table, name) for name in names))
            yield database
        finally:
            # Derby signals a successful drop by raising a connection error.
            with suppress(PySparkException, Py4JJavaError):
                Database(self.spark, f"{url};drop=true").check_connection()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return TableFolder(spark, data_dir).table(name)


def read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_and_accounting_raw")


def load_raw_store(spark: SparkSession, data_dir: str) -> WorkingCopy:
    return TableFolder(spark, data_dir).store("raw_objects")
