"""Partitioned JDBC reads from a source system's relational database."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.ledgerlake.source."
# Settings passed through to the JDBC connection unchanged.
CONNECTION_SETTINGS = ("user", "password", "driver")

# The source is a live system, so limit the number of concurrent connections.
DEFAULT_READERS = 8
# Limit the result size and number of the queries used to compute partition bounds.
_PARTS_PER_READER = 64
_MAX_REFINEMENTS = 8

_SPARK_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z")
# Matches errors raised while opening a connection.
_CONNECTION_ERROR_PATTERN = re.compile(
    "ConnectionProvider|No suitable driver|ClassNotFoundException"
)


class _IdRange(NamedTuple):
    low: int
    high: int
    rows: int


class TableSource(Protocol):
    """A source that provides tables by name."""

    def table(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a full table. ``split_by`` names an integer column that may partition the read."""

    def check_connection(self) -> None:
        """Raise if the source is unreachable."""


class Database:
    """A JDBC source and its connection settings. Column types always come from the database."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        readers: int = DEFAULT_READERS,
    ):
        self.spark = spark
        self.url = url
        self.readers = readers
        self._properties = {**_SPARK_OPTIONS, **(properties or {})}

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Build from the ``spark.ledgerlake.source.*`` config, keeping credentials out of code."""
        settings = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in CONNECTION_SETTINGS
        }
        return cls(
            spark,
            url or spark.conf.get(SETTINGS_PREFIX + "url"),
            {name: value for name, value in settings.items() if value is not None},
            int(spark.conf.get(SETTINGS_PREFIX + "readers", str(DEFAULT_READERS))),
        )

    def check_connection(self) -> None:
        """Raise if the database is unreachable or authentication fails."""
        # No probe query is valid in every dialect, but even a SQL error proves connectivity.
        try:
            self._read("(SELECT 1 AS one) probe")
        except (PySparkException, Py4JJavaError) as error:
            if _CONNECTION_ERROR_PATTERN.search(str(error)):
                raise

    def table(self, name: str, split_by: str | None = None) -> DataFrame:
        return self.read_sql_source(name, split_by)

    def read_sql_source(
        self, table_or_query: str, split_by: str | None = None
    ) -> DataFrame:
        """Read all rows of a table or ``SELECT`` query, with predicate pushdown.

        The read is partitioned into ranges of the integer column ``split_by`` with roughly equal
        row counts. Tables default to their first integer column; queries have no default because
        each reader would re-run the query. Nulls or skewed values that exceed one partition are
        split further on the other integer columns. Partitions are disjoint and cover every row,
        but each reader uses its own transaction, so the source must not change during the read.
        A query may return duplicate column names.
        """
        is_query = re.match(r"\s*(select|with)\s", table_or_query, re.IGNORECASE)
        relation = f"({table_or_query}) extract_source" if is_query else table_or_query
        try:
            df = self._read(relation)
            column_names = df.columns
        except (PySparkException, Py4JJavaError):
            if not is_query:
                raise
            # A subquery can't have duplicate column names, so alias the columns by position.
            column_names = self._labels(table_or_query)
            relation += f" ({', '.join(f'c{i}' for i in range(len(column_names)))})"
            df = self._read(relation)

        predicates = None
        integer_columns = [
            f.name for f in df.schema if isinstance(f.dataType, IntegralType)
        ]
        if split_by:
            integer_columns.insert(
                0,
                df.columns[list(map(str.lower, column_names)).index(split_by.lower())],
            )
        if integer_columns and self.readers > 1 and (split_by or not is_query):
            columns = list(map(self._quoted, dict.fromkeys(integer_columns)))
            predicates = self._shares(relation, columns, self.readers)
            df = self._read(relation, predicates)

        ntz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
        if ntz_columns and self.jvm_zone not in _UTC_NAMES:
            # Spark would shift naive timestamps by the JVM's UTC offset, so read them as strings.
            log.warning(
                "executors don't run in UTC: filters on times won't reach the database"
            )
            string_schema = StructType(
                [StructField(name, StringType()) for name in ntz_columns]
            )
            df = self._read(relation, predicates, customSchema=string_schema.toDDL())
            df = df.withColumns(
                {name: df[name].cast("timestamp_ntz") for name in ntz_columns}
            )
        return df.toDF(*column_names).coalesce(self.readers)

    def _labels(self, query: str) -> list[str]:
        """Fetch a query's column names from JDBC metadata, bypassing Spark's subquery wrapper."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name in self._properties.keys() - _SPARK_OPTIONS.keys() - {"driver"}:
            properties.setProperty(name, self._properties[name])
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            metadata = connection.prepareStatement(query).getMetaData()
            return [
                metadata.getColumnLabel(i + 1) for i in range(metadata.getColumnCount())
            ]

    @cached_property
    def jvm_zone(self) -> str:
        """The executor JVM's default time zone, which JDBC uses to convert timestamps."""
        return self.spark.sql(
            "SELECT reflect('java.time.ZoneId', 'systemDefault')"
        ).first()[0]

    def _read(
        self, relation: str, predicates: list[str] | None = None, **options: str
    ) -> DataFrame:
        properties = {**self._properties, **options}
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    def _quoted(self, name: str) -> str:
        quote = "`" if re.match("jdbc:(mysql|mariadb)", self.url) else '"'
        return quote + name.replace(quote, quote * 2) + quote

    def _shares(self, relation: str, columns: Sequence[str], readers: int) -> list[str]:
        """Build roughly one partition predicate per reader. Every row matches exactly one."""
        if not columns:
            return ["1 = 1"]
        column, *remaining_columns = columns
        total_rows = self._read(
            f"(SELECT COUNT(*) AS tally FROM {relation}) counted"
        ).first()[0]
        target_rows = max(total_rows / readers, 1)
        ranges = self._even_ranges(relation, column, target_rows)
        skewed_ranges = [r for r in ranges if r.low == r.high and r.rows > target_rows]
        skew_counts = {f"{column} = {r.low}": r.rows for r in skewed_ranges}
        skew_counts[f"{column} IS NULL"] = total_rows - sum(r.rows for r in ranges)

        split_points, cumulative_rows = [], 0
        for id_range in sorted({*ranges} - {*skewed_ranges}):
            if cumulative_rows >= target_rows * (len(split_points) + 1):
                split_points.append(id_range.low)
            cumulative_rows += id_range.rows
        predicates = []
        for low, high in pairwise([None, *split_points, None]):
            conditions = ["IS NOT NULL", *(f"<> {r.low}" for r in skewed_ranges)]
            bounds = {">=": low, "<": high}
            conditions += [
                f"{op} {bound}" for op, bound in bounds.items() if bound is not None
            ]
            predicates.append(
                " AND ".join(f"{column} {condition}" for condition in conditions)
            )
        for skew_predicate, row_count in skew_counts.items():
            if row_count <= target_rows:
                predicates[-1] += f" OR {skew_predicate}"
                continue
            subquery = f"(SELECT * FROM {relation} WHERE {skew_predicate}) crowd"
            sub_predicates = self._shares(
                subquery, remaining_columns, math.ceil(row_count / target_rows)
            )
            predicates += [
                f"{skew_predicate} AND ({predicate})" for predicate in sub_predicates
            ]
        return predicates

    def _id_ranges(
        self, relation: str, column: str, parent: _IdRange | None
    ) -> list[_IdRange]:
        """Return the non-empty buckets of ``parent``, or one range of all IDs if it is ``None``.

        The aggregation runs in the database.
        """
        select_clause = "SELECT MIN(id) AS low, MAX(id) AS high, COUNT(id) AS tally"
        if parent is None:
            query = f"{select_clause} FROM (SELECT {column} AS id FROM {relation}) ids"
        else:
            width = (parent.high - parent.low) // (self.readers * _PARTS_PER_READER) + 1
            bucket_expr = (
                f"FLOOR((CAST({column} AS DECIMAL(20, 0)) - ({parent.low})) / {width})"
            )
            query = (
                f"{select_clause} FROM (SELECT {column} AS id, {bucket_expr} AS part FROM {relation}"
                f" WHERE {column} BETWEEN {parent.low} AND {parent.high}) ids GROUP BY part"
            )
        rows = self._read(f"({query}) id_ranges").collect()
        return [_IdRange(*map(int, row)) for row in rows if row[2]]

    def _even_ranges(
        self, relation: str, column: str, target_rows: float
    ) -> list[_IdRange]:
        """Return ID ranges, subdividing those that exceed ``target_rows``.

        A fixed stride would produce skewed partitions when the IDs have gaps.
        """
        ranges = self._id_ranges(relation, column, None)
        for _ in range(_MAX_REFINEMENTS):
            oversized_ranges = [
                r for r in ranges if r.rows > target_rows and r.low < r.high
            ]
            if not oversized_ranges:
                break
            largest_range = max(oversized_ranges, key=lambda r: r.rows)
            ranges.remove(largest_range)
            ranges += self._id_ranges(relation, column, largest_range)
        return ranges
