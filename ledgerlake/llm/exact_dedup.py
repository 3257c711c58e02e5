"""Exact deduplication against a persistent index of digests.

The index is a Parquet table, bucketed and sorted by digest. Each new batch is reduced to one row
per digest and shuffled to match the buckets, so the index, with its full history, is never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    translate,
    unhex,
)

from ledgerlake.functions.text import column
from ledgerlake.llm.columns import identity, filter_and_deduplicate, unique_column_name
from ledgerlake.llm.stored import read_parquet_or_empty, records
from ledgerlake.operators.joins import salted_join
from ledgerlake.scratch import materialize, qualify_path

_LAYOUT_SCHEMA = "buckets int"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the UTF-8 text, lowercasing only A to Z and treating null as empty."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return unhex(sha2(coalesce(lowercased, lit("")), 256))


class DigestIndex:
    """Maps the digest of every text seen so far to the integer id of the retained document.

    ``buckets`` is fixed when the index is created and defaults to the session's number of shuffle
    partitions; aim for about ten million texts per bucket. Add one batch at a time. Adding is
    idempotent: retrying a batch after a failed run returns the same result and appends nothing.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.location = qualify_path(spark, location).rstrip("/")
        layout_path = f"{self.location}/layout"
        if stored_layout := read_parquet_or_empty(
            spark, layout_path, _LAYOUT_SCHEMA
        ).first():
            if buckets not in (None, stored_layout.buckets):
                raise ValueError(
                    f"the index at {location} has {stored_layout.buckets} buckets"
                )
            self.buckets = stored_layout.buckets
        else:
            self.buckets = buckets or int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            records(spark, [{"buckets": self.buckets}], _LAYOUT_SCHEMA).write.parquet(
                layout_path, "append"
            )

    @contextmanager
    def registered(self) -> Iterator[str]:
        """Register the index as an external table and yield its name. Bucketing needs a catalog."""
        table_name = unique_column_name("digest_index")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :path",
            {"path": f"{self.location}/digests"},
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def unseen(self, groups: DataFrame, table_name: str) -> DataFrame:
        return groups.join(
            self.spark.table(table_name).hint("merge"), "digest", "left_anti"
        )

    def _judge(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        hashed_rows = materialize(
            docs.select(
                identity(id_column, text_column).alias("identity"),
                column(id_column).cast("bigint").alias("id"),
                text_digest(column(text_column)).alias("digest"),
                monotonically_increasing_id().alias("row"),
            )
        )
        groups = materialize(
            hashed_rows.groupBy("digest").agg(
                F.max(struct("id", "row")).alias("best"), count("*").alias("group_size")
            )
        )
        with self.registered() as table_name:
            self.unseen(groups, table_name).select(
                "digest", "best.id"
            ).write.insertInto(table_name)
            resolved = materialize(
                groups.join(self.spark.table(table_name).hint("merge"), "digest")
            )
        return salted_join(hashed_rows, resolved, ["digest"], "inner").withColumn(
            "kept", expr("row = best.row AND id <=> keep_id")
        )

    def add(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add a batch's new texts to the index and flag which of its rows to keep.

        Returns only the id, ``keep_id``, ``group_size`` (rows in the batch with the same text),
        ``kept`` and ``text_sha256``. A previously indexed text retains its original document. Among
        new duplicates the largest id is kept, and a null id only if there is no other. Exactly one
        copy of a repeated row is kept. Null and empty texts are treated as equal.
        """
        return self._judge(docs, id_column, text_column).select(
            col("id").alias(id_column),
            "keep_id",
            "group_size",
            "kept",
            translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256"),
        )

    def drop_duplicates(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Like ``add``, but return the deduplicated rows with all their columns."""
        retained_keys = (
            self._judge(docs, id_column, text_column).where("kept").select("identity")
        )
        return filter_and_deduplicate(
            docs, identity(id_column, text_column), retained_keys
        )
