"""Keyed Parquet tables that persist between job runs."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, struct
from pyspark.sql.types import StructType

from ledgerlake.operators.joins import broadcast_bytes, estimate_row_bytes
from ledgerlake.scratch import literal_frame
from ledgerlake.sources.filesystem import INTERNAL_FOLDER
from ledgerlake.sources.store import Store

MAX_LAYERS = 8

_TABLES_FOLDER = f"{INTERNAL_FOLDER}tables/"
_STATE_FILE = "current.json"


def _read_state(store: Store, folder: str) -> dict[str, Any]:
    tree, key = store.tree, folder + _STATE_FILE
    return json.loads(tree.read(key)) if tree.stat(key) else {"layers": [], "notes": {}}


def find_unused_table_folders(store: Store) -> Iterator[str]:
    """Yield compacted, replaced or uncommitted layer folders. Call only while no job is writing."""
    for table in store.tree.children(_TABLES_FOLDER):
        used_folders = {
            layer["folder"] for layer in _read_state(store, table.key)["layers"]
        }
        entries = store.tree.children(table.key)
        yield from (
            key for key, size, _ in entries if size is None and key not in used_folders
        )


class StoredTable:
    """A merge-on-read table with one row per key that supports upserts without a full rewrite.

    Each change is written as a new layer (a folder of Parquet files) and committed by replacing a
    small state file that lists the table's layers. Commits are atomic: an interrupted write has no
    effect, and ``notes`` (metadata such as a cut-off time) are committed together with their rows.
    Only one writer at a time is supported.

    Rows with the same key are deduplicated by keeping the greatest by ``newest_by``, with ties
    going to the latest write. A row whose boolean ``removed_by`` column is true is a tombstone that
    deletes its key.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        removed_by: str | None = None,
    ):
        self._store = store
        self._folder = f"{_TABLES_FOLDER}{name}/"
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._newest_by = list(newest_by)
        self._removed_by = removed_by

    def _state(self) -> dict[str, Any]:
        return _read_state(self._store, self._folder)

    @property
    def notes(self) -> dict[str, Any]:
        return self._state()["notes"]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return self._live(self._merge(self._state()["layers"]))

    def _live(self, rows: DataFrame) -> DataFrame:
        return (
            rows.where(f"{self._removed_by} IS NOT TRUE") if self._removed_by else rows
        )

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Insert or update rows by key. ``rows`` must contain at most one row per key."""
        layers = [*self._state()["layers"], self._write(rows)]
        if len(layers) > MAX_LAYERS:
            # Compact the newest layers, including an older one only once their combined size
            # reaches its own, so that each row is rewritten a logarithmic number of times.
            sizes = [layer["bytes"] for layer in layers]
            eligible_indices = (
                i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])
            )
            start = min(next(eligible_indices, len(sizes)), len(sizes) - 2)
            compacted_df = self._merge(layers[start:])
            layers[start:] = [
                self._write(compacted_df if start else self._live(compacted_df))
            ]
        self._commit(layers, notes)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows``, which may be derived from ``read()``."""
        self._commit([self._write(rows)], notes)

    def note(self, **notes: Any) -> None:
        """Update the given metadata entries without changing any rows."""
        self._commit(self._state()["layers"], notes)

    def _write(self, rows: DataFrame) -> dict[str, Any]:
        tree = self._store.tree
        folder = f"{self._folder}{uuid.uuid4().hex}/"
        typed_columns = [col(field.name).cast(field.dataType) for field in self._schema]
        # Sort by key so that reads filtered by tenant can skip other tenants' row groups.
        rows = rows.select(*typed_columns).sortWithinPartitions(*self._keys)
        observation = Observation()
        key_bytes = F.sum(estimate_row_bytes(rows.select(*self._keys).schema)).alias(
            "keys"
        )
        rows.observe(observation, key_bytes).write.parquet(tree.uri(folder))
        layer_bytes = sum(size or 0 for _, size, _ in tree.children(folder))
        return {
            "folder": folder,
            "bytes": layer_bytes,
            "key_bytes": observation.get["keys"] or 0,
        }

    def _commit(self, layers: list[dict[str, Any]], notes: dict[str, Any]) -> None:
        state = {"layers": layers, "notes": {**self.notes, **notes}}
        self._store.tree.write(self._folder + _STATE_FILE, [json.dumps(state).encode()])

    def _merge(self, layers: list[dict[str, Any]]) -> DataFrame:
        spark = self._store.spark
        layer_dfs = [
            spark.read.schema(self._schema).parquet(
                self._store.pattern(layer["folder"])
            )
            for layer in layers
        ]
        if len(layer_dfs) <= 1:
            return (
                layer_dfs[0]
                if layer_dfs
                else literal_frame(spark, [], self._schema.toDDL())
            )
        if sum(
            layer.get("key_bytes", math.inf) for layer in layers[1:]
        ) > broadcast_bytes(spark):
            return self._newest(layer_dfs)

        # Shuffle only rows whose keys appear in later layers; the rest of the base is just scanned.
        base_df, *delta_dfs = layer_dfs
        key = struct(*self._keys)
        delta_keys = broadcast(
            reduce(DataFrame.union, delta_dfs).select(key.alias("_key"))
        )
        join_condition = key == col("_key")
        matched_dfs = (
            [base_df.join(delta_keys, join_condition, "left_semi")]
            if self._newest_by
            else []
        )
        return base_df.join(delta_keys, join_condition, "left_anti").union(
            self._newest([*matched_dfs, *delta_dfs])
        )

    def _newest(self, layer_dfs: list[DataFrame]) -> DataFrame:
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        columns = self._schema.names
        indexed_dfs = (
            df.withColumn("_layer", lit(index)) for index, df in enumerate(layer_dfs)
        )
        values = struct("_layer", *(name for name in columns if name not in self._keys))
        return (
            reduce(DataFrame.unionByName, indexed_dfs)
            .groupBy(*self._keys)
            .agg(max_by(values, struct(*self._newest_by, "_layer")).alias("_newest"))
            .select(*self._keys, "_newest.*")
            .select(*columns)
        )
