"""Size-balanced sharding over a fixed set of virtual slots.

A record's key always hashes to the same virtual slot. Only the small slot-to-shard map changes, so
rebalancing moves whole slots and leaves all other records in place.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from ledgerlake.functions.text import column
from ledgerlake.llm.columns import columns_except
from ledgerlake.llm.stored import read_parquet_or_empty, records
from ledgerlake.operators.sequences import with_running_aggregate

DEFAULT_SLOTS = 4_096

_VERSIONS_SCHEMA = "version int, shards int, shard_of array<int>"


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards."""

    version: int
    shards: int
    shard_of: list[int]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots assigned to a different shard than in ``previous``."""
        return [
            slot
            for slot, shard in enumerate(self.shard_of)
            if shard != previous.shard_of[slot]
        ]


def virtual_slot(key_columns: Sequence[str], slots: int) -> Column:
    return pmod(xxhash64(*map(column, key_columns)), lit(slots)).cast("int")


def rebalance_slots(
    slot_sizes: list[int], num_shards: int, previous: list[int] | None, tolerance: float
) -> list[int]:
    """Return each slot's shard, balancing shard sizes with minimal changes to ``previous``.

    Unassigned slots go to the least-loaded shard, largest first. Slots then move one at a time from
    heavily loaded shards to the least-loaded one while the gap exceeds ``tolerance`` times the mean.
    """
    slot_to_shard = list(previous or [num_shards] * len(slot_sizes))
    loads = [0] * num_shards
    slots_by_shard = [set() for _ in range(num_shards)]

    def assign_slot(slot: int, shard: int) -> None:
        slot_to_shard[slot] = shard
        loads[shard] += slot_sizes[slot]
        slots_by_shard[shard].add(slot)

    unassigned_slots = []
    for slot, shard in enumerate(slot_to_shard):
        if shard < num_shards or not slot_sizes[slot]:
            assign_slot(slot, shard if shard < num_shards else slot % num_shards)
        else:
            unassigned_slots.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        shard = load_heap[0][1]
        assign_slot(slot, shard)
        heapq.heapreplace(load_heap, (loads[shard], shard))

    def find_next_move() -> tuple[int, int] | None:
        least_loaded, *other_shards = sorted(range(num_shards), key=loads.__getitem__)
        for shard in reversed(other_shards):
            gap = loads[shard] - loads[least_loaded]
            if gap <= tolerance * sum(loads) / num_shards:
                break
            if candidates := [
                slot for slot in slots_by_shard[shard] if 0 < slot_sizes[slot] < gap
            ]:
                return (
                    min(
                        candidates,
                        key=lambda slot: (abs(gap - 2 * slot_sizes[slot]), slot),
                    ),
                    least_loaded,
                )
        return None

    while move := find_next_move():
        slot, shard = move
        loads[slot_to_shard[slot]] -= slot_sizes[slot]
        slots_by_shard[slot_to_shard[slot]].remove(slot)
        assign_slot(slot, shard)
    return slot_to_shard


class SlotMapStore:
    """Versioned slot map storage. Each version is appended as a single file, so writes are atomic.

    ``slots`` applies only to the first version, so set it well above any future shard count.
    Concurrent rebalancing is not supported.
    """

    def __init__(self, spark: SparkSession, location: str, slots: int = DEFAULT_SLOTS):
        self.spark = spark
        self.location = location
        self._slots = slots

    def read(self, version: int | None = None) -> SlotMap | None:
        """Return the given version (the latest by default), or None if it doesn't exist."""
        versions_df = read_parquet_or_empty(self.spark, self.location, _VERSIONS_SCHEMA)
        if version is not None:
            versions_df = versions_df.where(col("version") == version)
        row = versions_df.orderBy(desc("version")).first()
        return SlotMap(*row) if row else None

    def rebalance(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        size_column: str,
        num_shards: int,
        tolerance: float = 0.01,
    ) -> SlotMap:
        """Rebalance the map by ``size_column`` over all rows, and store a new version if it changed.

        Null sizes count as 0. If the input is empty, unassigned slots are distributed round-robin.
        """
        latest = self.read()
        num_slots = len(latest.shard_of) if latest else self._slots
        if not 0 < num_shards <= num_slots:
            raise ValueError(f"shards must lie between 1 and the {num_slots} slots")
        totals = dict(
            df.groupBy(virtual_slot(key_columns, num_slots))
            .agg(F.sum(column(size_column)))
            .collect()
        )
        slot_sizes = [totals.get(slot) or 0 for slot in range(num_slots)]
        slot_to_shard = rebalance_slots(
            slot_sizes, num_shards, latest and latest.shard_of, tolerance
        )
        if latest and (latest.shards, latest.shard_of) == (num_shards, slot_to_shard):
            return latest
        new_map = SlotMap(
            latest.version + 1 if latest else 1, num_shards, slot_to_shard
        )
        records(self.spark, [asdict(new_map)], _VERSIONS_SCHEMA).write.parquet(
            self.location, "append"
        )
        return new_map


def assign_shards(
    df: DataFrame, key_columns: Sequence[str], slot_map: SlotMap
) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle.

    Null is treated as a regular key value. Rows with the same key, including duplicate rows, go to
    the same shard, so balanced shards require a high-cardinality key.
    """
    slot = virtual_slot(key_columns, len(slot_map.shard_of))
    slot_to_shard = from_json(lit(json.dumps(slot_map.shard_of)), "array<int>")
    passthrough_columns = columns_except(df, "virtual_slot", "shard")
    return df.select(
        *passthrough_columns,
        slot.alias("virtual_slot"),
        slot_to_shard[slot].alias("shard"),
    )


def _with_sort_keys(
    assigned_df: DataFrame, key_columns: Sequence[str], *excluded_columns: str
) -> DataFrame:
    """Pair each ``row`` struct with its sort keys. The partition id spreads hot keys across tasks."""
    row = struct(*columns_except(assigned_df, *excluded_columns))
    sort_key = struct(
        "virtual_slot", struct(*map(column, key_columns)), spark_partition_id()
    )
    return assigned_df.select(row.alias("row"), "shard", sort_key.alias("order"))


def assign_shard_positions(
    assigned_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its shard, ordered by virtual slot and key.

    No single task has to process an entire shard or slot. Rows with the same key are adjacent.
    """
    keyed_df = _with_sort_keys(assigned_df, key_columns, "position")
    ranked_df = with_running_aggregate(
        keyed_df, ["shard"], ["order"], "sum", lit(1), "rank"
    )
    return ranked_df.selectExpr("row.*", "rank - 1 AS position")


def write_shards(assigned_df: DataFrame, key_columns: Sequence[str], path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with files in position order."""
    partitioned_df = _with_sort_keys(
        assigned_df, key_columns, "shard"
    ).repartitionByRange("shard", "order")
    sorted_df = partitioned_df.sortWithinPartitions("shard", "order").select(
        "row.*", "shard"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
