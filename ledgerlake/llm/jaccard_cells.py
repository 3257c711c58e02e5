"""Partition a similarity join into tasks of bounded size without missing any similar pair.

Candidate sets are grouped into a *cell*. A cell that is too large for one task is split into
*blocks*, and one R-tree is built for each *tile* of at most two blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerlake.operators.joins import LookupTable
from ledgerlake.scratch import materialize

# Shingles that occur in more sets than this are ranked by frequency; the rest are treated as rare.
COMMON_SHINGLE_THRESHOLD = 16

# Fixed cost of a set within a task, expressed as a number of shingles.
_MEMBER_OVERHEAD = 512


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Select each set's rarest shingles, enough that the prefixes of similar sets always overlap.

    ``reach`` is the maximum size of a similar set that shares no rarer shingle with this one.
    """
    postings = sets.select("node", explode("shingles").alias("shingle"))
    common_shingles = (
        postings.groupBy("shingle")
        .count()
        .where(col("count") > COMMON_SHINGLE_THRESHOLD)
    )
    common_by_node = (
        LookupTable.of(common_shingles, ["shingle"])
        .join(postings, "inner")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "last"
            )
        )
    )
    rarest_first = "coalesce(concat(array_except(shingles, last), last), shingles)"
    prefix_length = f"size * {100 - percent} DIV 100 + 1"
    max_match_size = f"(size - rank) * {100 + percent} DIV {percent} - size"
    return (
        sets.join(common_by_node.hint("merge"), "node", "left")
        .selectExpr(
            "node", "size", f"slice({rarest_first}, 1, {prefix_length}) AS prefix"
        )
        .select("node", "size", posexplode_outer("prefix").alias("rank", "shingle"))
        .selectExpr("shingle", "node", "size", f"{max_match_size} AS reach")
    )


def assign_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Map ``(node, size, shingles)`` to ``(cell, node, size)`` so that similar sets share a cell.

    Each prefix shingle maps to the cell of the smallest node id that has it. A cluster of
    near-duplicates shares hundreds of shingles, but this assigns it to only a few cells.
    """
    prefixes = materialize(_build_prefixes(sets, percent))
    shared_shingles = (
        prefixes.groupBy("shingle")
        .agg(
            F.min("node").alias("cell"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            count("*").alias("sets"),
        )
        .where("sets > 1 AND most_reach >= least_size")
    )
    return (
        LookupTable.of(shared_shingles.drop("sets"), ["shingle"])
        .join(prefixes, "inner")
        .where("reach >= least_size AND size <= most_reach")
        .select("cell", "node", "size")
        .distinct()
    )


def _total_weight() -> Column:
    return F.sum(col("size") + _MEMBER_OVERHEAD)


def _block(block_count_column: str, seed: int) -> Column:
    return pmod(xxhash64("cell", "node", lit(seed)), col(block_count_column))


def with_block_counts(members: DataFrame, block_shingles: int) -> DataFrame:
    """Drop single-member cells and add each remaining cell's block count as ``blocks``."""
    cells = members.groupBy("cell").agg(
        ceil(_total_weight() / block_shingles).alias("blocks"),
        count("*").alias("members"),
    )
    return LookupTable.of(cells.where("members > 1").drop("members"), ["cell"]).join(
        members, "inner"
    )


def _assign_tiles(
    members: DataFrame, block_id: Column, num_partners: Column, num_blocks: Column
) -> DataFrame:
    """Assign each member to the tiles pairing its block with the first ``num_partners`` blocks."""
    tile = least("own", "partner") * num_blocks + greatest("own", "partner")
    return (
        members.withColumn("own", block_id)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select("cell", tile.alias("tile"), "node", "label")
    )


def build_all_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of members in a cell."""
    return _assign_tiles(members, _block("blocks", 0), col("blocks"), col("blocks"))


def build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small cell, and hash each member of a large cell into two tiles.

    The tiles overlap, which connects a large cluster of near-duplicates at linear cost.
    """
    tiles = array_distinct(array(_block("blocks", 0), _block("blocks", 1)))
    return members.select("cell", explode(tiles).alias("tile"), "node", "label")


def build_remaining_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that cover every pair in a cell, except pairs within its heaviest ``label``."""
    label_weights = members.groupBy("cell", "label").agg(
        _total_weight().alias("weight")
    )
    cells = label_weights.groupBy("cell").agg(
        F.max(struct("weight", "label"))["label"].alias("crowd"),
        ceil(F.max("weight") / block_shingles).alias("crowd_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "other_blocks"
        ),
    )
    other_blocks = col("other_blocks")
    dominant_blocks = col("crowd_blocks")
    is_dominant = col("label") == col("crowd")
    block_id = when(is_dominant, other_blocks + _block("crowd_blocks", 2)).otherwise(
        _block("other_blocks", 2)
    )
    num_partners = when(is_dominant, other_blocks).otherwise(
        other_blocks + dominant_blocks
    )
    mixed_cell_members = LookupTable.of(cells.where(other_blocks > 0), ["cell"]).join(
        members, "inner"
    )
    return _assign_tiles(
        mixed_cell_members, block_id, num_partners, other_blocks + dominant_blocks
    )
