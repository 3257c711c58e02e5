"""Cluster documents by exact Jaccard similarity of word shingles, using count-vector R-trees.

1. Identical sets are collapsed into one *node*. Nodes with too many unique shingles are pruned.
2. ``jaccard_cells`` partitions the remaining nodes into tiles of bounded size.
3. In each tile, ``count_tree`` finds candidate pairs by count vector and verifies them. No other
   step creates edges between distinct sets. For clustering it returns only a spanning forest.
4. The edges are contracted into connected components. Cells that span several tiles are then
   searched again, exhaustively, for edges between members of different components.

Every filter is a safe bound, so no edge is missed unless two shingles have a 64-bit hash collision.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    explode,
    monotonically_increasing_id,
)

from ledgerlake.functions.text import column
from ledgerlake.llm.columns import identity, filter_and_deduplicate
from ledgerlake.llm.components import compute_component_labels, relabel
from ledgerlake.llm.count_tree import SetIndex
from ledgerlake.llm.jaccard_cells import (
    build_all_tiles,
    assign_cells,
    with_block_counts,
    build_initial_tiles,
    build_remaining_tiles,
)
from ledgerlake.llm.shingles import with_shingle_sets
from ledgerlake.operators.joins import LookupTable, salted_join
from ledgerlake.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
)

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
SHINGLES_PER_BLOCK = 500_000


def _prefilter_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's ``identity``, ``size`` and ``digest``, and ``alone`` if it cannot match.

    A set cannot match if more of its shingles are unique in the corpus than the threshold allows.
    For most sets, counting a fixed fraction of the hash range across all documents proves this.
    """
    sample_fraction = min(1.5 * (100 - percent) / 100, 1.0)
    rows = materialize(
        with_shingle_sets(docs, "text", width, sample_fraction)
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    )
    unique_counts = (
        rows.select("row", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), count("*").alias("sets"))
        .where("sets = 1")
        .groupBy("row")
        .count()
    )
    is_isolated = f"100 * coalesce(count, 0) > {100 - percent} * size AS alone"
    return rows.join(unique_counts.hint("merge"), "row", "left").selectExpr(
        "identity", "size", "digest", "row", is_isolated
    )


def _load_full_shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Recompute the shingles of one text per node, which is cheaper than storing every set."""
    node_lookup = LookupTable.of(
        nodes.selectExpr("identity", "node", "digest AS wanted"), ["identity"]
    )
    sets = with_shingle_sets(node_lookup.join(docs, "inner"), "text", width).where(
        "digest = wanted"
    )
    return sets.select("node", "size", "shingles").dropDuplicates(["node"])


class _SimilarityJoin:
    """Holds the materialized inputs of a similarity join.

    These are the ``rows`` from ``_prefilter_documents``, the ``nodes`` with their minimum identity,
    the shingle ``sets`` of nodes that may have a match, and the ``members`` of each cell.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        width: int,
        percent: int,
        block_shingles: int,
    ):
        if not 0 < percent <= 100:
            raise ValueError("percent must lie between 1 and 100")
        spark = docs.sparkSession
        self._percent = percent
        self._block_shingles = block_shingles
        docs = docs.select(identity(id_column, text_column), column(text_column))
        docs = docs.toDF("identity", "text")
        self.rows = materialize_and_clean_up(
            spark, lambda: _prefilter_documents(docs, width, percent)
        )
        self.nodes = materialize(
            self.rows.where("size > 0")
            .groupBy("digest")
            .agg(
                F.min("row").alias("node"),
                F.min("identity").alias("identity"),
                bool_and("alone").alias("alone"),
            )
        )
        self.sets = materialize(
            _load_full_shingle_sets(docs, self.nodes.where("NOT alone"), width)
        )
        members = materialize_and_clean_up(
            spark, lambda: assign_cells(self.sets, percent)
        )
        self.members, metrics = materialize_with_metrics(
            with_block_counts(members, block_shingles).withColumn("label", col("node")),
            divided=count_if(col("blocks") > 1),
        )
        self._has_divided_cells = metrics["divided"] > 0

    def search(
        self,
        tiles: DataFrame,
        search_fn: Callable[[SetIndex, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Apply ``search_fn`` to each tile's index and member labels, and return its columns."""
        percent = self._percent

        def search_tile(tile: pa.Table) -> pa.Table:
            index = SetIndex(tile["shingles"].combine_chunks(), percent)
            return pa.table(search_fn(index, tile["label"].to_numpy()))

        tiles_with_shingles = tiles.join(
            self.sets.select("node", "shingles").hint("merge"), "node"
        )
        return tiles_with_shingles.groupBy("cell", "tile").applyInArrow(
            search_tile, schema
        )

    def _connect(self, tiles: DataFrame) -> LookupTable:
        def build_spanning_forest(index: SetIndex, labels: np.ndarray) -> dict:
            merged = index.merge(labels)
            return {"a": merged[labels != merged], "b": labels[labels != merged]}

        return compute_component_labels(
            self.search(tiles, build_spanning_forest, "a bigint, b bigint")
        )

    def components(self) -> DataFrame:
        """Return the nodes with each node id replaced by its connected component's label."""
        labels = self._connect(build_initial_tiles(self.members))
        nodes = relabel(self.nodes, "node", labels)
        if self._has_divided_cells:
            split_cell_members = materialize(
                relabel(self.members.where("blocks > 1"), "label", labels)
            )
            second_pass_labels = self._connect(
                build_remaining_tiles(split_cell_members, self._block_shingles)
            )
            nodes = relabel(nodes, "node", second_pass_labels)
        return materialize(nodes)

    def with_first(self, nodes: DataFrame) -> DataFrame:
        """Return each row's ``identity``, ``size`` and its node's minimum identity as ``first``."""
        min_identities = materialize(
            nodes.groupBy("node").agg(F.min("identity").alias("first"))
        )
        by_digest = materialize(
            salted_join(nodes["node", "digest"], min_identities, ["node"], "inner")
        )
        non_empty_rows = salted_join(
            self.rows.where("size > 0"), by_digest, ["digest"], "inner"
        )
        empty_rows = self.rows.where("size = 0").selectExpr(
            "identity", "size", "identity AS first"
        )
        return non_empty_rows.select(empty_rows.columns).union(empty_rows)


def _assign_component_ids(docs: DataFrame, *join_args: str | int) -> DataFrame:
    def compute_components() -> DataFrame:
        join = _SimilarityJoin(docs, *join_args)
        return join.with_first(join.components())

    return materialize_and_clean_up(docs.sparkSession, compute_components)


class SimilarPairs(NamedTuple):
    """``members`` has each row's id and ``class_id``, the smallest id with an identical set.
    ``links`` has one row per pair of similar classes: ``a``, ``b`` and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def find_jaccard_pairs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> SimilarPairs:
    """Return the similar pairs underlying ``find_jaccard_components``, for inspection.

    Nulls, blank texts and repeated rows are handled as in that function. Exact duplicates aren't
    expanded into pairs, but a cluster of near-duplicates yields an edge for every pair.
    """

    def find_pairs(index: SetIndex, nodes: np.ndarray) -> dict:
        neighbors, overlaps = zip(
            *(index.partners(member, nodes) for member in range(len(nodes)))
        )
        a = np.repeat(np.arange(len(nodes)), list(map(len, neighbors)))
        b = np.concatenate(neighbors)
        intersection = np.concatenate(overlaps)
        similarity = intersection / (index.sizes[a] + index.sizes[b] - intersection)
        return {"a": nodes[a], "b": nodes[b], "similarity": similarity}

    join = _SimilarityJoin(docs, id_column, text_column, width, percent, block_shingles)
    edges = join.search(
        build_all_tiles(join.members),
        find_pairs,
        "a bigint, b bigint, similarity double",
    )
    for side in "ab":
        identities = join.nodes.selectExpr(
            f"node AS {side}", f"identity AS {side}_identity"
        )
        edges = salted_join(materialize(edges), identities, [side], "inner")
    canonical_edges = edges.selectExpr(
        "sort_array(array(a_identity, b_identity)) AS ends", "similarity"
    )
    return SimilarPairs(
        join.with_first(join.nodes)
        .select("identity.id", "first.id")
        .toDF(id_column, "class_id"),
        canonical_edges.distinct().selectExpr(
            "ends[0].id AS a", "ends[1].id AS b", "similarity"
        ),
    )


def find_jaccard_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return only the id, ``n_shingles`` and ``component_id`` for every row.

    Two documents are connected if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent``, and ``component_id`` is the smallest id in the connected component.
    Null, empty and blank texts match nothing. Repeated rows each produce an output row. Rows with a
    null id are included, but ``component_id`` is null only if all ids in the component are null.
    ``block_shingles`` controls task size and does not affect the result.
    """
    return _assign_component_ids(
        docs, id_column, text_column, width, percent, block_shingles
    ).select(
        col("identity.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Keep the full row with the smallest id in each component of ``find_jaccard_components``."""
    rows = _assign_component_ids(
        docs, id_column, text_column, width, percent, block_shingles
    )
    retained_keys = rows.where("identity = first").select("identity")
    return filter_and_deduplicate(docs, identity(id_column, text_column), retained_keys)
