"""Compute the connected components of a large graph using only joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from ledgerlake.operators.joins import LookupTable
from ledgerlake.scratch import materialize_with_metrics


def relabel(df: DataFrame, node_column: str, labels: LookupTable) -> DataFrame:
    """Replace the nodes in a column with their labels. Unlabeled nodes are left unchanged."""
    lookup = labels.transform(
        lambda table: table.toDF(node_column, "_label"), [node_column]
    )
    return (
        lookup.join(df)
        .withColumn(node_column, coalesce("_label", node_column))
        .drop("_label")
    )


def _compute_contraction_labels(edges: DataFrame, iteration: int) -> LookupTable:
    """Label each node with the lowest-ranked node among itself and its neighbors.

    Even iterations rank by node id, which collapses a star centered on its smallest node in one
    pass. Odd iterations rank by hash, which shrinks chains by a constant factor in any id order.
    """
    candidates = [
        struct(
            (xxhash64(node, lit(iteration)) if iteration % 2 else node).alias("draw"),
            node.alias("id"),
        )
        for node in (col("node"), col("other"))
    ]
    neighbors_df = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    lowest = least(*candidates)
    labels_df = neighbors_df.groupBy("node").agg(
        min_by(lowest["id"], lowest["draw"]).alias("label")
    )
    return LookupTable.of(labels_df, ["node"])


def compute_component_labels(edges: DataFrame) -> LookupTable:
    """Return ``(node, label)`` for each node in edges ``(a, b)``; the label is a component member.

    The graph is contracted until no edges remain, in a logarithmic number of iterations. Each
    iteration is materialized, aggregates before shuffling and splits skewed keys (high-degree
    nodes) in its joins.
    """
    edges, _ = materialize_with_metrics(edges.select("a", "b"), left=count("*"))
    label_tables: list[LookupTable] = []
    while True:
        label_tables.append(_compute_contraction_labels(edges, len(label_tables)))
        contracted_df = relabel(
            relabel(edges, "a", label_tables[-1]), "b", label_tables[-1]
        ).where("a != b")
        canonical_df = contracted_df.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = materialize_with_metrics(
            canonical_df.distinct(), left=count("*")
        )
        if not metrics["left"]:
            break
    labels = label_tables.pop()
    for lookup in reversed(label_tables):
        labels = LookupTable.of(
            relabel(lookup.table, "label", labels).select("node", "label"), ["node"]
        )
    return labels
