"""Connected components of per-tenant graphs. Edges never cross tenant boundaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from ledgerlake.operators.joins import LookupTable, get_hot_key_threshold
from ledgerlake.scratch import materialize

_NODE_KEY = ["client_id", "node"]


def _label_in_memory(edges: pa.Table) -> pa.Table:
    """Label one tenant's components using vectorized union-find with path compression."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    client_ids = pa.repeat(edges["client_id"][0], len(nodes))
    return pa.table({"client_id": client_ids, "node": nodes, "component": nodes[root]})


def _choose_representatives(edges: DataFrame, seed: int) -> LookupTable:
    """Set each node's ``component`` for one round to itself or a neighbour, by lowest hash."""
    neighbours_df = edges.selectExpr(
        "client_id", "stack(2, a, b, b, a) AS (node, other)"
    )
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)).alias("draw"), col(endpoint).alias("id"))
        for endpoint in ("node", "other")
    ]
    representatives_df = neighbours_df.groupBy(*_NODE_KEY).agg(
        F.min(least(*hashed_endpoints))["id"].alias("component")
    )
    return LookupTable.of(representatives_df, _NODE_KEY)


def _contract_edges(edges: DataFrame, representatives: LookupTable) -> DataFrame:
    source_mapped_df = representatives.join(edges.toDF("client_id", "node", "b"))
    both_mapped_df = representatives.join(
        source_mapped_df.selectExpr("client_id", "component AS a", "b AS node")
    )
    return (
        both_mapped_df.where("a != component")
        .selectExpr(
            "client_id", "least(a, component) AS a", "greatest(a, component) AS b"
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges ``(client_id, a, b)`` with a node id from its ``component``.

    While any tenant's edge count exceeds the hot key threshold, the graph is reduced by randomized
    contraction: each round merges neighbours using joins and removes a constant fraction of the
    nodes, regardless of path length (Bögeholz et al., "In-database connected component analysis",
    ICDE 2020). The remaining graph is bounded in size and is labelled in memory per tenant.
    """
    edges = materialize(edges.select("client_id", "a", "b"))
    contractions: list[LookupTable] = []
    max_edges = get_hot_key_threshold(edges)
    while (
        not edges.groupBy("client_id").count().where(col("count") > max_edges).isEmpty()
    ):
        contractions.append(_choose_representatives(edges, seed=len(contractions)))
        edges = materialize(_contract_edges(edges, contractions[-1]))

    labels_df = edges.groupBy("client_id").applyInArrow(
        _label_in_memory, "client_id string, node bigint, component bigint"
    )
    for contraction in reversed(contractions):
        members_df = contraction.table.selectExpr(
            "client_id", "node AS member", "component AS node"
        )
        labels_df = LookupTable.of(labels_df, _NODE_KEY).join(members_df)
        labels_df = labels_df.selectExpr(
            "client_id", "member AS node", "coalesce(component, node) AS component"
        )
    return materialize(labels_df)
