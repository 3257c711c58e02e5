"""Roll up amounts over a parent-child hierarchy of any depth, which may contain cycles.

Uses pointer jumping rather than building the transitive closure. Each iteration doubles the
distance of every node's pointer with a join, so the iteration count is logarithmic in the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerlake.functions.amounts import TOTAL_TYPE
from ledgerlake.operators.joins import LookupTable
from ledgerlake.scratch import materialize

_NODE_KEY = ["client_id", "node"]


def _join_jump_target(state: LookupTable) -> DataFrame:
    """Self-join to add a ``target`` struct holding the row that each ``jump`` points to."""
    targets = state.transform(
        lambda df: df.selectExpr("client_id", "node AS jump", "struct(*) AS target"),
        on=["client_id", "jump"],
    )
    return targets.join(state.table)


def _find_cycle_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the nodes that lie on a cycle, with the cycle's smallest node id as ``loop``."""
    state = LookupTable.of(
        edges_df.selectExpr(*_NODE_KEY, "parent AS jump", "parent AS loop"), _NODE_KEY
    )
    jump_distance, previous_count = 1, None
    # Nodes are pruned when their path ends or no pointer targets them, which leaves only cycles.
    # Once the jump distance reaches the remaining node count, each pointer has covered its cycle.
    while (node_count := state.totals["rows"]) and (
        node_count != previous_count or jump_distance < node_count
    ):
        target_nodes_df = state.table.selectExpr("client_id", "jump AS node").distinct()
        remaining_df = (
            _join_jump_target(state)
            .where("target IS NOT NULL")
            .join(target_nodes_df, _NODE_KEY, "left_semi")
        )
        state = LookupTable.of(
            remaining_df.selectExpr(
                *_NODE_KEY, "target.jump", "least(loop, target.loop) AS loop"
            ),
            _NODE_KEY,
        )
        jump_distance = 2 * jump_distance
        previous_count = node_count
    return state.table.drop("jump")


def roll_up(nodes_df: DataFrame) -> DataFrame:
    """Sum the rows ``(client_id, node, parent, amount)`` over each node and all its descendants.

    Adds the sum as ``total``, the subtree ``size``, the ``depth`` (number of ancestors, excluding
    the node itself) and ``in_loop`` for nodes on a cycle. A null or unknown parent marks a root.
    """
    nodes_df = materialize(
        nodes_df.select(*_NODE_KEY, "parent", col("amount").cast(TOTAL_TYPE))
    )
    valid_parents = LookupTable.of(
        nodes_df.selectExpr("client_id", "node AS parent"), ["client_id", "parent"]
    )
    edges_df = valid_parents.join(nodes_df, "left_semi").select(*_NODE_KEY, "parent")
    cycle_nodes_df = _find_cycle_nodes(edges_df)

    # Removing the cycle edges leaves a forest. ``top`` is the furthest ancestor reached so far.
    forest_df = nodes_df.drop("parent").join(
        edges_df.join(cycle_nodes_df, _NODE_KEY, "left_anti"), _NODE_KEY, "left"
    )
    rollup_df = forest_df.selectExpr(
        *_NODE_KEY,
        "amount",
        "parent AS jump",
        "coalesce(parent, node) AS top",
        "int(parent IS NOT NULL) AS depth",
        "amount AS total",
        "1L AS size",
    )
    while (state := LookupTable.of(rollup_df, _NODE_KEY, jumps=count("jump"))).totals[
        "jumps"
    ]:
        descendant_totals_df = state.table.groupBy(
            "client_id", col("jump").alias("node")
        ).agg(F.sum("total").alias("more_total"), F.sum("size").alias("more_size"))
        rollup_df = _join_jump_target(state).join(
            descendant_totals_df, _NODE_KEY, "left"
        )
        rollup_df = rollup_df.selectExpr(
            *_NODE_KEY,
            "amount",
            "target.jump",
            "coalesce(target.top, top) AS top",
            "depth + coalesce(target.depth, 0) AS depth",
            "total + coalesce(more_total, 0) AS total",
            "size + coalesce(more_size, 0) AS size",
        )

    cycles = state.table.join(cycle_nodes_df, _NODE_KEY).groupBy("client_id", "loop")
    cycles = cycles.agg(
        expr(
            "struct(int(count(*)) AS length, sum(total) AS total, sum(size) AS size) AS whole"
        )
    )
    cycle_roots_df = LookupTable.of(cycles, ["client_id", "loop"]).join(
        cycle_nodes_df.withColumnRenamed("node", "top")
    )
    return (
        LookupTable.of(cycle_roots_df, ["client_id", "top"])
        .join(state.table)
        .withColumn("in_loop", expr("loop IS NOT NULL AND top = node"))
        .selectExpr(
            *_NODE_KEY,
            "amount",
            "depth + coalesce(whole.length - 1, 0) AS depth",
            "in_loop",
            "IF(in_loop, whole.total, total) AS total",
            "IF(in_loop, whole.size, size) AS size",
        )
    )
