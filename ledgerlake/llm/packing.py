"""Pack tokenized documents into training sequences with minimal padding.

Only a length histogram is collected to the driver, and only a plan of bounded size is broadcast
back. Each piece is assigned to a sequence in that plan by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    least,
    lit,
    rpad,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgerlake.functions.text import column
from ledgerlake.llm.columns import columns_except, unique_column_name
from ledgerlake.llm.packing_plan import PackingPattern, plan_windows
from ledgerlake.llm.tokenization import ID_BYTES
from ledgerlake.operators.sequences import with_running_aggregate
from ledgerlake.scratch import literal_frame, materialize

WINDOW = 4_096


def split_into_pieces(tokenized: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return one row per piece, with its ``start``, ``length``, ``ids`` and ``doc_tokens``.

    Only documents longer than a window are split, into full windows plus a remainder. Other columns
    are copied to each piece. Rows without token ids produce no pieces.
    """
    passthrough_columns = columns_except(
        tokenized, "ids", "start", "length", "doc_tokens"
    )
    token_count = expr(f"octet_length(ids) DIV {ID_BYTES}")
    starts = explode(sequence(lit(0), token_count - 1, lit(window)))
    return (
        tokenized.select(*passthrough_columns, "ids", token_count.alias("doc_tokens"))
        .where("doc_tokens > 0")
        .withColumn("start", starts)
        .withColumn("length", least(col("doc_tokens") - col("start"), lit(window)))
        .withColumn(
            "ids", expr(f"substring(ids, start * {ID_BYTES} + 1, length * {ID_BYTES})")
        )
    )


def _places(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table that maps rank ranges to sequences for each pattern and length."""
    rows = []
    assigned = Counter()
    next_sequence_id = 0
    for pieces, repeats, solved in patterns:
        for size, count in pieces.items():
            rows.append(
                (
                    size,
                    assigned[size],
                    assigned[size] + count * repeats,
                    count,
                    next_sequence_id,
                    solved,
                )
            )
            assigned[size] += count * repeats
        next_sequence_id += repeats
    schema = (
        "size bigint, first_rank bigint, end_rank bigint, each int, first_sequence bigint, "
        "solved boolean"
    )
    return literal_frame(spark, rows, schema)


def pack_pieces(
    pieces: DataFrame,
    window: int = WINDOW,
    grain: int = 16,
    depth: int = 4,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it. Both start at 0 and have no gaps.

    For planning, lengths are rounded up to a multiple of ``grain`` tokens, which adds about half a
    grain of padding per piece. A least-squares solver selects from all combinations of up to
    ``depth`` pieces (at most 124,000 by default); ``solved`` is false for sequences that were
    packed greedily from the remaining pieces.

    Pieces of the same length are assigned in order of a hash of their id, which may be null.
    Repeated rows are packed separately, and empty input produces no sequences.
    """
    if window % grain:
        raise ValueError("the window must be a multiple of the grain")
    passthrough_columns = columns_except(pieces, "sequence_id", "offset", "solved")
    sized_pieces = materialize(
        pieces.select(
            struct(*passthrough_columns).alias("piece"),
            ceil(col("length") / grain).alias("size"),
            xxhash64(column(id_column), "start", "length").alias("draw"),
            spark_partition_id().alias("origin"),
        )
    )
    histogram = np.zeros(window // grain + 1, np.int64)
    valid_size = when(col("size").between(1, window // grain), col("size"))
    for size, count in sized_pieces.groupBy(valid_size).count().collect():
        if size is None:
            raise ValueError(f"{count} pieces don't have between 1 and {window} tokens")
        histogram[size] = count
    assignments = _places(pieces.sparkSession, plan_windows(histogram, depth))

    preceding_rows = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("size"), "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_running_aggregate(
            sized_pieces, ["size"], ["draw", "origin"], "sum", lit(1), "rank"
        )
        .join(broadcast(assignments), "size")
        .where("rank > first_rank AND rank <= end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank - 1) DIV each")
        )
        .withColumn(
            "offset", coalesce(F.sum("piece.length").over(preceding_rows), lit(0))
        )
        .select("piece.*", "sequence_id", "offset", "solved")
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and piece ``lengths`` for attention masks."""
    parts_column = unique_column_name("parts")
    sorted_parts = array_sort(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(col(parts_column)["ids"], lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias(parts_column))
        .select(
            "sequence_id",
            rpad(ids, window * ID_BYTES, padding).alias("ids"),
            col(parts_column)["length"].alias("lengths"),
        )
    )
