from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from ledgerlake.llm.components import compute_component_labels
from ledgerlake.llm.count_tree import PackedRTree, meets_jaccard_threshold
from ledgerlake.llm.jaccard_cells import (
    with_block_counts,
    build_initial_tiles,
    build_remaining_tiles,
)
from ledgerlake.llm.jaccard_join import find_jaccard_components, find_jaccard_pairs
from ledgerlake.operators.joins import BROADCAST_SETTING, HOT_KEY_SETTING
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, prose, split_words
from tests.support import to_multiset


def _shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def _brute_force_groups(
    texts: list[str | None], width: int, threshold_pct: int
) -> list[tuple]:
    sets = [_shingles(text, width) for text in texts]
    labels = np.arange(len(texts))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            labels[i] != labels[j]
            and a
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            labels[labels == labels[[i, j]].max()] = labels[[i, j]].min()
    return [
        (doc_id, len(sets[doc_id]), int(label)) for doc_id, label in enumerate(labels)
    ]


def _generate_borderline_texts(rng: random.Random) -> list[str | None]:
    """Generate clusters, chains and shared passages with many pairs just above or below the threshold."""

    def replace_words(words: list[str], num_edits: int) -> str:
        positions = rng.sample(range(len(words)), num_edits)
        return " ".join(
            prose(rng, 1) if i in positions else word for i, word in enumerate(words)
        )

    template = prose(rng, 90).split()
    passage = prose(rng, 40)
    long_doc = prose(rng, 400).split()
    texts = [replace_words(template, rng.randint(1, 5)) for _ in range(200)]
    texts += [f"{prose(rng, rng.randint(3, 14))} {passage}" for _ in range(80)]
    texts += [
        " ".join(long_doc[start : start + 40]) for start in rng.sample(range(360), 90)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(150)]
    texts += texts[:20] + EDGE_CASE_TEXTS
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(5, 75, 10**6), (5, 75, 6_000), (2, 90, 20_000)],
)
def test_components_match_brute_force(numbered, width, percent, block_shingles):
    texts = _generate_borderline_texts(random.Random(block_shingles))
    result_df = find_jaccard_components(
        numbered(texts), "doc_id", "text", width, percent, block_shingles
    )
    assert to_multiset(result_df) == to_multiset(
        _brute_force_groups(texts, width, percent)
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(numbered):
    texts = _generate_borderline_texts(random.Random(1))
    sets = list(map(_shingles, texts))
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / max(len(sets[a] | sets[b]), 1))
        for a, b in combinations(sorted(set(canonical_ids)), 2)
    ]
    members_df, pairs_df = find_jaccard_pairs(numbered(texts), block_shingles=20_000)
    assert to_multiset(members_df) == to_multiset(enumerate(canonical_ids))
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in scored_pairs if pair[2] >= 0.75
    )


def test_threshold_is_exact_with_broadcast_disabled(numbered, configure):
    configure(BROADCAST_SETTING, 0)
    configure(HOT_KEY_SETTING, 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    words_a, words_b = ([f"{letter}{n}" for n in range(404)] for letter in "ab")
    texts = [
        " ".join(words)
        for words in (words_a, words_a[:304], words_b, *[words_b[:303]] * 5)
    ]
    expected = [
        (0, 400, 0),
        (1, 300, 0),
        (2, 400, 2),
        *((n, 299, 3) for n in range(3, 8)),
    ]
    assert to_multiset(find_jaccard_components(numbered(texts))) == to_multiset(
        expected
    )


def test_rtree_search_matches_linear_scan():
    rng = np.random.default_rng(1)
    points = rng.poisson(rng.uniform(1, 6, (700, 1)), (700, 12)) + 1
    tree = PackedRTree(points)
    sizes = points.sum(axis=1)
    for point in points[::7]:
        match_mask = meets_jaccard_threshold(
            np.minimum(points, point).sum(axis=1), point.sum(), sizes, 75
        )
        assert sorted(tree.search(point, 75)) == np.flatnonzero(match_mask).tolist()


def test_large_cluster_splits_into_small_tiles_with_linear_total_size(spark):
    members_df = spark.range(20_000).selectExpr(
        "0L AS cell", "id AS node", "488L AS size"
    )
    unmerged_df = with_block_counts(members_df, 100_000).withColumn(
        "label", col("node")
    )
    merged_df = members_df.withColumn("label", least("node", lit(3)))
    for tiles, max_rows in (
        (build_initial_tiles(unmerged_df), 40_000),
        (build_remaining_tiles(merged_df, 100_000), 21_000),
    ):
        sizes = [row["count"] for row in tiles.groupBy("tile").count().collect()]
        assert max(sizes) < 300 and sum(sizes) <= max_rows


def test_connected_components_handle_long_chains_and_large_stars(frame):
    edges = [(n, n + 1) for n in range(300)] + [
        (5_000, leaf) for leaf in range(1_000, 1_500)
    ]
    labels_df = compute_component_labels(frame(edges * 2, "a bigint, b bigint")).table
    components_df = (
        labels_df.groupBy("label").agg(F.min("node"), count("*")).drop("label")
    )
    assert to_multiset(components_df) == to_multiset([(0, 301), (1_000, 501)])
