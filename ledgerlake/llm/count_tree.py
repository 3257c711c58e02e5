"""Set similarity search within a single task, using an R-tree over count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts.
The overlap of two sets is at most the sum of their element-wise minima. The same bound holds for a
set and the upper corner of a bounding box, so whole subtrees can be pruned (Zhang et al.,
"A Transformation-based Framework for KNN Set Similarity Search", TKDE 2020).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlake.llm.words import lengths_to_offsets, concat_ranges, segment_sums

FANOUT = 16

# The bound prunes dissimilar sets well when each bucket holds only a few tokens per set.
_TOKENS_PER_GROUP = 2
_MIN_GROUPS, _MAX_GROUPS = 32, 2_048


def meets_jaccard_threshold(
    overlap: np.ndarray, size_a: int, size_b: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
    return 100 * overlap >= threshold_pct * (size_a + size_b - overlap)


def build_count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one count vector per set. ``tokens`` holds the sets' token hashes, concatenated."""
    num_buckets = int(
        np.clip(np.median(sizes) / _TOKENS_PER_GROUP, _MIN_GROUPS, _MAX_GROUPS)
    )
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * num_buckets, sizes) + tokens % num_buckets
    )
    return (
        np.bincount(flat_indices, minlength=len(sizes) * num_buckets)
        .reshape(-1, num_buckets)
        .astype(np.int32)
    )


class _BoundingBoxes(NamedTuple):
    """One level of the tree. The children of box ``i`` start at ``i * FANOUT`` one level down."""

    upper: np.ndarray
    least_size: np.ndarray


class PackedRTree:
    """A packed R-tree, bulk-loaded top-down by splitting on the highest-variance dimension."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1)
        self._order = self._tile(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._levels = [_BoundingBoxes(points[self._order], sizes[self._order])]
        while len(self._levels[0].upper) > FANOUT:
            upper, min_sizes = self._levels[0]
            starts = np.arange(0, len(upper), FANOUT)
            parents = _BoundingBoxes(
                np.maximum.reduceat(upper, starts),
                np.minimum.reduceat(min_sizes, starts),
            )
            self._levels.insert(0, parents)

    @classmethod
    def _tile(cls, points: np.ndarray, indices: np.ndarray) -> np.ndarray:
        if len(indices) <= FANOUT:
            return indices
        subtree_size = FANOUT
        while subtree_size * FANOUT < len(indices):
            subtree_size *= FANOUT
        split_dim = points[indices].var(axis=0).argmax()
        indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
        split_index = max(len(indices) // subtree_size // 2, 1) * subtree_size
        return np.concatenate(
            [cls._tile(points, half) for half in np.split(indices, [split_index])]
        )

    def search(self, point: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return the indices of all candidate sets that may be similar to the query point's set."""
        size = int(point.sum())
        boxes = np.zeros(1, np.int64)
        for upper, min_sizes in self._levels:
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            boxes = boxes[boxes < len(upper)]
            max_overlap = np.minimum(upper[boxes], point).sum(axis=1)
            # A candidate set must be at least as large as its overlap with the query.
            boxes = boxes[
                meets_jaccard_threshold(
                    max_overlap,
                    size,
                    np.maximum(min_sizes[boxes], max_overlap),
                    threshold_pct,
                )
            ]
        return self._order[boxes]


class SetIndex:
    """Sets of hashed tokens, indexed by their count vectors."""

    def __init__(self, sets: pa.ListArray, threshold_pct: int):
        tokens = sets.flatten()
        encoded_tokens = sets.flatten().dictionary_encode()
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._percent = threshold_pct
        self._points = build_count_vectors(tokens.to_numpy(), self.sizes)
        self._tree, self._offsets = PackedRTree(self._points), lengths_to_offsets(
            self.sizes
        )
        self._places = encoded_tokens.indices.to_numpy()
        self._is_own = np.zeros(len(encoded_tokens.dictionary), bool)

    def partners(
        self, set_id: int, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return similar sets with a higher index and a different label, and their overlap sizes.

        Candidates come from the R-tree and are verified against their actual tokens.
        """
        candidates = self._tree.search(self._points[set_id], self._percent)
        candidates = candidates[
            (candidates > set_id) & (labels[candidates] != labels[set_id])
        ]
        query_tokens = self._places[self._offsets[set_id] : self._offsets[set_id + 1]]
        self._is_own[query_tokens] = True
        hits = self._is_own[
            self._places[
                concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        self._is_own[query_tokens] = False
        overlap = segment_sums(hits, lengths_to_offsets(self.sizes[candidates]))
        is_match = meets_jaccard_threshold(
            overlap, self.sizes[set_id], self.sizes[candidates], self._percent
        )
        return candidates[is_match], overlap[is_match]

    def merge(self, labels: np.ndarray) -> np.ndarray:
        """Assign each set the minimum label in its connected component.

        Sets are connected if they are similar or share a label. Already connected sets aren't
        compared, so a large cluster of near-duplicates costs about one comparison per set.
        """
        labels = labels.copy()
        for set_id in range(len(labels)):
            if (labels[set_id:] == labels[set_id]).all():
                break
            labels_to_merge = labels[
                np.append(self.partners(set_id, labels)[0], set_id)
            ]
            if len(labels_to_merge) > 1:
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels
