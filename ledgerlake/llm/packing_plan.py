"""Plan which combinations of lengths to pack into each window, given a length histogram.

Implements the method of Krell et al., "Efficient Sequence Packing without Cross-contamination"
(2021). Its cost depends on the number of distinct lengths, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout used for ``repeats`` windows; ``pieces`` maps each length to its count per window."""

    pieces: Counter[int]
    repeats: int
    solved: bool


def length_combinations(
    total: int, depth: int, lengths: list[int]
) -> Iterator[tuple[int, ...]]:
    """Yield zero-padded combinations of up to ``depth`` ascending lengths that sum to ``total``."""
    available = set(lengths)

    def extend(remaining: int, slots: int, start: int) -> Iterator[tuple[int, ...]]:
        if remaining in available:
            yield (remaining, *[0] * (slots - 1))
        for index in range(start, len(lengths) if slots > 1 else 0):
            if 2 * lengths[index] > remaining:
                break
            for rest in extend(remaining - lengths[index], slots - 1, index):
                yield (lengths[index], *rest)

    return extend(total, depth, 0)


def solve_repeats(candidates: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for each combination's repeat count with Lawson-Hanson non-negative least squares.

    Residuals are measured in tokens, so the unmatched pieces are short ones, which are easy to pack.
    An active-set method uses no more combinations than there are lengths, so rounding loses little.
    """
    weights = np.arange(len(histogram), dtype=float)
    target = weights * histogram
    selected, repeats = np.zeros(0, int), np.zeros(0)
    matrix = np.zeros((len(histogram), 0))
    by_position = np.ascontiguousarray(candidates.T)
    norms = np.sqrt((weights[by_position] ** 2).sum(axis=0))
    # The iteration cap only guards against cycling from rounding errors; any iterate is usable.
    for _ in range(10 * len(histogram)):
        gradient = (weights * (target - matrix @ repeats))[by_position].sum(
            axis=0
        ) / norms
        gradient[selected] = 0
        if not len(gradient) or gradient.max() <= 1e-7 * target.max():
            break
        entering = gradient.argmax()
        length_counts = np.bincount(candidates[entering], minlength=len(histogram))
        matrix = np.column_stack([matrix, weights * length_counts])
        selected = np.append(selected, entering)
        repeats = np.append(repeats, 0)
        while True:
            gram = matrix.T @ matrix + 1e-9 * np.eye(len(selected))
            unconstrained = np.linalg.solve(gram, matrix.T @ target)
            infeasible = np.flatnonzero(unconstrained < 0)
            if not len(infeasible):
                break
            steps = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            repeats += steps.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(selected)) != infeasible[steps.argmin()]
            selected = selected[keep_mask]
            repeats = repeats[keep_mask].clip(0)
            matrix = matrix[:, keep_mask]
        repeats = unconstrained
    return np.bincount(selected, repeats, len(candidates))


def _fill_window_greedily(remaining: np.ndarray) -> Counter[int]:
    """Fill one window by repeatedly taking the longest remaining pieces that fit."""
    pieces, capacity = Counter(), len(remaining) - 1
    for length in np.flatnonzero(remaining)[::-1].tolist():
        if length <= capacity:
            pieces[length] = min(capacity // length, int(remaining[length]))
            capacity -= length * pieces[length]
    return pieces


def plan_windows(histogram: np.ndarray, depth: int) -> list[PackingPattern]:
    """Return patterns that use exactly ``histogram[length]`` pieces of each positive length.

    The histogram's last index is the window size. The solver's repeat counts are rounded and capped
    by the available pieces, and any remaining pieces are packed greedily.
    """
    remaining, patterns = histogram.copy(), []

    def add_pattern(pieces: Counter[int], max_repeats: int, solved: bool) -> None:
        if repeats := min(
            max_repeats, *(int(remaining[length]) // n for length, n in pieces.items())
        ):
            for length, n in pieces.items():
                remaining[length] -= n * repeats
            patterns.append(PackingPattern(pieces, repeats, solved))

    combinations = length_combinations(
        len(histogram) - 1, depth, np.flatnonzero(histogram).tolist()
    )
    candidates = np.array(list(combinations), int).reshape(-1, depth)
    solution = solve_repeats(candidates, histogram)
    for index in sorted(np.flatnonzero(solution), key=lambda index: -solution[index]):
        add_pattern(
            Counter(filter(None, candidates[index].tolist())),
            round(solution[index]),
            True,
        )
    while remaining.any():
        add_pattern(_fill_window_greedily(remaining), int(remaining.max()), False)
    return patterns
