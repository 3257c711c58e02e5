from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from ledgerlake.llm.packing_plan import length_combinations, plan_windows, solve_repeats
from ledgerlake.llm.queries import (
    END_ID,
    WORD_TOKENIZER,
    packed_pieces,
    get_tokenizer_path,
)
from ledgerlake.llm.tokenization import tokenize
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import to_multiset


def _reference_token_ids(
    texts: list[str | None], name: str = WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        for text in texts
    ]


def _padding_ratio(pieces: list, window: int) -> float:
    """Assert that sequence IDs and offsets are contiguous, then return the padding ratio."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(sum, sequences.values())) <= window
    return 1 - sum(piece.length for piece in pieces) / window / len(sequences)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(numbered, name):
    rng = random.Random(1)
    symbols = [*"aeAEsté'İΣß1.,!?<$-_ \n\t\xa0̸́", "'ll", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(symbols, k=12)) for _ in range(5_000)
    ]
    rows = (
        tokenize(numbered(texts), get_tokenizer_path(name), END_ID)
        .sort("doc_id")
        .collect()
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in rows
    ] == _reference_token_ids(texts, name)


def test_uppercase_with_combining_mark_is_not_composed_like_lowercase(numbered):
    texts = ["J̌ak", "ǰak", "T̈ W̊? H̱"]
    tokenized_df = tokenize(
        numbered(texts), get_tokenizer_path(WORD_TOKENIZER), END_ID
    ).sort("doc_id")
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in tokenized_df.collect()
    ] == _reference_token_ids(texts)


def test_every_token_is_in_exactly_one_piece(spark, corpus_dir):
    pieces = packed_pieces(spark, str(corpus_dir)).collect()
    docs = pq.read_table(corpus_dir / "documents.parquet").to_pydict()
    expected = [
        (doc_id, start, len(chunk), zlib.crc32(np.array(chunk, "<u4")), len(ids))
        for doc_id, ids in zip(docs["doc_id"], _reference_token_ids(docs["text"]))
        for start in range(0, len(ids), 4_096)
        for chunk in [ids[start : start + 4_096]]
    ]
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    assert _padding_ratio(pieces, 4_096) < (0.02 if len(pieces) > 500 else 1)


def test_sequences_contain_pieces_followed_by_padding(numbered):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(50)]
    tokenized_df = tokenize(numbered(texts), get_tokenizer_path(WORD_TOKENIZER), END_ID)
    packed_df = pack_pieces(
        split_into_pieces(tokenized_df, 64), window=64, grain=1, depth=3
    )

    actual = []
    for row in assemble_sequences(packed_df, pad_id=70_000, window=64).collect():
        ids, end_offsets = np.frombuffer(row.ids, "<u4"), list(accumulate(row.lengths))
        *pieces, padding = np.split(ids, end_offsets)
        assert len(ids) == 64 and (padding == 70_000).all()
        actual += [piece.tolist() for piece in pieces]
    expected = [
        ids[start : start + 64]
        for ids in _reference_token_ids(texts)
        for start in range(0, len(ids), 64)
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_packing_handles_skewed_piece_lengths(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    length_expr = "IF(id < 9000, 5, 7) AS length"
    pieces_df = spark.range(10_800).selectExpr(
        "id % 7 AS doc_id", "0 AS start", length_expr
    )
    assert (
        _padding_ratio(
            pack_pieces(pieces_df, window=32, grain=1, depth=6).collect(), 32
        )
        == 0
    )
    with pytest.raises(ValueError, match="1800 pieces"):
        pack_pieces(pieces_df, window=6, grain=1)


def test_all_combinations_are_enumerated_once():
    lengths = [1, 2, 3, 5, 6, 9, 12]
    expected = [
        combo
        for combo in combinations_with_replacement([0, *lengths], 4)
        if sum(combo) == 12
    ]
    assert to_multiset(map(sorted, length_combinations(12, 4, lengths))) == to_multiset(
        expected
    )


@pytest.mark.parametrize("seed", range(5))
def test_solution_is_optimal_and_plan_uses_every_piece(seed):
    histogram = np.append(
        0, np.random.default_rng(seed).integers(0, 10 ** (2 * seed + 1), 24)
    )
    candidates = np.array(list(length_combinations(24, 3, list(range(1, 25)))))
    packing_matrix = np.array(
        [np.bincount(combo, minlength=25) for combo in candidates]
    ).T

    repeats = solve_repeats(candidates, histogram)

    neg_gradient = (
        packing_matrix.T
        @ (np.arange(25) ** 2 * (histogram - packing_matrix @ repeats))
        / histogram.max()
    )
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-3
        and abs(neg_gradient[repeats > 0]).max() < 1e-3
    )
    packed_counts = Counter()
    for pieces, count, _ in plan_windows(histogram, 3):
        assert sum(pieces.elements()) <= 24
        packed_counts.update(
            {length: per_window * count for length, per_window in pieces.items()}
        )
    assert packed_counts == Counter(dict(enumerate(histogram)))


def test_least_squares_fills_windows_that_greedy_packing_would_pad():
    histogram = np.bincount([4, 3, 3] * 1_000, minlength=11)
    assert plan_windows(histogram, 3) == [(Counter([4, 3, 3]), 1_000, True)]
