"""Encode and decode text with a SentencePiece BPE model.

Encoding starts from characters and keeps a priority queue of adjacent pairs that form a vocabulary
piece. The highest-scoring pair merges first, with ties going to the leftmost. Each Arrow batch is
validated against the sentencepiece library, so an incompatible model fails the job instead of
producing wrong ids. Normalization and decoding need no search and are delegated to the library.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from ledgerlake.functions.text import column
from ledgerlake.llm.columns import append_computed_columns, sanitized_text
from ledgerlake.llm.words import (
    EncodedWords,
    append_to_each_list,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)
from ledgerlake.llm.workers import WorkerSingleton, WordCache

SPACE_MARK = "▁"


def get_text_piece_ids(processor: SentencePieceProcessor) -> dict[str, int]:
    """Map each text piece to its id, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    return {
        processor.id_to_piece(piece_id): piece_id
        for piece_id in range(processor.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }


class PieceCodec:
    """BPE codec for normalized text, with the space marker replaced by a single-byte space."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self._ids = {
            piece.replace(SPACE_MARK, " "): piece_id
            for piece, piece_id in get_text_piece_ids(processor).items()
        }
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # If the model has no byte fallback pieces, these all resolve to the unknown id.
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._cache = WordCache()

        # No merge spans two bytes that are never adjacent in a piece, so it is safe to split there.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._may_cut[pair] = False

    def merge(self, text: str) -> list[int]:
        """Apply BPE merges to normalized text and return its ids. Symbols are keyed by start offset."""
        costs, length = self._costs, len(text)
        symbol_end = list(range(1, length + 2))
        prev_start = list(range(-1, length))
        merge_heap = [
            (cost, start, start + 1, start + 2)
            for start in range(length - 1)
            if (cost := costs.get(text[start : start + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, middle, end = heappop(merge_heap)
            if symbol_end[start] != middle or symbol_end[middle] != end:
                continue
            symbol_end[start], symbol_end[middle], prev_start[end] = end, 0, start
            if start and (cost := costs.get(text[prev_start[start] : end])) is not None:
                heappush(merge_heap, (cost, prev_start[start], start, end))
            if (
                end < length
                and (cost := costs.get(text[start : symbol_end[end]])) is not None
            ):
                heappush(merge_heap, (cost, start, end, symbol_end[end]))

        ids, start = [], 0
        while start < length:
            symbol, start = text[start : symbol_end[start]], symbol_end[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids

    def _segments(self, texts: list[str]) -> EncodedWords:
        normalized = [
            text.replace(SPACE_MARK, " ") for text in self.library.normalize(texts)
        ]
        data, offsets = to_byte_buffer(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).view(pa.large_string())
        return EncodedWords.of_lists(
            to_list_array(segments, np.searchsorted(boundaries, offsets))
        )

    def encode(self, texts: list[str], add_end: bool, check: bool) -> pa.ListArray:
        ids, offsets = self._cache.encode(self._segments(texts), self.merge)
        if (is_unknown := ids == self.library.unk_id()).any():
            # Collapse consecutive unknown characters within a text into one unknown piece.
            keep_mask = np.concatenate(
                [[True], ~(is_unknown[1:] & is_unknown[:-1]), [True]]
            )
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        if check:
            expected = self.library.encode_as_numpy(texts, num_threads=1)
            if not all(map(np.array_equal, np.split(ids, offsets[1:-1]), expected)):
                raise ValueError(
                    "the library encodes otherwise: this is no plain BPE model"
                )
        if add_end:
            ids, offsets = append_to_each_list(ids, offsets, self.library.eos_id())
        return to_list_array(ids, offsets)

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return [
            self.library.decode(flat_ids[start:end]) if end > start else ""
            for start, end in pairwise(offsets.tolist())
        ]


def _load_codec(df: DataFrame, model_path: str) -> WorkerSingleton[PieceCodec]:
    return WorkerSingleton(df.sparkSession, PieceCodec, Path(model_path).read_bytes())


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_column: str = "text",
    add_end: bool = True,
    round_trip: bool = False,
    check: bool = True,
) -> DataFrame:
    """Add the token ``ids`` of each full text and, with ``round_trip``, the ``decoded`` text.

    Null or empty text yields only the EOS id, or no ids without ``add_end``. Rows are encoded
    independently. ``check=False`` skips validation against the library for a model known to pass.
    """
    codec = _load_codec(docs, model_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = codec.get().encode(texts.to_pylist(), add_end, check)
        return [ids, codec.get().decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return append_computed_columns(
        docs, sanitized_text(text_column), encode_batch, schema
    )


def decode_pieces(df: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Add the ``decoded`` text. Null ids are skipped, and a null array decodes to an empty string."""
    codec = _load_codec(df, model_path)
    ids = coalesce(array_compact(column(ids_column)), array()).cast("array<int>")
    return append_computed_columns(
        df, ids, lambda batch: [codec.get().decode(batch)], "decoded string"
    )
