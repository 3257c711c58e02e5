"""Tokenize documents using a Hugging Face ``tokenizers`` definition file."""

from __future__ import annotations

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlake.llm.columns import append_computed_columns, sanitized_text
from ledgerlake.llm.words import (
    EncodedWords,
    append_to_each_list,
    to_binary_array,
    lengths_to_offsets,
)
from ledgerlake.llm.workers import WorkerSingleton, WordCache

ID_BYTES = 4

# If per-word and whole-text encoding give the same IDs for this text, the tokenizer ignores ASCII
# case and whitespace, and splits letters from punctuation.
_PROBE_TEXT = " The  CAT's\tbig,\r\n\x0b\x0cred. Hat!! e.g. café, ain't 3.14; a?b x:y (it's) ok$$ "


class TextTokenizer:
    """Tokenizer wrapper that caches token IDs per word when per-word encoding is safe."""

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._cache = WordCache()
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        # Skip normalization for added tokens, which are case-sensitive, and for combining marks,
        # some of which compose only with the lowercase letter.
        self._verbatim = "|".join(
            [r"\p{M}", *(rf"\Q{token}\E" for token in added_tokens)]
        )
        probe = pa.array([_PROBE_TEXT + " ".join(added_tokens)])
        self._is_wordwise = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets."""
        return self._by_word(texts) if self._is_wordwise else self._by_text(texts)

    def _ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids = list(map(self._ids, texts.to_pylist()))
        lengths = np.fromiter(map(len, token_ids), np.int64)
        return np.fromiter(
            chain.from_iterable(token_ids), np.int32
        ), lengths_to_offsets(lengths)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = EncodedWords.of(texts)
        normalized = pc.ascii_lower(words.distinct)
        normalized = pc.replace_substring_regex(
            normalized, r"^(\p{Ll}+)([!-&(-/:;?]+)$", r"\1 \2"
        )
        is_verbatim = pc.match_substring_regex(
            words.distinct, self._verbatim, ignore_case=True
        )
        normalized = pc.if_else(is_verbatim, words.distinct, normalized)
        return words.spell_out(
            *self._cache.encode(EncodedWords.of(normalized), self._ids)
        )


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, text_column: str = "text"
) -> DataFrame:
    """Replace the text column with ``ids``: token IDs plus ``end_id``, as little-endian uint32.

    No other special tokens are added. Null or empty text yields only ``end_id``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = WorkerSingleton(docs.sparkSession, TextTokenizer, tokenizer_json)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = append_to_each_list(*tokenizer.get().encode(texts), end_id)
        return [to_binary_array(ids.astype("<u4"), offsets * ID_BYTES)]

    return append_computed_columns(
        docs, sanitized_text(text_column), encode_batch, "ids binary"
    ).drop(text_column)
