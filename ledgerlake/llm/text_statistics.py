"""Per-document text statistics used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlake.llm.columns import append_computed_columns, sanitized_text
from ledgerlake.llm.words import (
    EncodedWords,
    to_byte_buffer,
    mix_hashes,
    run_start_mask,
    segment_sums,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_digits",
    "n_upper_words",
    "n_doubled_words",
)


def _count_characters(words: EncodedWords, characters: str) -> np.ndarray:
    data, offsets = to_byte_buffer(words.distinct)
    is_target_byte = np.bincount(list(characters.encode()), minlength=256).astype(bool)
    return words.total(segment_sums(is_target_byte[data], offsets))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words covered by an n-gram that occurs more than once in the same text."""
    hashes, is_full_window = words.window_hashes(REPEAT_WINDOW_WORDS)
    starts = np.flatnonzero(is_full_window)
    keys = hashes[starts] + mix_hashes(words.owners[starts].astype(np.uint64))
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[~run_start_mask(sorted_keys)])
    starts = starts[
        pc.is_in(pa.array(keys), duplicate_keys).to_numpy(zero_copy_only=False)
    ]
    is_covered = np.zeros(len(words.places), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return segment_sums(is_covered, words.offsets)


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = EncodedWords.of(texts)
    lines = EncodedWords.of_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    is_upper = pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    stats = {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": _count_characters(words, SYMBOLS),
        "n_dup_lines": lines.total(has_word) - lines.without_repeats().total(has_word),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.total(has_word),
        "n_punctuation": _count_characters(words, string.punctuation),
        "n_digits": _count_characters(words, string.digits),
        "n_upper_words": words.total(is_upper & (lengths > 1)),
        "n_doubled_words": segment_sums(
            ~run_start_mask(words.owners << 32 | words.places), words.offsets
        ),
    }
    return [stats[name] for name in STATISTICS]


def with_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text. All are 0 for null or empty text.

    Words are split on ASCII whitespace and compared exactly; ``word_chars`` counts their code points.
    Lines are split on LF and blank ones ignored; ``n_dup_lines`` counts repeats of an earlier line.
    ``n_repeat_words`` counts words covered by a repeated 5-gram, including its first occurrence.
    ``n_doubled_words`` counts words equal to the previous word. Punctuation and digits are ASCII only.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return append_computed_columns(
        docs, sanitized_text(text_column), _compute_statistics, schema
    )
