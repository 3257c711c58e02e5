"""Train and apply a pair of zstandard dictionaries that distinguish toxic from ordinary text.

The default trainer fills a dictionary with frequent content. Toxic text consists mostly of ordinary
words, so the two dictionaries would differ only by noise. Instead, segments are selected
contrastively: the toxic dictionary gets segments that are far more frequent in toxic texts, and the
ordinary dictionary gets similar ordinary words. Toxic text contains those words too, so they are
also appended to the toxic dictionary, and an ordinary window compresses to the same size with both.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    left,
    length,
    lit,
    log1p,
    octet_length,
    pmod,
    when,
)

from ledgerlake.llm.columns import append_computed_columns
from ledgerlake.llm.words import (
    EncodedWords,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from ledgerlake.scratch import materialize_with_metrics

# A segment is considered toxic if its rate in toxic text is at least MIN_LIFT times its rate in
# ordinary text, and its likelihood-ratio statistic is at least MIN_SIGNIFICANCE.
MIN_LIFT = 16
MIN_SIGNIFICANCE = 15

# Shorter matches are mostly coincidental.
_MIN_MATCH = 6
_STEM_LENGTH = 5
_MAX_SEGMENT_BYTES = 64
_SCORE_BINS_PER_LOG = 16

# zstandard stores short inputs uncompressed and skips their last bytes; padding prevents both.
_PADDING = " " + "\x01" * 32

# Byte lookup table that maps non-alphanumeric ASCII to a space and leaves other bytes unchanged.
_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


def split_normalized_words(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase words, treating ASCII punctuation as whitespace."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    return EncodedWords.of(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.large_string())
    )


class CompressionDictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes


class SegmentCounts(NamedTuple):
    """Document frequency of each segment, indexed by ``[segment, class, fold]``; class 1 is toxic.

    A segment is a space-delimited word or, for words too rare to be significant, a word prefix.
    """

    segments: list[bytes]
    counts: np.ndarray
    totals: np.ndarray


def _top_segments_filter(segments: DataFrame, score: Column, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` top segments, using a histogram of scores.

    A sort with a limit would instead send ``limit`` rows from every partition to a single task.
    """
    score_bin = floor(log1p(score) * _SCORE_BINS_PER_LOG)
    histogram = sorted(
        segments.where(score > 0).groupBy(score_bin).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(count for _, count in histogram)
    top_bins = [
        row[0] for row, total in zip(histogram, cumulative_counts) if total <= limit
    ]
    return (score > 0) & score_bin.isin(top_bins)


def count_segments(
    labelled: DataFrame, num_folds: int, max_candidates: int
) -> SegmentCounts:
    """Count segments in ``(text, text_hash, toxic)`` and collect the top candidates per class.

    A toxic text counts toward a word only if it has the smallest hash for some bigram starting with
    that word. This stops a heavily duplicated text from marking its own rare words as toxic.
    """

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        words = split_normalized_words(texts)
        return [to_list_array(words.distinct.take(words.places), words.offsets)]

    def tokenize_class(toxic: bool) -> DataFrame:
        texts = labelled.where(col("toxic") == toxic)
        return append_computed_columns(
            texts, col("text"), tokenize, "word array<string>"
        )

    toxic_words = (
        tokenize_class(True)
        .withColumn("next", expr("slice(word, 2, size(word))"))
        .selectExpr("inline(arrays_zip(word, next))", "text_hash")
        .groupBy("word", "next")
        .agg(F.min("text_hash").alias("text_hash"))
        .selectExpr("word", "text_hash", "1 AS class")
        .distinct()
    )
    ordinary_words = tokenize_class(False).selectExpr(
        "explode(array_distinct(word))", "text_hash", "0"
    )
    count_columns = [f"cell_{cell}" for cell in range(2 * num_folds)]
    stem = when(length("word") > _STEM_LENGTH, left("word", lit(_STEM_LENGTH)))
    segments, totals = materialize_with_metrics(
        toxic_words.union(ordinary_words)
        .where(octet_length("word") <= _MAX_SEGMENT_BYTES)
        .withColumn(
            "cell", col("class") * num_folds + pmod("text_hash", lit(num_folds))
        )
        .groupBy("word")
        .agg(
            *(
                count_if(col("cell") == n).alias(name)
                for n, name in enumerate(count_columns)
            )
        )
        .withColumn(
            "end", explode(array_compact(array(concat("word", lit(" ")), stem)))
        )
        .groupBy(concat(lit(" "), "end").alias("segment"))
        .agg(*(F.sum(name).alias(name) for name in count_columns)),
        **{name: coalesce(F.sum(name), lit(0)) for name in count_columns},
    )
    totals = np.array([totals[name] for name in count_columns]).reshape(2, num_folds)
    ordinary_count = expr("+".join(count_columns[:num_folds]))
    toxic_count = expr("+".join(count_columns[num_folds:]))
    expected = (ordinary_count + 0.5) * float(totals[1].sum() / max(totals[0].sum(), 1))
    is_toxic_candidate = _top_segments_filter(
        segments, toxic_count - MIN_LIFT / 2 * expected, max_candidates
    )
    is_common = _top_segments_filter(segments, ordinary_count, max_candidates)
    candidates = (
        segments.where(is_toxic_candidate | is_common).toArrow().sort_by("segment")
    )
    counts = np.column_stack(
        [candidates[name].to_numpy() for name in count_columns]
    ).reshape(-1, 2, num_folds)
    return SegmentCounts(
        [s.encode() for s in candidates["segment"].to_pylist()], counts, totals
    )


def _evidence(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each segment's likelihood-ratio statistic, or 0 if it isn't considered toxic."""
    expected = counts.sum(axis=1, keepdims=True) * totals / totals.sum()
    statistic = 2 * (counts * np.log(counts.clip(1) / expected.clip(1e-12))).sum(axis=1)
    has_min_lift = (
        counts[:, 1] / totals[1] >= MIN_LIFT * (counts[:, 0] + 0.5) / totals[0]
    )
    return np.where(has_min_lift & (statistic >= MIN_SIGNIFICANCE), statistic, 0)


def _match_substrings(segment: bytes) -> set[bytes]:
    return {segment[i : i + _MIN_MATCH] for i in range(len(segment) - _MIN_MATCH + 1)}


def _build_dictionary_content(
    ranked_segments: Iterable[bytes], max_bytes: int
) -> bytes:
    """Concatenate the top segments that fit, with the best last, where offsets are cheapest."""
    segments = [segment + b"\x00" for segment in ranked_segments]
    num_segments = len(
        list(takewhile(max_bytes.__ge__, accumulate(map(len, segments))))
    )
    return b"".join(reversed(segments[:num_segments]))


def train_dictionaries(
    segment_counts: SegmentCounts, folds: Sequence[int], max_bytes: int
) -> CompressionDictionaries:
    """Train dictionaries on the given folds, using at most ``max_bytes`` from each class."""
    counts = segment_counts.counts[:, :, folds].sum(axis=2)
    totals = segment_counts.totals[:, folds].sum(axis=1)
    if not totals.all():
        return CompressionDictionaries(b"", b"")
    segment_to_index = {
        segment: index for index, segment in enumerate(segment_counts.segments)
    }
    is_word = np.array([segment.endswith(b" ") for segment in segment_counts.segments])
    # A stem must be significant without the counts of words that are already selected.
    for index in np.flatnonzero(_evidence(counts, totals) * is_word):
        word = segment_counts.segments[index].decode()
        stem_index = segment_to_index.get(word[: _STEM_LENGTH + 1].encode())
        if stem_index is not None and len(word) > _STEM_LENGTH + 2:
            counts[stem_index] -= counts[index]

    def rank_segments(scores: np.ndarray) -> list[bytes]:
        return [
            segment_counts.segments[i]
            for i in np.argsort(-scores, kind="stable")
            if scores[i]
        ]

    toxic_segments = rank_segments(_evidence(counts, totals))
    toxic_substrings = set().union(*map(_match_substrings, toxic_segments))
    toxic_prefixes = tuple(toxic_segments)
    similar_words = [
        word
        for word in rank_segments(counts[:, 0] * is_word)
        if _match_substrings(word) & toxic_substrings
        and not word.startswith(toxic_prefixes)
    ]
    ordinary = _build_dictionary_content(similar_words, max_bytes)
    return CompressionDictionaries(
        _build_dictionary_content(toxic_segments, max_bytes) + ordinary, ordinary
    )


class WindowCompressor:
    """Compresses every window of a text once with each dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes, window_words: int):
        self._window_words = window_words
        self._toxic, self._ordinary = self._compressor(toxic), self._compressor(
            ordinary
        )

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=_MIN_MATCH,
            window_log=20,
            hash_log=17,
            chain_log=17,
            search_log=5,
        )
        # Pad both ends, because the first and last bytes of a dictionary are never indexed.
        padded = bytes(8) + content + bytes(8)
        dictionary = zstandard.ZstdCompressionDict(
            padded, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )

    def gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes the toxic dictionary saves per window, and each text's window offset."""
        words = split_normalized_words(texts)
        window_counts = -(-words.counts // self._window_words)
        relative_starts = (
            concat_ranges(np.zeros_like(window_counts), window_counts)
            * self._window_words
        )
        boundaries = np.append(
            np.repeat(words.offsets[:-1], window_counts) + relative_starts,
            words.offsets[-1],
        )
        word_bytes = words.distinct.cast(pa.binary()).take(words.places)
        joined = pc.binary_join(to_list_array(word_bytes, boundaries), b" ")
        windows = pc.binary_join_element_wise(
            b" ", joined, _PADDING.encode(), b""
        ).to_pylist()
        toxic_sizes, ordinary_sizes = (
            np.fromiter(
                map(len, map(compressor.compress, windows)), np.int64, len(windows)
            )
            for compressor in (self._toxic, self._ordinary)
        )
        return ordinary_sizes - toxic_sizes, lengths_to_offsets(window_counts)
