"""Build sets of word shingles, with each shingle represented as a 64-bit hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from ledgerlake.llm.columns import append_computed_columns, sanitized_text
from ledgerlake.llm.words import (
    EncodedWords,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)


def with_shingle_sets(
    docs: DataFrame, text_column: str, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Add the ``size`` and 128-bit ``digest`` of each text's full shingle set, and its ``shingles``.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle; a null
    text or one without words yields an empty set and a null digest. ``shingles`` is sorted and
    contains only the hashes in the lowest ``sample_fraction`` of the hash range.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def build_shingle_sets(texts: pa.Array) -> tuple:
        words = EncodedWords.of(pc.ascii_lower(texts))
        hashes = words.window_hashes(width)[0].view(np.int64)
        window_counts = np.maximum(
            words.counts - width + 1, np.minimum(words.counts, 1)
        )
        sizes, digests, sampled_hashes = [], [], []
        for start, count in zip(words.offsets.tolist(), window_counts.tolist()):
            sorted_hashes = np.sort(hashes[start : start + count])
            distinct_hashes = sorted_hashes[run_start_mask(sorted_hashes)]
            sizes.append(len(distinct_hashes))
            digests.append(xxhash.xxh3_128_digest(distinct_hashes) if count else None)
            sampled_hashes.append(
                distinct_hashes[: distinct_hashes.searchsorted(max_hash, "right")]
            )
        offsets = lengths_to_offsets(np.fromiter(map(len, sampled_hashes), np.int64))
        return sizes, digests, to_list_array(np.concatenate(sampled_hashes), offsets)

    schema = "size bigint, digest binary, shingles array<bigint>"
    return append_computed_columns(
        docs, sanitized_text(text_column), build_shingle_sets, schema
    )
