"""Language identification with hyperdimensional profiles.

Each letter has a random +1/-1 vector. An n-gram is encoded by binding: its letter vectors are
rotated by position and multiplied. A text is encoded by bundling (summing) its n-gram vectors, and
a language's prototype is the sum over all of its texts (Joshi, Halseth and Kanerva, "Language
Geometry using Random Indexing").
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import column
from ledgerlake.llm.columns import append_computed_columns, sanitized_text
from ledgerlake.llm.words import (
    chunks,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
)

UNDETERMINED_LANGUAGE = "und"

_NGRAM_BATCH_SIZE = 1_024


class LanguageProfiles(NamedTuple):
    """Fitted profiles, with one row of ``prototypes`` for each of the sorted ``languages``."""

    languages: list[str]
    prototypes: np.ndarray
    gram_length: int


class _EncodedTexts(NamedTuple):
    """Lowercased texts with a single space around each word, encoded as alphabet indices."""

    alphabet: list[str]
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedTexts:
        joined = "".join(f" {text} " for text in texts.to_pylist())
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
        alphabet = {" ": 0}
        index_lookup = np.zeros(code_points.max() + 1, np.int32)
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            if unicodedata.category(chr(code_point))[0] in "LM":
                index_lookup[code_point] = alphabet.setdefault(
                    chr(code_point).lower()[0], len(alphabet)
                )
        indices = index_lookup[code_points]
        keep_mask = run_start_mask(indices) | (indices != 0)
        keep_mask[offsets[:-1]] = True
        return cls(
            list(alphabet), indices[keep_mask], lengths_to_offsets(keep_mask)[offsets]
        )

    def has_letter(self) -> np.ndarray:
        is_letter = np.array([symbol.isalpha() for symbol in self.alphabet])
        return segment_sums(is_letter[self.places], self.offsets) > 0

    def bundles(
        self, group_ids: np.ndarray, dimensions: int, gram_length: int
    ) -> np.ndarray:
        """Return a matrix whose row ``k`` sums the n-gram vectors of all texts in group ``k``."""
        sums = np.zeros((group_ids.max() + 1, dimensions))
        is_valid_start = np.ones(len(self.places), bool)
        for distance in range(1, gram_length):
            is_valid_start[
                np.maximum(self.offsets[1:] - distance, self.offsets[:-1])
            ] = False
        starts = np.flatnonzero(is_valid_start)
        codes = np.zeros(len(self.places), np.int64)
        for position in range(gram_length):
            codes *= len(self.alphabet) | 1
            codes += np.roll(self.places, -position)
        encoded_ngrams = pa.array(codes[starts]).dictionary_encode()
        ngram_ids = encoded_ngrams.indices.to_numpy().astype(np.int64)
        start_by_ngram = np.zeros(len(encoded_ngrams.dictionary), np.int64)
        start_by_ngram[ngram_ids] = starts

        pairs = np.sort(
            ngram_ids << 32 | np.repeat(group_ids, np.diff(self.offsets))[starts]
        )
        run_starts = np.flatnonzero(run_start_mask(pairs))
        counts = np.diff(run_starts, append=len(pairs))
        pairs = pairs[run_starts]
        rotated = _letter_vectors(self.alphabet, dimensions, gram_length)
        for first_id in range(0, len(start_by_ngram), _NGRAM_BATCH_SIZE):
            positions = start_by_ngram[first_id : first_id + _NGRAM_BATCH_SIZE]
            letter_bits = [
                vectors[self.places[positions + i]] for i, vectors in enumerate(rotated)
            ]
            # XOR on packed bits is equivalent to multiplying the signs.
            ngram_bits = np.bitwise_xor.reduce(letter_bits)
            signs = (1 - 2 * np.unpackbits(ngram_bits, axis=1).view(np.int8)).astype(
                np.float32
            )
            batch_slice = slice(
                *np.searchsorted(
                    pairs, [first_id << 32, (first_id + len(positions)) << 32]
                )
            )
            batch_groups, rows = np.unique(
                pairs[batch_slice] & 0xFFFFFFFF, return_inverse=True
            )
            count_matrix = np.zeros((len(batch_groups), len(positions)), np.float32)
            count_matrix[rows, (pairs[batch_slice] >> 32) - first_id] = counts[
                batch_slice
            ]
            sums[batch_groups] += count_matrix @ signs
        return sums


def _letter_vectors(
    alphabet: list[str], dimensions: int, gram_length: int
) -> list[np.ndarray]:
    """Return bit-packed letter vectors per n-gram position, hashed to be identical across tasks."""
    digests = b"".join(
        hashlib.shake_128(s.encode()).digest(dimensions // 8) for s in alphabet
    )
    vectors = np.frombuffer(digests, np.uint8).reshape(len(alphabet), -1)
    return [np.roll(vectors, position, axis=1) for position in range(gram_length)]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def fit_language_profiles(
    docs: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    dimensions: int = 2_048,
    gram_length: int = 3,
    max_languages: int = 4_096,
) -> LanguageProfiles:
    """Fit one prototype per language by summing the vectors of its full labelled texts.

    Each task pre-aggregates its texts, so a dominant language doesn't become a hot key. Prototypes
    are broadcast, so ``max_languages`` bounds their size; exceeding it raises ``ValueError``. Null
    and empty texts contribute nothing, repeated rows count each time, and empty input yields no
    languages.
    """
    if dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8")
    labelled = docs.select(
        column(language_column).cast("string").alias("language"),
        sanitized_text(text_column).alias("text"),
    ).where("language IS NOT NULL")
    language_rows = labelled.select("language").distinct().take(max_languages + 1)
    if len(language_rows) > max_languages:
        raise ValueError(f"there are more than max_languages={max_languages} languages")
    languages = sorted(row.language for row in language_rows)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                labels = batch["language"][chunk].dictionary_encode()
                encoded = _EncodedTexts.of(batch["text"][chunk])
                vectors = encoded.bundles(
                    labels.indices.to_numpy(), dimensions, gram_length
                )
                for language, vector in zip(
                    labels.dictionary.to_pylist(), vectors, strict=True
                ):
                    sums[language] += vector
        for language, vector in sums.items():
            flat_indices = languages.index(language) * dimensions + np.arange(
                dimensions
            )
            yield pa.record_batch(
                {"cell": flat_indices, "value": vector.astype(np.int64)}
            )

    partial_sums = labelled.mapInArrow(aggregate_partition, "cell bigint, value bigint")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    prototypes = np.zeros((len(languages), dimensions))
    prototypes.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return LanguageProfiles(languages, prototypes, gram_length)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language nearest to the full text, and its cosine similarity ``score``.

    Negative similarities are clipped to 0, and ties are broken alphabetically. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if ``profiles`` has no languages.
    """
    labels = np.array([*profiles.languages, UNDETERMINED_LANGUAGE], object)
    dimensions = profiles.prototypes.shape[1]
    gram_length = profiles.gram_length
    prototypes = docs.sparkSession.sparkContext.broadcast(
        _l2_normalize(profiles.prototypes)
    )

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = _EncodedTexts.of(texts)
        vectors = encoded.bundles(np.arange(len(texts)), dimensions, gram_length)
        # The last column is the undetermined fallback, selected only when no language is eligible.
        cosines = np.column_stack(
            [_l2_normalize(vectors) @ prototypes.value.T, np.full(len(texts), -2)]
        )
        cosines[~encoded.has_letter(), :-1] = -3
        return labels[cosines.round(9).argmax(axis=1)], cosines.max(axis=1).round(
            9
        ).clip(0, 1)

    return append_computed_columns(
        docs, sanitized_text(text_column), predict, "lang_pred string, score double"
    )
