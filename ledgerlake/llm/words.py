"""Words of Arrow texts as NumPy arrays, for use inside tasks.

A word is a run of anything but ASCII white space. Text repeats its words, so costly work is done
once for each distinct word of a chunk and then gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_LENGTH = 2 << 20
CHUNK_ROWS = 2_048

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def chunks(values: pa.Array) -> Iterator[slice]:
    """Runs of texts or lists that bound a task's memory. A longer value is a run of its own."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = lengths_to_offsets(measure(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        fitting = int(np.searchsorted(ends, ends[start] + CHUNK_LENGTH, "right")) - 1
        stop = min(max(fitting, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop
    # A worker outlives its task, and Arrow would otherwise keep all that the chunks have used.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers between each two neighbouring offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=starts[1:])
    return starts


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets between the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, one to one."""
    for multiplier in _HASH_MULTIPLIERS:
        hashes *= multiplier
        hashes ^= hashes >> np.uint64(29)
    return hashes


@dataclass(frozen=True)
class EncodedWords:
    """The words of some texts in order, each as its place among the ``distinct`` ones."""

    distinct: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, parts: pa.ListArray) -> EncodedWords:
        """Take the parts that texts were cut into as their words, leaving out empty ones."""
        encoded = parts.flatten().dictionary_encode()
        places = encoded.indices.to_numpy()
        filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[places]
        offsets = lengths_to_offsets(filled)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, places[filled], offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, per_distinct: np.ndarray) -> np.ndarray:
        """Sum a number that is known for each distinct word over each text."""
        return segment_sums(per_distinct[self.places], self.offsets)

    def spell_out(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """From the ids of the distinct words and the offsets between them, those of the texts."""
        lengths = np.diff(offsets)
        picks = concat_ranges(offsets[self.places], lengths[self.places])
        return ids[picks], lengths_to_offsets(self.total(lengths))

    def without_repeats(self) -> EncodedWords:
        """Each text's words once, in no particular order."""
        pairs = np.sort(self.owners << 32 | self.places)
        pairs = pairs[run_start_mask(pairs)]
        offsets = np.searchsorted(pairs, np.arange(len(self.offsets)) << 32)
        return EncodedWords(self.distinct, pairs & 0xFFFFFFFF, offsets)

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, a 64-bit hash of the ``width`` words from it, and whether all exist.

        A window never reaches into the next text; it is hashed as far as it goes.
        """
        spellings = self.distinct.cast(pa.large_binary()).to_pylist()
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        spots = np.arange(len(self.places)) + self.owners * width
        spaced = np.zeros(len(self.places) + len(self.offsets) * width, np.uint64)
        spaced[spots] = hashed[self.places]
        windows = np.zeros(len(spaced) - width, np.uint64)
        for step in range(width):
            windows += spaced[step : step + len(windows)]
            mix_hashes(windows)
        words_left = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.places)
        )
        return windows[spots], words_left >= width


def append_to_each_list(
    values: np.ndarray, offsets: np.ndarray, last: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(values, offsets[1:], last), offsets + np.arange(len(offsets))
