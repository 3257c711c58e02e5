"""State cached in a Python worker across tasks. Losing it affects performance only."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ledgerlake.llm.words import EncodedWords

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """Lazily calls ``factory(*arguments)`` once per worker, using broadcast arguments.

    Intended for models and vocabularies, whose size is independent of the corpus. Because the
    arguments are broadcast, the source files only need to exist on the driver.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments: Any):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class WordCache:
    """Word-to-token-ID cache backed by two Arrow arrays. Cleared when it exceeds ``MAX_BYTES``."""

    MAX_BYTES = 48 << 20

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(
        self, words: EncodedWords, encode_word: Callable[[str], list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets, encoding only cache misses."""
        if self._words.nbytes + self._ids.nbytes > self.MAX_BYTES:
            self._forget()
        batch_words = words.distinct.cast(pa.string())
        # Look up the cached words in the batch so the hash table is built from the smaller side.
        batch_indices = pc.index_in(self._words, batch_words)
        cache_indices = np.full(len(batch_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()

        new_words = batch_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(map(encode_word, new_words.to_pylist()), self._ids.type)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        token_ids = self._ids.take(cache_indices)
        return words.spell_out(
            token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        )
