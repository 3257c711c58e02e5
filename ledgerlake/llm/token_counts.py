"""Count greedy longest-match WordPiece tokens in linear time, without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (EMNLP 2021), but stores only the
number of tokens popped by each failure link instead of the tokens themselves.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.columns import append_computed_columns, sanitized_text
from ledgerlake.llm.piece_codec import SPACE_MARK, get_text_piece_ids
from ledgerlake.llm.words import EncodedWords
from ledgerlake.llm.workers import WorkerSingleton

_START, _INSIDE, _NOWHERE = 0, 1, -1


class WordPieceVocabulary(NamedTuple):
    """Word-initial and continuation pieces, with their prefix markers stripped."""

    initial: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def from_tokens(
        cls, tokens: Iterable[str], prefix: str = "##"
    ) -> WordPieceVocabulary:
        """Build a vocabulary from tokens in which ``prefix`` marks continuation pieces."""
        tokens = frozenset(tokens)
        prefixed = {
            token for token in tokens if token.startswith(prefix) and token != prefix
        }
        return cls(
            tokens - prefixed,
            frozenset(token.removeprefix(prefix) for token in prefixed),
        )

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> WordPieceVocabulary:
        """Build a vocabulary from a SentencePiece model.

        Space-prefixed pieces start a word and unmarked pieces continue one. Single characters do both.
        """
        pieces = get_text_piece_ids(
            SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        )
        continuing = frozenset(piece for piece in pieces if SPACE_MARK not in piece)
        word_initial = {piece[1:] for piece in pieces if piece.rfind(SPACE_MARK) == 0}
        characters = {piece for piece in continuing if len(piece) == 1}
        return cls(frozenset((word_initial | characters) - {""}), continuing)


class LongestMatchAutomaton:
    """A trie with separate roots for word-initial and continuation pieces.

    When no edge matches, a node's failure link points to the suffix that remains after popping the
    longest matching pieces from the front of its string. ``_pops`` holds the number of pieces popped.
    """

    def __init__(self, initial: Iterable[str], continuing: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, piece) for piece in initial}
        terminal_nodes |= {self._insert(_INSIDE, piece) for piece in continuing}
        self._failure = [_NOWHERE] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                failure_link = (
                    (_INSIDE, 1)
                    if node in terminal_nodes
                    else self._inherit(parent, character)
                )
                self._failure[node], self._pops[node] = failure_link
                queue.append(node)

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _inherit(self, parent: int, character: str) -> tuple[int, int]:
        node = self._failure[parent]
        pops = self._pops[parent]
        while node != _NOWHERE and character not in self._edges[node]:
            node, pops = self._failure[node], pops + self._pops[node]
        return (
            (_NOWHERE, 0) if node == _NOWHERE else (self._edges[node][character], pops)
        )

    def pieces_in(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching can't tokenize it."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, count = _START, 0
        for character in word:
            while character not in edges[node]:
                node, count = failure[node], count + pops[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][character]
        while node != _INSIDE:
            node, count = failure[node], count + pops[node]
            if node == _NOWHERE:
                return 0
        return count

    def count(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = EncodedWords.of(texts)
        piece_counts = np.fromiter(
            map(self.pieces_in, words.distinct.to_pylist()), np.int64
        )
        return (
            words.counts,
            words.total(np.maximum(piece_counts, 1)),
            words.total(piece_counts == 0),
        )


def count_tokens(
    docs: DataFrame, vocabulary: WordPieceVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text.

    Words are split on ASCII whitespace and have no length limit. A word that can't be tokenized
    counts as one unknown token. Null and empty texts yield 0. Rows are processed independently.
    """
    automaton = WorkerSingleton(docs.sparkSession, LongestMatchAutomaton, *vocabulary)
    return append_computed_columns(
        docs,
        sanitized_text(text_column),
        lambda texts: automaton.get().count(texts),
        "n_words bigint, n_tokens bigint, n_unknown bigint",
    )
