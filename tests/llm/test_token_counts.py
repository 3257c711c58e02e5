from __future__ import annotations

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from ledgerlake.llm.queries import PIECE_MODEL, get_tokenizer_path, word_piece_counts
from ledgerlake.llm.token_counts import (
    LongestMatchAutomaton,
    WordPieceVocabulary,
    count_tokens,
)
from tests.llm.corpus import split_words
from tests.support import to_multiset

VOCAB_STRATEGY = st.sets(st.text("abé", min_size=1, max_size=5), max_size=25)


def _count_tokens_greedy(word: str, initial: set[str], continuing: set[str]) -> int:
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuing if count else initial)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    VOCAB_STRATEGY,
    VOCAB_STRATEGY,
    st.lists(st.text("abé", min_size=1, max_size=14), min_size=5),
)
def test_automaton_counts_match_greedy_longest_match(initial, continuing, words):
    automaton = LongestMatchAutomaton(initial, continuing)
    assert list(map(automaton.pieces_in, words)) == [
        _count_tokens_greedy(w, initial, continuing) for w in words
    ]


def test_handles_unknown_empty_and_very_long_words(numbered):
    vocabulary = WordPieceVocabulary.from_tokens(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    texts = ["abcdz abcdx", "abcd b ##b", None, " ", "a" + "b" * 500_000]
    counts_df = count_tokens(numbered(texts), vocabulary).drop("text")
    expected = [
        (0, 2, 5, 0),
        (1, 3, 3, 3),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 1, 500_001, 0),
    ]
    assert to_multiset(counts_df) == to_multiset(expected)


def test_counts_match_reference_wordpiece_tokenizer(spark, sample_dir):
    initial, continuing = WordPieceVocabulary.from_sentencepiece(
        get_tokenizer_path(PIECE_MODEL)
    )
    tokens = [" unknown", *initial, *(f"\n{piece}" for piece in continuing)]
    tokenizer = WordPiece(
        {token: token_id for token_id, token in enumerate(tokens)},
        unk_token=tokens[0],
        continuing_subword_prefix="\n",
        max_input_chars_per_word=10**6,
    )
    expected = []
    for doc in pq.read_table(sample_dir / "documents.parquet").to_pylist():
        words = split_words(doc["text"])
        ids = [token.id for word in words for token in tokenizer.tokenize(word)]
        expected.append((doc["doc_id"], len(words), len(ids), ids.count(0)))
    assert to_multiset(word_piece_counts(spark, str(sample_dir))) == to_multiset(
        expected
    )
