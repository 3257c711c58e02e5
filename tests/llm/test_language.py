from __future__ import annotations

import hashlib

import numpy as np
import pytest
import regex

from ledgerlake.llm.language import identify_languages, fit_language_profiles
from ledgerlake.llm.queries import language_predictions, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import to_multiset

DIMENSIONS = 256
TRAINING_SAMPLES = [
    ("en", "The quick brown fox, and the other one."),
    ("en", "With this line that is the same"),
    ("fr", "L'école est fermée à cause de la neige"),
    ("ja", "".join(map(chr, range(0x4E00, 0x5400))) + "漢字かな交じり文"),
    (None, "never learned"),
    ("fr", None),
]


def _reference_vector(text: str | None) -> np.ndarray:
    """Compute the text vector one trigram at a time, using +1/-1 values instead of bits."""

    def encode_symbol(symbol: str, position: int) -> np.ndarray:
        digest = hashlib.shake_128(symbol.encode()).digest(DIMENSIONS // 8)
        return np.roll(
            1.0 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)), 8 * position
        )

    symbols = [s.lower()[0] for s in regex.sub(r"[^\pL\pM]+", " ", f" {text or ''} ")]
    total = np.zeros(DIMENSIONS)
    for a, b, c in zip(symbols, symbols[1:], symbols[2:]):
        total += encode_symbol(a, 0) * encode_symbol(b, 1) * encode_symbol(c, 2)
    return total


def test_prototypes_and_cosine_scores_match_reference(frame, numbered):
    train_df = frame(TRAINING_SAMPLES, "lang string, text string").repartition(3)
    profiles = fit_language_profiles(train_df, dimensions=DIMENSIONS)
    prototypes = np.array(
        [
            sum(_reference_vector(t) for lang, t in TRAINING_SAMPLES if lang == target)
            for target in ("en", "fr", "ja")
        ]
    )
    assert np.array_equal(profiles.prototypes, prototypes)

    for row in identify_languages(numbered(EDGE_CASE_TEXTS), profiles).collect():
        vector = _reference_vector(row.text)
        if not any(symbol.isalpha() for symbol in row.text or ""):
            assert (row.lang_pred, row.score) == ("und", 0)
            continue
        cosines = (
            prototypes
            @ vector
            / np.linalg.norm(prototypes, axis=1)
            / np.linalg.norm(vector)
        )
        assert row.lang_pred == profiles.languages[cosines.argmax()]
        assert row.score == pytest.approx(max(cosines.max(), 0), abs=1e-8)


def test_ties_break_alphabetically_and_empty_profiles_predict_und(frame, numbered):
    tied_df = frame([("b", "same"), ("a", "same")], "lang string, text string")
    for train_df, expected in ((tied_df, ("a", 1.0)), (tied_df.limit(0), ("und", 0.0))):
        predictions_df = identify_languages(
            numbered(["same"]), fit_language_profiles(train_df)
        )
        assert to_multiset(predictions_df.select("lang_pred", "score")) == to_multiset(
            [expected]
        )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_profiles(tied_df, max_languages=1)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = language_predictions(spark, str(sample_dir)).where("held_out")
    joined_df = predictions_df.join(
        read_table(spark, str(sample_dir), "documents"), "doc_id"
    )
    count, accuracy = joined_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy > 0.98
