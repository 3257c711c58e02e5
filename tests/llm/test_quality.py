"""Tests for quality filtering. The low-quality documents are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ledgerlake.llm.quality import fit_quality_model, score_quality
from ledgerlake.llm.queries import quality_verdicts, read_table
from ledgerlake.llm.robust_covariance import chi_square_quantile, fit_covariances
from ledgerlake.llm.text_statistics import STATISTICS, with_text_statistics
from ledgerlake.operators.joins import BROADCAST_SETTING, HOT_KEY_SETTING
from ledgerlake.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, prose


def test_computes_statistics_for_short_text(numbered):
    text = "a b c d e\n\nNO NO 42 é#!\na b c d e\n \n \n"
    assert with_text_statistics(numbered([text])).select(
        *STATISTICS
    ).first().asDict() == {
        "n_words": 14,
        "word_chars": 19,
        "n_symbols": 1,
        "n_dup_lines": 1,
        "n_repeat_words": 10,
        "n_lines": 3,
        "n_punctuation": 2,
        "n_digits": 2,
        "n_upper_words": 2,
        "n_doubled_words": 1,
    }


def test_chi_square_quantiles_approximate_reference_values():
    assert chi_square_quantile(0.975, 9) == pytest.approx(19.02, rel=0.01)
    assert chi_square_quantile(0.999, 9) == pytest.approx(27.88, rel=0.01)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_covariance_estimate_is_robust_to_clustered_outliers(
    frame, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    configure(HOT_KEY_SETTING, 1_000)
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    sample = rng.multivariate_normal([3, -2], covariance, 8_000)
    groups = {
        "pure": sample,
        "mixed": np.vstack([sample, rng.normal([6, -5], 0.1, (2_000, 2))]),
        "constant": np.ones((5, 2)),
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]

    estimates = fit_covariances(
        frame(rows, "scope string, point array<double>"), [0.05, 0.05]
    )

    actual = {}
    for row in estimates.table.collect():
        whitening = np.reshape(row.whitening, (2, 2))
        actual[row.scope] = row.center, np.linalg.inv(whitening.T @ whitening)
    assert actual["pure"][1] == pytest.approx(covariance, abs=0.08)
    center, scatter = actual["mixed"]
    assert center == pytest.approx([3, -2], abs=0.05)
    assert scatter / scatter[0, 0] == pytest.approx(covariance, abs=0.08)
    assert actual["constant"][1] == pytest.approx(np.eye(2) * 0.05**2)


def test_outliers_are_detected_per_source(frame):
    rng = random.Random(2)

    def make_tabular_text() -> str:
        return prose(rng, 100).replace(" ", " | ")

    rows = [("usual", prose(rng, rng.randint(50, 400)), "en", None) for _ in range(400)]
    rows += [("usual", make_tabular_text(), "en", "tables") for _ in range(60)]
    rows += [
        ("usual", prose(rng, 100), "en", "tiny"),
        ("unjudged", make_tabular_text(), None, "tiny"),
    ]
    rows += [("outlier", make_tabular_text(), "en", None)] * 1_000
    rows += [
        ("outlier", prose(rng, 100), "en", "tables"),
        ("outlier", make_tabular_text(), "en", "tiny"),
    ]
    rows += [("outlier", prose(rng, 100).upper(), "en", None)]
    rows += [
        ("failed", text, "en", None) for text in (None, "too short", "a b c d e " * 9)
    ]
    stats_df = materialize(
        with_text_statistics(frame(rows, DOCUMENT_SCHEMA.replace("bigint", "string")))
    )

    scored_rows = score_quality(stats_df, fit_quality_model(stats_df)).collect()

    assert len(scored_rows) == len(rows)
    assert {
        (row.doc_id, row.base_failed, row.distance is None, row.kept)
        for row in scored_rows
    } == {
        ("usual", False, False, True),
        ("unjudged", False, True, True),
        ("outlier", False, False, False),
        ("failed", True, True, False),
    }


def test_drops_low_quality_and_keeps_high_quality_documents(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, str(sample_dir)).where("NOT base_failed")
    labelled_df = verdicts_df.join(
        read_table(spark, str(sample_dir), "labels"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert retention_by_label[0] < 0.1 and retention_by_label[1] > 0.99
