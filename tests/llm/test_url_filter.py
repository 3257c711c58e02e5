"""Tests for URL filtering. All URLs are fictitious."""

from __future__ import annotations

from ledgerlake.llm.url_filter import Rule, TermBlocklist, classify_urls
from tests.support import to_multiset


def test_blocks_urls_with_one_strict_or_multiple_soft_terms(frame):
    expected = {
        "http://casino.example/": "block",
        "http://example.test/my_CASINO24": "block",
        "http://example.test/%63asino": "block",
        "casino": "block",
        "http://occasinoal.example/specialist/essex-alphabet": "allow",
        "http://example.test/écasino": "allow",
        "http://example.test/pills/pills/pills": "allow",
        "http://example.test/free-download": "allow",
        "http://cheap.example/?q=pills": "block",
        "http://example.test/%zz%ff%00\U0001f600casino": "block",
        None: "allow",
    }
    classified_df = classify_urls(frame(zip(expected), "url string"))
    assert to_multiset(classified_df.select("url", "verdict")) == to_multiset(
        expected.items()
    )


def test_overlapping_terms_are_all_matched_and_weighted(frame):
    blocklist = TermBlocklist(
        strict=["b-c-d"], soft={"A-b": 0.25, "b-c": 0.5, "c": 1, "d": 9}
    )
    row = classify_urls(
        frame([("a-b-c-de",)], "url string"), vocabulary=blocklist
    ).first()
    assert (
        row.terms,
        row.strict_hits,
        row.soft_hits,
        row.soft_weight,
        row.verdict,
    ) == (["a-b", "b-c", "c"], 0, 3, 1.75, "allow")


def test_longest_matching_rule_takes_precedence_and_ties_block(frame):
    rules = [
        Rule("allow", "a.test"),
        Rule("block", "test", "/x/"),
        Rule("allow", "test", "/x/ok"),
    ]
    expected = [
        ("http://b.A.test/y", "a.test/", "allow"),
        ("http://a.test/x/", "test/x/", "block"),
        ("http://a.test/x/okay", "test/x/ok", "allow"),
        ("http://ba.test/y", None, "allow"),
        ("http://a.test", None, "allow"),
    ]
    urls_df = frame([row[:1] for row in expected], "url string")
    classified_df = classify_urls(urls_df, rules, TermBlocklist(strict=[], soft={}))
    assert to_multiset(classified_df.select("url", "rule", "verdict")) == to_multiset(
        expected
    )
