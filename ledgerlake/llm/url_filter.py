"""Classify URLs by host and path rules, falling back to a weighted term blocklist."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from ledgerlake.llm.columns import (
    append_computed_columns,
    columns_except,
    sanitized_text,
)
from ledgerlake.llm.workers import WorkerSingleton

# Terms that on their own indicate adult, gambling, pharmacy-spam or piracy sites.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirls",
    "casino",
    "casinos",
    "sportsbook",
    "viagra",
    "cialis",
    "warez",
    "keygen",
)

# Terms that are harmless alone but in combination indicate such sites, link farms or ad servers.
SOFT_TERMS = {
    "adult": 1.5,
    "sex": 1.5,
    "nude": 1.5,
    "escort": 1.5,
    "erotic": 1.5,
    "dating": 1.0,
    "webcam": 1.0,
    "girls": 0.5,
    "hot": 0.5,
    "x": 0.5,
    "bet": 1.5,
    "bets": 1.5,
    "betting": 1.5,
    "poker": 1.5,
    "jackpot": 1.5,
    "slots": 1.0,
    "lottery": 1.0,
    "bonus": 1.0,
    "win": 0.5,
    "free": 0.5,
    "pills": 1.5,
    "payday": 1.5,
    "pharmacy": 1.0,
    "replica": 1.0,
    "cheap": 1.0,
    "loans": 1.0,
    "torrent": 1.5,
    "crack": 1.5,
    "buy": 0.5,
    "download": 0.5,
    "spam": 1.5,
    "backlinks": 1.5,
    "ads": 1.5,
    "popup": 1.0,
    "farm": 0.5,
    "track": 0.5,
    "click": 0.5,
}


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks a URL that has any strict term, or at least ``min_soft`` distinct soft terms with a
    total weight of at least ``min_weight``."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft: int = 2
    min_weight: float = 2.0


class Rule(NamedTuple):
    """An allow or block rule that matches a path prefix on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


class TermMatcher:
    """Finds all terms in a URL in a single pass, ignoring matches adjacent to a letter."""

    def __init__(self, strict: Sequence[str], soft: Mapping[str, float]):
        self._strict = {term.lower() for term in strict}
        self._weights = {term.lower(): weight for term, weight in soft.items()}
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | self._weights.keys():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def terms(self, url: str) -> list[str]:
        if not len(self._automaton):
            return []
        text = f" {unquote(url).lower()} "
        return sorted(
            {
                term
                for end, term in self._automaton.iter(text, 1, len(text) - 1)
                if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
            }
        )

    def count(self, urls: pa.Array) -> tuple[list, ...]:
        matches = [self.terms(url) for url in urls.to_pylist()]
        soft_weights = [
            [self._weights[t] for t in terms if t not in self._strict]
            for terms in matches
        ]
        strict_counts = [
            len(terms) - len(weights) for terms, weights in zip(matches, soft_weights)
        ]
        return (
            matches,
            strict_counts,
            list(map(len, soft_weights)),
            list(map(sum, soft_weights)),
        )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")
    )
    match_exprs = [
        when(
            concat(lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted_rules
    ]
    return coalesce(*match_exprs, lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the blocklist match columns.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. The longest matching rule applies, with
    block rules winning ties. If no rule matches, the verdict comes from searching the whole
    percent-decoded, lowercased URL: ``terms`` lists the distinct matches, summarized by
    ``strict_hits``, ``soft_hits`` and ``soft_weight``. A null or empty URL has no matches and is
    allowed. Rows are classified independently.
    """
    strict, soft, min_soft, min_weight = astuple(vocabulary)
    matcher = WorkerSingleton(pages.sparkSession, TermMatcher, list(strict), dict(soft))
    url, url_pattern = sanitized_text(url_column), r"://([^/?#]*)([^?#]*)"
    host = regexp_extract(url, url_pattern, 1)
    parsed_df = pages.select(
        *columns_except(pages, "host", "path", "rule", "verdict"),
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )
    counts_df = append_computed_columns(
        parsed_df,
        url,
        lambda urls: matcher.get().count(urls),
        "terms array<string>, strict_hits int, soft_hits int, soft_weight double",
    )
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    meets_soft_threshold = (col("soft_hits") >= min_soft) & (
        col("soft_weight") >= min_weight
    )
    term_verdict = when(
        (col("strict_hits") > 0) | meets_soft_threshold, "block"
    ).otherwise("allow")
    return counts_df.withColumns(
        {"rule": rule[0], "verdict": coalesce(rule[1], term_verdict)}
    )
