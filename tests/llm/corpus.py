"""Small test corpora. All texts and addresses are synthetic."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import duckdb

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "a b c d",
    "A  b\nc\td",
    "a b c d e",
    "12 345 ?!",
    "École ÉCOLE école İstanbul ΟΔΟΣ straße e\N{COMBINING ACUTE ACCENT}. İ! ≮",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}em\x1cunit\x85next\N{LINE SEPARATOR}line",
    "nul\x00inside \x01\x01 \U0001f600\U0001f600 漢字かな交じり文 � \U000e0001\U000e0002",
    "  leading, trailing and" + " " * 37 + "wide  ",
    "▁marked ▁▁text▁ <s> </s> <unk> <0x41> ##ing",
    "it's <|endoftext|> Word<|startoftext|>Word, <|ENDOFTEXT|> we'LL see's.",
    "same line\nsame line\n\n \nsame line\r\n \nother # * $ % & | < > line",
    "again " * 12,
    "x" * 30_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def prose(rng: random.Random, num_words: int, alphabet: str = "aeioulmnrst") -> str:
    """Generate random words, about 10% of which end with a period."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8)))
        + rng.choice([""] * 9 + ["."])
        for _ in range(num_words)
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages"):
        connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    return connection
