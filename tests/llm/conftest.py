from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose

# These URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/no-scheme-casino",
    "http://",
    "http://example.org",
    "http://example.org?next=/es/",
    "HTTPS://WWW.Example.ORG/es/1#top",
    "http://example.org/ES/1",
    "http://notexample.org/es/1",
    "http://example.org/en/17",
    "http://casino.example.com/fr/1",
    "http://example.com:8080/de/1",
    "http://ÉCOLE.example.net/go?to=http://example.org/",
    "http://cheap-pills.example.net/a\nb",
]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(1)
    original = prose(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        original,
        original.upper(),
        f"{original} and a little more",
    ]
    ids = rng.sample(range(-50, 50), len(texts))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": rng.choices([None, "en", "fr"], k=len(ids)),
            "source": rng.choices([None, "web"], k=len(ids)),
        },
        "labels": {
            "doc_id": [*ids, 99],
            "toxic": rng.choices([None, 0, 0, 1], k=len(ids) + 1),
        },
        "pages": {"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return output_dir


@pytest.fixture(params=["sample_dir", "odd_dir"])
def corpus_dir(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture
def numbered(frame):
    """Return a factory that builds a DataFrame from texts, using each index as ``doc_id``."""
    return lambda texts: frame(enumerate(texts), "doc_id bigint, text string")
