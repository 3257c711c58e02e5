from __future__ import annotations

import random
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from ledgerlake.llm.queries import PIECE_MODEL, piece_round_trips, get_tokenizer_path
from ledgerlake.llm.workers import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import to_multiset


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture
def codec() -> PieceCodec:
    return PieceCodec(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())


def test_bpe_merges_match_sentencepiece(codec, library, monkeypatch):
    monkeypatch.setattr(WordCache, "MAX_BYTES", 50_000)
    rng = random.Random(1)
    fragments = [library.id_to_piece(rng.randrange(32_000)) for _ in range(300)]
    fragments += [*" \n\r\t\x00▁a=-.\U0001f9ff", "  ", "    "] * 20
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
        ]
        assert codec.encode(
            texts, add_end=False, check=False
        ).to_pylist() == library.encode(texts)


def test_encode_raises_on_sentencepiece_mismatch(codec, monkeypatch):
    monkeypatch.setattr(codec, "merge", lambda text: [5])
    with pytest.raises(ValueError, match="encodes otherwise"):
        codec.encode(["word"], add_end=True, check=True)


def test_encode_decode_round_trip(numbered, frame):
    model_path = get_tokenizer_path(PIECE_MODEL)
    for row in decode_pieces(
        encode_pieces(numbered(EDGE_CASE_TEXTS), model_path), model_path
    ).collect():
        assert row.decoded == (row.text or "").replace("▁", " ")
    ids_df = frame([(None,), ([],), ([None, 2],)], "ids array<int>")
    assert to_multiset(
        decode_pieces(ids_df, model_path).select("decoded")
    ) == to_multiset([("",)] * 3)


def test_digests_match_sentencepiece(spark, corpus_dir, library):
    expected = []
    for doc in pq.read_table(corpus_dir / "documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "", add_eos=True)
        texts = " ".join(map(str, ids)), library.decode(ids)
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert to_multiset(piece_round_trips(spark, str(corpus_dir))) == to_multiset(
        expected
    )
