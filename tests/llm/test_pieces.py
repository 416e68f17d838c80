"""Encoding and token counts against the SentencePiece library."""

import os
import random

import pytest
import sentencepiece

from quantlake.llm import piece_encoding, token_counts
from quantlake.llm.piece_encoding import PieceMatcher, decode, decode_documents, encode_documents, piece_bytes
from quantlake.llm.pieces import Pieces
from quantlake.llm.token_counts import count_document_tokens, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load(MODEL)


def texts():
    rng = random.Random(4)
    letters = "etaoinshrdlu  ETA.,\n\t'é日🙂▁\0<x0A>"
    odd = [None, "", " ", "  a", "a ", "\n", "\n\na\n", "hello world", "Hello  world\n\tfoo ", "▁x", "日本語 テキスト", "é" * 50, " " * 40, "aaaa" * 500, "int main(void) { return 0; }\n    // done", "un deux", "́x"]
    words = "the of internationalisation rethinking Erblesting ciónmente schlichheit qu'elle 12345 don't".split()
    return odd + ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(300)] + [" ".join(rng.choices(words, k=30)) for _ in range(50)]


def test_ids_and_texts_equal_the_library(pieces, monkeypatch):
    library, spelled = sentencepiece.SentencePieceProcessor(model_file=MODEL), piece_bytes(pieces)
    want = [library.encode(t or "") for t in texts()]
    for index, chunk in ((1 << 19, 1 << 22), (50, 200)):
        monkeypatch.setattr(piece_encoding, "INDEX_CHARS", index)
        monkeypatch.setattr(piece_encoding, "CHUNK_CHARS", chunk)
        monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
        got = [ids.tolist() for ids in PieceMatcher(pieces).encode(texts())]
        assert got == want
        assert count_tokens(texts(), pieces) == [len(ids) for ids in want]
    assert [decode(ids, spelled) for ids in want] == [(t or "").replace("▁", " ") for t in texts()]


def test_documents(spark):
    docs = spark.createDataFrame([(1, "Some text", 1), (1, "Some text", 1), (2, None, 2), (None, "", 3), (4, "word " * 40_000, 4)], "doc_id long, text string, ids int")
    encoded = encode_documents(docs, MODEL).collect()
    assert len(encoded) == 5 and all(r.restored for r in encoded)
    assert sorted(r.n_tokens for r in count_document_tokens(docs, MODEL).collect()) == sorted(len(r.ids) for r in encoded)
    assert encode_documents(docs.limit(0), MODEL).count() == count_document_tokens(docs.limit(0), MODEL).count() == 0


def test_ids_decode_to_the_documents(spark):
    docs = [(i, t) for i, t in enumerate(texts()) if "▁" not in (t or "")]
    encoded = encode_documents(spark.createDataFrame(docs, "doc_id long, text string"), MODEL)
    assert {r.doc_id: r.text for r in decode_documents(encoded, MODEL).collect()} == {i: t or "" for i, t in docs}
    odd = spark.createDataFrame([(1, None, "x"), (1, [], "x")], "doc_id long, ids array<int>, text string")
    assert [tuple(r) for r in decode_documents(odd, MODEL).collect()] == [(1, ""), (1, "")]
