"""The text queries over the stored tables, against plain Python over the same rows."""

import hashlib
import os
import re

import pytest

from quantlake.llm import queries

KINDS = {
    "assign": r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}
LEAST = {"assign": 12, "access": 18, "hex": 16}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_spans(spark, folder):
    got = {r.doc_id: r for r in queries.secret_spans(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(got) == len(docs)
    for doc in docs:
        found = []
        for order, (kind, pattern) in enumerate(KINDS.items()):
            hits = [m for m in re.finditer(pattern, doc.text or "") if len(m[m.re.groups]) >= LEAST[kind]]
            assert got[doc.doc_id][f"n_{kind}"] == len(hits)
            found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in hits]
        spans = [s for _, _, s in sorted(found)]
        assert got[doc.doc_id].base_sha256 == digest(",".join(spans))
        assert set(spans) <= set(got[doc.doc_id].spans.split(",")) | {""}


def test_exact_copies(spark, folder):
    docs = {r.doc_id: re.sub("[ \t-\r]+", " ", r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    first = {}
    for i in sorted(docs):
        first.setdefault(docs[i], i)
    got = {r.doc_id: (r.keep_id, r.kept, r.text_sha256) for r in queries.exact_copies(spark, folder).collect()}
    assert got == {i: (first[t], first[t] == i, digest(t)) for i, t in docs.items()}


@pytest.mark.parametrize("query, table", [
    (queries.benchmark_overlap, "documents"), (queries.toxicity_scores, "documents"), (queries.document_languages, "documents"), (queries.near_copies, "documents"),
    (queries.repeated_passages_removed, "documents"), (queries.page_texts, "pages"), (queries.piece_ids, "documents"), (queries.document_token_counts, "documents"),
    (queries.document_quality, "documents"), (queries.token_correspondence, "documents"),
])
def test_every_row_has_a_result(spark, folder, query, table):
    rows = query(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/{table}.parquet").count()
    assert all(r.restored for r in rows if "restored" in r)
