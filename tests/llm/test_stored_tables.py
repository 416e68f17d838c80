"""Overlap, near copies and repeated passages of whole tables, against direct computations."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quantlake.llm import queries


@pytest.fixture(params=["sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def windows(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def test_benchmark_overlap(spark, folder):
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text))
    owners = defaultdict(set)
    for item in table(spark, folder, "benchmark"):
        found = words(item.text)
        for window in windows(found, min(10, len(found))) if found else []:
            owners[window].add(str(item.item_id))
    want = []
    for doc in table(spark, folder, "documents"):
        found, hit, items = words(doc.text), set(), set()
        for size in {len(w) for w in owners}:
            for at, window in enumerate(windows(found, size)):
                if window in owners:
                    hit.update(range(at, at + size))
                    items |= owners[window]
        want.append((doc.doc_id, len(found), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert Counter(want) == Counter(map(tuple, queries.benchmark_overlap(spark, folder).select(*columns).collect()))


def test_near_copies(spark, folder):
    shingles, having = {}, defaultdict(list)
    for doc in table(spark, folder, "documents"):
        words = re.findall("[^ \t-\r]+", lowered(doc.text))
        shingles[doc.doc_id] = frozenset(windows(words, min(5, len(words)))) if words else frozenset()
    for kind in set(shingles.values()):
        for shingle in kind:
            having[shingle].append(kind)
    first = {}
    for i in sorted(shingles):
        first.setdefault(shingles[i], i)
    label = dict(first)

    def root(kind):
        while first[kind] != label[kind]:
            kind = shingles[label[kind]]
        return kind

    for kind in first:
        for other, shared in Counter(k for s in kind for k in having[s]).items():
            if 100 * shared >= 75 * (len(kind) + len(other) - shared):
                low, high = sorted((root(kind), root(other)), key=first.__getitem__)
                label[high] = first[low]
    want = {(i, len(s), c, c == i) for i, s in shingles.items() for c in [first[root(s)] if s else i]}
    assert want == {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in queries.near_copies(spark, folder).collect()}


def test_repeated_passages(spark, folder):
    docs = [(r.doc_id, (r.text or "").encode()) for r in table(spark, folder, "documents")]
    starts = [max(0, len(data) - 199) for _, data in docs]
    strings = np.fromiter((hash(data[i : i + 200]) for (_, data), n in zip(docs, starts) for i in range(n)), np.int64, sum(starts))
    kinds, times = np.unique(strings, return_inverse=True, return_counts=True)[1:]
    want = []
    for (doc_id, data), again in zip(docs, np.split(times[kinds] > 1, np.cumsum(starts)[:-1])):
        edges = np.zeros(len(data) + 1, np.int64)
        np.add.at(edges, np.flatnonzero(again), 1)
        np.add.at(edges, np.flatnonzero(again) + 200, -1)
        gone = np.cumsum(edges[:-1]) > 0
        spans = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert Counter(want) == Counter(map(tuple, queries.repeated_passages_removed(spark, folder).select(*columns).collect()))
