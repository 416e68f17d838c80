"""Benchmark passages against a direct comparison of word windows."""

import random
import re

import numpy as np

from quantlake.llm.decontamination import FmIndex, Phrases, find_passages, remove_passages, search_texts, split_words, suffix_order

WORDS = ["a", "b", "c", "É", "Dd", "e1", "7"]


def direct(texts, items, width):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for text in texts:
        doc, hit, ids = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            for s in range(max(1, len(w) - width + 1) if w else 0):
                window = w[s : s + width]
                for p in range(len(doc) - len(window) + 1):
                    if doc[p : p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        ids.add(str(item_id))
        out.append((len(doc), len(hit), sorted(ids)))
    return out


def samples(seed, n):
    rng = random.Random(seed)
    return [rng.choice(" .\n") .join(rng.choice(WORDS) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_suffix_order_and_search():
    symbols = np.array([2, 1, 2, 1, 2, 0, 1, 2, 1, 0])
    tail = lambda i: [(-1, j) if s == 0 else (s, 0) for j, s in enumerate(symbols)][i:]
    assert suffix_order(symbols).tolist() == sorted(range(len(symbols)), key=tail)
    assert sorted(FmIndex(symbols, 3).search(Phrases([(0, "x y")], 2))[0].tolist()) == [1, 3, 6]


def test_equals_direct_comparison(spark):
    texts = [None, "", "a", *samples(1, 60)]
    items = [(1, "A b. c"), (2, "dd é"), (3, None), (4, "..."), (None, "7 7 7 7"), *((10 + i, t) for i, t in enumerate(samples(2, 12)))]
    want = direct(texts, items, 4)
    for shard in (1, 100, 10**6):
        counts, runs, found = search_texts(texts, Phrases(items, 4), shard)
        assert [(c, sum(b - a for a, b in r), sorted(f)) for c, r, f in zip(counts, runs, found)] == want
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (20, 10**6):
        got = {r.doc_id: (r.n_words, sum(x.last - x.first for x in r.runs), r["items"]) for r in find_passages(docs, bench, 4, block).collect()}
        assert [got[i] for i in range(len(texts))] == want


def test_removal_cuts_passages_only(spark):
    docs = spark.createDataFrame([(1, "Keep this. One TWO three, four! And this.", 5), (2, "clean", None), (3, None, 1)], "doc_id long, text string, n_chars long")
    bench = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    assert [tuple(r) for r in remove_passages(docs, bench).orderBy("doc_id").collect()] == [(1, "Keep this. ! And this.", 5), (2, "clean", None), (3, None, 1)]
    assert remove_passages(docs, bench.limit(0)).collect() == docs.collect()
    assert remove_passages(docs.limit(0), bench).count() == 0
    assert split_words("A_b\x80") == [b"a", "b\x80".encode()]


def test_overlapping_passages_of_different_blocks_are_cut_whole(spark):
    docs = spark.createDataFrame([(1, "x a b c d e f g h y"), (2, "p q a b c d r s")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e"), (2, "d e f g h"), (3, "a b c d"), (4, "p q r s")], "item_id long, text string").coalesce(1)
    for block in (1, 10**6):
        assert [r.text for r in remove_passages(docs, bench, 4, block).orderBy("doc_id").collect()] == ["x  y", "p q  r s"]
