"""Near-duplicate groups against comparing every pair of word-shingle sets."""

import random
import re

import pytest

from quantlake.llm import near_dedup
from quantlake.llm.graph import connected_components
from quantlake.llm.near_dedup import drop_near_copies, group_near_copies, shingle_sets


def shingles(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return sorted((i, len(sets[i]), root[i], root[i] == i) for i in sets)


def variants(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefÉ", k=4))
    texts = [None, "", " \n", "one", "One", "a b c d", "a b\tc  d", "a b c d e", "x " * 30, "x " * 40]
    for size in (20, 60, 200):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, size // 20)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
        texts += [" ".join(base[: size // 2] + [word() for _ in range(size // 2)]) for _ in range(5)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("part", [near_dedup.PART_SHINGLES, 700])
def test_equals_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", part)
    rows = variants(part)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component string")
    assert sorted(map(tuple, group_near_copies(docs).collect())) == expected(rows)


def test_shingle_sets_have_the_right_sizes(monkeypatch):
    rows = variants(5)
    for size in (10, 1 << 20):
        monkeypatch.setattr(near_dedup, "CHUNK_BYTES", size)
        assert [len(s) for s in shingle_sets([t for _, t in rows])] == [len(shingles(t)) for _, t in rows]


def test_drop_keeps_one_of_each_group(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(5, text, "x"), (2, text + " more", "y"), (7, None, None), (8, "", "z"), (9, "other", "z")], "doc_id long, text string, node string")
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == [2, 7, 8, 9]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40) if i % 10] + [(100, 200), (200, 100), (7, 7), (300, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: (i - 1) // 10 * 10 + 1 for i in range(1, 41)} | {100: 100, 200: 100, 300: 1}
