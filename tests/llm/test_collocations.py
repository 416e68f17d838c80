"""Collocations against a direct count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quantlake.llm import collocations
from quantlake.llm.collocations import find_collocations, text_parts

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inside = Counter()
        for p, n in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], n)
        scored = []
        for p, a in phrases.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, n int")
    return sorted(tuple(r) for r in find_collocations(docs, **options).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


def made_up_rows(seed, n=150):
    rng = random.Random(seed)
    words = ["a", "b", "C", "dd", "é", "É", "f", "g\x00", " ", "'h'", "i-j", "k"]
    rows = [(None, "xx"), ("", "xx"), ("  \t .", None), ("a", "yy")]
    for _ in range(n):
        text = []
        for _ in range(rng.randint(1, 30)):
            text += rng.choice([["new", "York", "city", "hall"], ["of", "the"], ["the", "a"], ["b"] * rng.randint(1, 6), [rng.choice(words)], [rng.choice(words)]])
            text.append(rng.choice(["", "", "", "", ".", ",", "\n"]))
        rows.append((rng.choice([" ", "\t", "  "]).join(text), rng.choice(["xx", "xx", "yy", None])))
    return rows + rows[10:30] * 3


@pytest.mark.parametrize("seed, top, block", [(1, 10, 1), (2, 25, 3), (3, 1000, 5), (4, 40, None)])
def test_equals_a_direct_count(spark, seed, top, block):
    rows = made_up_rows(seed)
    assert found(spark, rows, top=top, least=5, block=block) == expected(rows, top, 5)


def test_long_texts_are_cut_between_phrases():
    text = "ab cd. ef gh, ij kl mn op; qr"
    assert list(text_parts(text, 4)) == ["ab cd.", " ef gh,", " ij kl mn op;", " qr"]
    assert list(text_parts("ab cd ef", 4)) == ["ab cd ef"] and list(text_parts("")) == [""]


def test_long_text_and_a_full_filter(spark, monkeypatch):
    rows = [(" ".join(t or "" for t, _ in made_up_rows(5)), "xx"), *made_up_rows(6, 40)]
    monkeypatch.setattr(collocations, "FILTER_BITS", 16)
    assert found(spark, rows, top=20, least=5) == expected(rows, 20, 5)


def test_nothing_frequent(spark):
    assert found(spark, [("one two three", "xx"), (None, None)]) == []
    assert found(spark, []) == []
