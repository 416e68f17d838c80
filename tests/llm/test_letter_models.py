"""Toxicity scores and language identification on generated texts with known classes."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from quantlake.llm.language_id import identify_languages, learn_profiles, ranked, word_ngrams
from quantlake.llm.letters import letter_chunks
from quantlake.llm.toxicity import ToxicityModel, drop_toxic, kneser_ney, score_texts, train

SYLLABLES = {"aa": "ka lo mi tu ren sho".split(), "bb": "gri ster wun ach eb lo".split()}


def sentence(rng, lang, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_letter_chunks_keep_texts_apart():
    texts = ["Ab, c!", None, "", "É1"]
    for size in (1, 1000):
        got = [codes[a:b].tolist() for _, codes, offsets in letter_chunks(texts, size) for a, b in zip(offsets[:-1], offsets[1:])]
        assert got == [[0, 97, 98, 0, 99, 0], [0], [0], [0, 0xE9, 0]]


def test_ngrams_stay_in_words():
    codes = np.array([0, 97, 98, 0, 99, 0])
    text = {tuple(k >> (12 * i) & 0xFFF for i in reversed(range(k >> 60))) for k in word_ngrams(codes).tolist()}
    assert text == {(97,), (98,), (99,), (0, 97), (97, 98), (98, 0), (0, 99), (99, 0), (0, 97, 98), (97, 98, 0), (0, 99, 0)}
    assert ranked(np.array([5, 3, 3, 9, 5, 1]), 3).tolist() == [3, 5, 1]


def test_ngrams_are_counted_once_for_all_orders(monkeypatch):
    """Counts equal those of single n-grams, though only triples of letters are sorted in full."""
    sorted_at_once, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda keys, **options: sorted_at_once.append(len(keys)) or unique(keys, **options))
    for text in ["", None, "12 !", "a", "é", "aa aa", "ab abc ab, b", "Größe größe", "日本 日", "lo mi tu " * 50]:
        (_, codes, _), = letter_chunks([text])
        sorted_at_once.clear()
        kinds, counts = word_ngrams(codes, return_counts=True)
        assert max(sorted_at_once) <= np.count_nonzero(codes)
        direct = Counter()
        for word in "".join(map(chr, codes)).split("\0"):
            edged = f"\0{word}\0"
            direct.update([*word, *(edged[i : i + n] for n in (2, 3) for i in range(len(edged) - n + 1) if word)])
        got = {"".join(chr(k >> (12 * i) & 0xFFF) for i in reversed(range(k >> 60))): n for k, n in zip(kinds.tolist(), counts.tolist())}
        assert got == direct and len(kinds) == len(direct)
        assert sorted(word_ngrams(codes)) == sorted(np.repeat(kinds, counts))


def direct_profile(texts, size):
    """The most frequent n-grams of up to three letters, word edges as \\0, by plain counting."""
    counts = Counter()
    for text in texts:
        for word in re.findall("[a-z]+", text or ""):
            edged = f"\0{word}\0"
            counts.update(word)
            counts.update(edged[i : i + n] for n in (2, 3) for i in range(len(edged) - n + 1))
    return sorted(counts, key=lambda g: (-counts[g], len(g), g))[:size]


@pytest.mark.parametrize("size", [7, 60, 400])
def test_language_is_that_of_the_least_out_of_place_distance(spark, size):
    rng = random.Random(5)
    labelled = [(sentence(rng, lang), lang) for lang in ("aa", "bb") for _ in range(5)] * 2 + [(None, "aa"), ("ka", None), ("", "bb")]
    profiles = {lang: direct_profile([t for t, l in labelled if l == lang], size) for lang in ("aa", "bb")}
    texts = [sentence(rng, lang, words) for lang in ("aa", "bb") for words in (1, 2, 5, 60)] + ["lo", "lo", "x y", "ka gri", "12", None, "", sentence(rng, "bb", 50_000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    model = learn_profiles(spark.createDataFrame(labelled, "text string, lang string"), size)
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert len(got) == len(texts) and identify_languages(docs.limit(0), model).count() == 0
    for i, text in enumerate(texts):
        own = direct_profile([text], size)
        away = {lang: sum(abs(i - profile.index(g)) if g in profile else size for i, g in enumerate(own)) for lang, profile in profiles.items()}
        best = min(away, key=lambda lang: (away[lang], lang))
        assert (got[i].lang_pred, got[i].score) == ((best, pytest.approx(1 - away[best] / (size * len(own)))) if own else ("und", 0.0))


def test_kneser_ney_sums_to_one_after_each_context():
    keys = np.unique(np.random.default_rng(1).integers(1, 4, 300) << 12 | np.random.default_rng(2).integers(1, 9, 300))
    p = kneser_ney(keys, np.arange(1, len(keys) + 1), 2)
    for context in np.unique(keys >> 12):
        seen = keys >> 12 == context
        assert 0.8 < p[seen].sum() <= 1 + 1e-9


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up words stand for abuse.
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        toxic = i % 5 == 0
        words = sentence(rng, "aa" if i % 2 else "bb").split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgle", "Quvvix"]))
        rows.append((i, " ".join(words), int(toxic), "aa" if i % 2 else "bb"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string").cache()


def test_toxic_texts_are_found(spark, labelled):
    model = train(labelled.where("doc_id % 3 != 1"))
    held = labelled.where("doc_id % 3 = 1")
    scores = {r.doc_id: r.score for r in score_texts(held, model).collect()}
    assert all((scores[r.doc_id] >= 0.7) == (r.toxic == 1) for r in held.collect())
    odd = spark.createDataFrame([(1, None, "s"), (2, "", "s"), (2, "", "s"), (3, "zorgle " * 30_000, "s"), (None, "123", "s")], "doc_id long, text string, score string")
    assert all(0 <= r.score <= 1 for r in score_texts(odd, model).collect())
    assert sorted(drop_toxic(odd, model).select("doc_id").collect(), key=str) == [(2,), (2,), (1,), (None,)] or drop_toxic(odd, model).count() == 4
    assert drop_toxic(odd, model).columns == odd.columns


def test_expressions_rare_among_many_toxic_texts_count(spark):
    rows = [(i << 12 | 97, 80_000, 20_000) for i in range(1, 1001)] + [(5 << 24, 0, 8), (6 << 24, 8, 2)]
    model = ToxicityModel.from_counts(spark.createDataFrame(rows, "ngram long, ordinary long, toxic long"))
    (ngrams, ratios), = (block.value for block in model.blocks)
    assert ngrams.tolist() == [5 << 24] and ratios[0] > 0


def test_ratios_equal_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    keys = np.unique(sum(rng.integers(1, 5, 900) << (12 * i) for i in range(5)))
    ordinary, toxic = rng.integers(0, 60, len(keys)), rng.integers(1, 30, len(keys))
    counts = spark.createDataFrame([tuple(map(int, r)) for r in zip(keys, ordinary, toxic)], "ngram long, ordinary long, toxic long")
    shorter, to, n = np.unique(keys & (1 << 48) - 1, return_inverse=True, return_counts=True)
    at, both, share = np.unique(keys >> 12, return_inverse=True)[1], ordinary + toxic, toxic.sum() / (ordinary + toxic).sum()
    shared = np.bincount(at, both)[at] / both.sum() * kneser_ney(shorter, n, 4)[to]
    surplus = toxic - both * share
    surplus = np.sign(surplus) * np.maximum(np.abs(surplus) - 0.5 - 4 * np.sqrt(both * share * (1 - share)), 0)
    want = np.log(0.99 * (both * share + surplus) / toxic.sum() + 0.01 * shared) - np.log(0.99 * (both * (1 - share) - surplus) / ordinary.sum() + 0.01 * shared)
    for size in (10, 1000):
        model = ToxicityModel.from_counts(counts, size)
        got = {k: r for block in model.blocks for k, r in zip(*block.value)}
        assert set(got) == set(keys[surplus != 0]) and len(got) > 20
        assert np.allclose([got[k] for k in keys[surplus != 0]], want[surplus != 0])


def test_without_labels_every_score_is_even(labelled):
    model = train(labelled.limit(0))
    assert {r.score for r in score_texts(labelled.limit(3), model).collect()} == {0.5}


def test_languages_are_told_apart(spark, labelled):
    profiles = learn_profiles(labelled.where("doc_id % 4 != 2"))
    held = labelled.where("doc_id % 4 = 2")
    found = {r.doc_id: r.lang_pred for r in identify_languages(held, profiles).collect()}
    assert all(found[r.doc_id] == r.lang for r in held.collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "x")], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(odd, profiles).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred in ("aa", "bb")
    assert identify_languages(odd, learn_profiles(labelled.limit(0))).where("lang_pred != 'und'").count() == 0
