"""The quality rules against direct counts, and the classifier on labelled texts held out."""

import gc
import random
import re
from collections import Counter

import numpy as np
import pytest

from quantlake.llm import quality
from quantlake.llm.collocations import Words

SPACE = " \t\n\v\f\r"


def direct_measures(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def made_up_texts(seed):
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "a", "é ü b\x1fc", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "a " * 17, "x\nx\n x\n\n\nx", "#*$ %&|\n<>", "w" * 5000]
    for _ in range(150):
        texts.append("".join(rng.choice(["a", "bb", "𝒳", "#1", "long-word"]) + rng.choice([" ", " ", "\n", "\r\n", "  "]) for _ in range(rng.randint(1, 60))))
    return texts + texts[:20]


def test_measures_equal_direct_counts():
    texts = made_up_texts(1)
    for size in (1, 200, 1 << 20):
        got = []
        for chunk in quality.text_chunks(texts, size):
            got += zip(*chunk.measures().values())
        assert got == [direct_measures(t) for t in texts]


def test_sums_equal_vectors():
    chunk = quality.TextChunk(made_up_texts(2))
    weights = np.random.default_rng(1).normal(size=1 << quality.BITS)
    direct = [sum(v * weights[p] for p, v in zip(*vector)) for vector in chunk.vectors()]
    assert np.allclose(chunk.sums(weights), direct)
    alone = [quality.TextChunk([t]).sums(weights)[0] for t in chunk.texts]
    assert np.allclose(alone, direct)


def test_odd_rows_and_labels(spark):
    texts = made_up_texts(3)
    docs = spark.createDataFrame([(i, t, 1.0, True) for i, t in enumerate(texts)], "doc_id long, text string, probability double, kept boolean")
    labelled = lambda labels: docs.select("doc_id", "text").join(spark.createDataFrame(labels, "doc_id long, quality int"), "doc_id", "left")
    for labels, keeps in (([], True), ([(20, 0), (21, 0)], False), ([(20, 1)], True), ([(20, None)], True)):
        rows = quality.judge_texts(docs, quality.train(labelled(labels))).collect()
        assert len(rows) == len(texts)
        for row in rows:
            n_words, repeated = direct_measures(texts[row.doc_id])[::4]
            assert row.base_failed == (n_words < 20 or 100 * repeated > 30 * n_words)
            assert row.kept == (keeps and not row.base_failed)
    assert quality.judge_texts(docs.limit(0), quality.train(labelled([]))).count() == 0


def test_few_tasks_train_however_many_files_hold_the_sample(spark, monkeypatch):
    """Each training task shuffles an array as large as the weights at every step."""
    tasks, fit = [], quality.LogisticRegression.fit
    monkeypatch.setattr(quality.LogisticRegression, "fit", lambda self, df: tasks.append(df.rdd.getNumPartitions()) or fit(self, df))
    texts = spark.createDataFrame([(i, f"{'good' if i % 2 else 'poor'} text number {i}", i % 2) for i in range(200)], "doc_id long, text string, quality int")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        model = quality.train(texts)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks[0] <= 5
    good, poor = model.probabilities(quality.TextChunk(["good text number 1", "poor text number 1"]))
    assert good > 0.5 > poor


@pytest.mark.parametrize("folder, least", [("sf0.01", 0.9), ("sf0.1", 0.97)])
def test_labels_held_out(spark, data_root, folder, least):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/{folder}/labels.parquet").where("quality is not null")
    labelled = docs.join(labels, "doc_id").select("doc_id", "text", "quality")
    model = quality.train(labelled.where("doc_id % 3 != 0"))
    rows = quality.judge_texts(labelled, model).join(labels, "doc_id").where("doc_id % 3 = 0 and not base_failed").select("quality", "probability", "kept").collect()
    good = [r.kept for r in rows if r.quality]
    poor = [not r.kept for r in rows if not r.quality]
    assert np.mean(good) >= least
    assert np.mean(poor) >= 0.8
    assert abs(np.mean([r.probability for r in rows]) - len(good) / len(rows)) < 0.05


@pytest.mark.parametrize("read", [lambda texts: quality.TextChunk(texts), lambda texts: Words("en", texts)])
def test_words_leave_memory_with_their_texts(read):
    gc.collect()
    gc.disable()
    try:
        read(["some words and some more"])
        assert gc.collect() == 0
    finally:
        gc.enable()
