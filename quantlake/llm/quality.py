"""Text quality: plain rules, then a classifier learned from labelled texts.

Texts that are very short or mostly repeat themselves fail at once. The others are judged by a
logistic regression over hashed n-grams of words and of characters, each as a share of its kind,
so that long and short texts compare. Its scores are calibrated on labelled texts it hasn't
learned from and then mean probabilities, to which one fixed threshold applies.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quantlake.llm.rows import map_batches
from quantlake.session import ship_package
from quantlake.sources.staging import stage

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
KEEP_AT = 0.5
#: The classifier learns from about this many labelled texts, chosen by a hash of their ids.
SAMPLE_ROWS = 10_000
#: Bits of the hash of an n-gram. Words have the lower half of the features, characters the upper.
BITS = 16
CHUNK_CHARS = 1 << 18
#: The sample is bounded, so a few tasks hold it, however many read the texts.
SAMPLE_TASKS = 12
#: At every training step each task shuffles an array as large as the weights. From six tasks on,
#: Spark adds these up in two rounds and shuffles the sums of the first as well.
TRAINING_TASKS = 5
REPEATED_WINDOW = 8
FEATURES = "label double, calibrates boolean, places array<int>, values array<double>"

_SYMBOLS = np.array([ord(c) for c in "#*$%&|<>"])
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bucket(hashes: np.ndarray, half: int) -> np.ndarray:
    return ((hashes * _MIX) >> np.uint64(65 - BITS)).astype(np.int32) + np.int32(half << (BITS - 1))


class TextChunk:
    """Words and characters of some texts as arrays; null texts count as empty."""

    def __init__(self, texts: list[str | None]) -> None:
        self.texts = [t or "" for t in texts]
        words = [t.encode().split() for t in self.texts]
        self.n_words = np.array([len(w) for w in words], np.int64)
        self.word_text = np.repeat(np.arange(len(texts)), self.n_words)
        # Numbers from a counter: a reference of the table to itself would keep all words in memory for long.
        index: dict[bytes, int] = defaultdict(count().__next__)
        self.words = np.fromiter((index[w] for text in words for w in text), np.int64, len(self.word_text))
        self.hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in index], np.uint64)[self.words]
        self.chars = np.frombuffer("".join(self.texts).encode("utf-32-le"), np.uint32)
        self.n_chars = np.array([len(t) for t in self.texts], np.int64)
        self.char_text = np.repeat(np.arange(len(texts), dtype=np.int32), self.n_chars)

    def _per_text(self, owners: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owners, weights, len(self.texts))

    def repeated_words(self) -> np.ndarray:
        """For each text the number of words in windows that occur in it more than once."""
        size = REPEATED_WINDOW
        starts = np.flatnonzero(self.word_text[: 1 - size] == self.word_text[size - 1 :]) if len(self.words) >= size else np.zeros(0, np.int64)
        keys = self.word_text[starts].astype(np.uint64)
        for i in range(size):
            keys = (keys ^ (keys >> np.uint64(31))) * _MIX + self.hashes[starts + i]
        order = np.argsort(keys, kind="stable")
        same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        left, right = starts[order[same]], starts[order[same + 1]]
        change = np.zeros(len(self.words) + 1, np.int64)
        repeated = np.unique(np.concatenate([left, right]))
        change[repeated] += 1
        change[repeated + size] -= 1
        return self._per_text(self.word_text[np.cumsum(change[:-1]) > 0])

    def measures(self) -> dict[str, list[int]]:
        """The figures that the plain rules use, and others that describe a text."""
        space = (self.chars == 32) | ((self.chars >= 9) & (self.chars <= 13))
        lines = [[line for line in t.split("\n") if line.strip(" \t\v\f\r")] for t in self.texts]
        return {
            "n_words": self.n_words.tolist(),
            "word_chars": self._per_text(self.char_text[~space]).tolist(),
            "n_symbols": self._per_text(self.char_text[np.isin(self.chars, _SYMBOLS)]).tolist(),
            "n_dup_lines": [len(found) - len(set(found)) for found in lines],
            "n_repeat_words": self.repeated_words().tolist(),
        }

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text and feature of each n-gram, and the weight that all of a text's have: words and pairs,
        then three and, apart from them to save memory, four characters. The weights of words and
        those of characters each sum to one for a text that has any."""
        pair = self.word_text[:-1] == self.word_text[1:]
        owners = np.concatenate([self.word_text, self.word_text[1:][pair]])
        yield owners, _bucket(np.concatenate([self.hashes, (self.hashes[:-1] * _MIX + self.hashes[1:])[pair]]), 0), 1 / np.maximum(self._per_text(owners), 1)
        share = 1 / np.maximum(np.maximum(self.n_chars - 2, 0) + np.maximum(self.n_chars - 3, 0), 1)
        for size in (3, 4):
            whole = self.char_text[: 1 - size] == self.char_text[size - 1 :]
            hashes = np.full(max(0, len(self.chars) - size + 1), size, np.uint64)
            for i in range(size):
                hashes *= np.uint64(0x110001)
                hashes += self.chars[i : i + len(hashes)]
            yield self.char_text[size - 1 :][whole[: len(hashes)]], _bucket(hashes[whole[: len(hashes)]], 1), share

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """For each text the sum of its features times ``weights``."""
        return sum(self._per_text(owners, weights[features]) * share for owners, features, share in self.ngrams())

    def vectors(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The features of each text: places in order, and values."""
        found = [(owners.astype(np.int64) << BITS | features, share[owners]) for owners, features, share in self.ngrams()]
        keys, shares = (np.concatenate(parts) for parts in zip(*found))
        keys, at = np.unique(keys, return_inverse=True)
        values = np.bincount(at, shares, len(keys))
        edges = np.searchsorted(keys, np.arange(len(self.texts) + 1) << BITS)
        for start, end in zip(edges[:-1], edges[1:]):
            yield keys[start:end] & ((1 << BITS) - 1), values[start:end]


def text_chunks(texts: list[str | None], size: int = CHUNK_CHARS) -> Iterator[TextChunk]:
    """``texts`` in order, in chunks of about ``size`` characters; texts stay whole."""
    part, total = [], 0
    for text in texts:
        part.append(text)
        total += len(text or "")
        if total >= size:
            yield TextChunk(part)
            part, total = [], 0
    if part:
        yield TextChunk(part)


@dataclass
class QualityModel:
    """Weights of the features, and the line that turns their sum into calibrated log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def probabilities(self, chunk: TextChunk) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * chunk.sums(self.weights) + self.offset, -30, 30)))


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``quality`` 1 or 0); rows without a label or
    text are ignored. A fifth of the sample calibrates. Where one label is missing, every text is
    taken to be of the other quality; without any labels, to be good."""
    known = labelled.where("quality is not null and text is not null").select("doc_id", "text", F.col("quality").cast("double").alias("label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = known.where(place < int(share * 1_000_000)).withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0)

    target = to_arrow_schema(StructType.fromDDL(FEATURES))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for chunk in text_chunks(batch.column("text").to_pylist()):
                part = batch.slice(start, len(chunk.texts))
                places, values = zip(*chunk.vectors())
                yield pa.RecordBatch.from_pydict({"label": part.column("label"), "calibrates": part.column("calibrates"), "places": places, "values": values}, schema=target)
                start += len(chunk.texts)

    vector = F.udf(lambda places, values: Vectors.sparse(1 << BITS, places, values), VectorUDT())
    ship_package(labelled.sparkSession)
    encoded = stage(sample.select("text", "label", "calibrates").repartition(SAMPLE_TASKS).mapInArrow(features, FEATURES), "quality-features")
    rows = encoded.select("label", "calibrates", vector("places", "values").alias("features"))
    learned = rows.where("not calibrates").coalesce(TRAINING_TASKS)
    kinds = [r.label for r in encoded.where("not calibrates").select("label").distinct().collect()]
    if len(kinds) < 2:
        return QualityModel(np.zeros(1 << BITS), 0.0, -30.0 if kinds == [0.0] else 30.0)
    model = LogisticRegression(maxIter=40, regParam=0.01).fit(learned)
    weights = model.coefficients.toArray()
    if encoded.where("calibrates").select("label").distinct().count() < 2:
        return QualityModel(weights, 1.0, model.intercept)
    margin = F.udf(lambda places, values: Vectors.dense([float(np.dot(weights[places], values))]), VectorUDT())
    line = LogisticRegression(regParam=0.001).fit(encoded.where("calibrates").select("label", margin("places", "values").alias("features")))
    return QualityModel(weights, float(line.coefficients[0]), line.intercept)


def judge_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, the measures of the rules, ``base_failed``, ``probability`` and ``kept`` for
    every row of ``docs`` (``doc_id``, ``text``). Null texts have no words and fail."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = defaultdict(list)
        for chunk in text_chunks(rows["text"]):
            for name, values in chunk.measures().items():
                out[name] += values
            out["probability"] += shared.value.probabilities(chunk).tolist()
        return {"doc_id": rows["doc_id"], **out}

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{n} long' for n in names)}, probability double"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return map_batches(docs.select("doc_id", "text"), work, schema).select(
        "doc_id", *names, failed.alias("base_failed"), "probability", (~failed & (F.col("probability") >= KEEP_AT)).alias("kept"),
    )
