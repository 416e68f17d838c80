"""Toxicity scores from two Kneser-Ney language models over short letter sequences.

One model is conditioned on texts labelled toxic, the other on ordinary ones. Each counts
the texts that use a five-letter sequence, and discounts what chance explains: a sequence
counts for a class only as far as it is more, or less, common there than in both together.
The discounted share goes to a distribution that both classes back off to, made from the
number of contexts in which shorter sequences occur. So expressions too rare to tell the
classes apart add next to nothing, however many a long text has of them. A text's evidence
is the difference of its two log-likelihoods per letter, which doesn't depend on its length.

The evidence becomes a probability by a logistic curve, fitted to labelled texts that the
counts don't include.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.llm.letters import BITS, letter_chunks, ngram_keys
from quantlake.llm.rows import filter_by_text, map_batches
from quantlake.sources.staging import stage

ORDER = 5
DISCOUNT = 0.75
#: Standard deviations by which a count must differ between the classes to matter.
CHANCE = 4.0
#: Share of either model that comes from the common distribution.
BACKOFF = 0.01
#: Sequences that are gathered and broadcast at a time; a model has as many blocks as it needs.
BLOCK_NGRAMS = 1 << 20
#: Width of the classes of evidence in which labelled texts are counted for the curve.
EVIDENCE_STEP = 0.001
REJECT_AT = 0.7


def kneser_ney(keys: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Probability of the last symbol of each distinct n-gram after the others, interpolated
    with shorter n-grams counted by the number of symbols they follow."""
    at = np.unique(keys >> BITS, return_inverse=True)[1]
    total, kinds = np.bincount(at, counts)[at], np.bincount(at)[at]
    if order == 1:
        lower = np.full(len(keys), 1 / max(1, len(keys)))
    else:
        shorter, to, extensions = np.unique(keys & ((1 << BITS * (order - 1)) - 1), return_inverse=True, return_counts=True)
        lower = kneser_ney(shorter, extensions, order - 1)[to]
    return (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds * lower) / total


def last_symbol_shares(ngrams: DataFrame, order: int) -> DataFrame:
    """``ngram, p``: what ``kneser_ney`` gives for ``ngrams`` (``ngram``, ``n``), for any number
    of them. Only pairs of symbols, whose number the alphabet bounds, leave the cluster."""
    if order <= 2:
        found = ngrams.toArrow()
        keys, counts = (found[c].to_numpy().astype(np.int64) for c in ("ngram", "n"))
        return ngrams.sparkSession.createDataFrame(pa.table({"ngram": keys, "p": kneser_ney(keys, counts, order) if len(keys) else np.zeros(0)}))
    shorter = _without_first(order)
    lower = last_symbol_shares(ngrams.groupBy(shorter.alias("ngram")).agg(F.count(F.lit(1)).alias("n")), order - 1)
    context = Window.partitionBy(F.shiftright("ngram", BITS))
    counted = ngrams.select("ngram", "n", F.sum("n").over(context).alias("total"), F.count(F.lit(1)).over(context).alias("kinds"), shorter.alias("shorter"))
    p = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * F.col("lower")) / F.col("total")
    return counted.join(lower.select(F.col("ngram").alias("shorter"), F.col("p").alias("lower")), "shorter").select("ngram", p.alias("p"))


def _without_first(order: int) -> Column:
    return F.col("ngram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))


def likelihood_ratios(counts: DataFrame, ordinary: int, toxic: int) -> DataFrame:
    """``ngram, ratio``: the log-likelihood ratio of every sequence in ``counts`` (``ngram``,
    ``ordinary``, ``toxic``) whose counts differ by more than chance explains. All others have
    a ratio of 0. ``ordinary`` and ``toxic`` are the sums of the counts."""
    share, both = toxic / (ordinary + toxic), F.col("ordinary") + F.col("toxic")
    surplus = F.col("toxic") - both * share
    chance = 0.5 + CHANCE * F.sqrt(both * (share * (1 - share)))
    context = F.sum(both).over(Window.partitionBy(F.shiftright("ngram", BITS)))
    telling = counts.select("ngram", both.alias("both"), context.alias("context"), (F.signum(surplus) * (F.abs(surplus) - chance)).alias("surplus"), (F.abs(surplus) > chance).alias("telling")).where("telling")
    shorter = last_symbol_shares(counts.groupBy(_without_first(ORDER).alias("ngram")).agg(F.count(F.lit(1)).alias("n")), ORDER - 1)
    shared = BACKOFF * F.col("context") / (ordinary + toxic) * F.col("p")
    log = lambda part, sign, total: F.log((1 - BACKOFF) * (F.col("both") * part + sign * F.col("surplus")) / total + shared)
    joined = telling.withColumn("shorter", _without_first(ORDER)).join(shorter.select(F.col("ngram").alias("shorter"), "p"), "shorter")
    return joined.select("ngram", (log(share, 1, toxic) - log(1 - share, -1, ordinary)).alias("ratio"))


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of letter sequences, in broadcast blocks; all others have none."""

    blocks: list[Broadcast] = field(default_factory=list)
    slope: float = 0.0
    offset: float = 0.0

    @classmethod
    def from_counts(cls, counts: DataFrame, block_ngrams: int = BLOCK_NGRAMS) -> ToxicityModel:
        ordinary, toxic = counts.agg(F.coalesce(F.sum("ordinary"), F.lit(0)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        if not ordinary or not toxic:
            return cls()
        ratios, model = stage(likelihood_ratios(counts, ordinary, toxic), "letter-ratios"), cls()
        number = -(-ratios.count() // block_ngrams)
        for i in range(number):
            block = ratios.where(F.pmod(F.xxhash64("ngram"), F.lit(number)) == i).toArrow()
            model.blocks.append(counts.sparkSession.sparkContext.broadcast((pd.Index(block["ngram"].to_numpy()), block["ratio"].to_numpy())))
        return model

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Mean log-likelihood ratio per symbol of each text; 0 for a text without letters."""
        out = np.zeros(len(texts))
        if not self.blocks:
            return out
        for first, codes, offsets in letter_chunks(texts):
            keys = ngram_keys(codes, ORDER)
            ratio = np.zeros(len(keys))
            for ngrams, ratios in (block.value for block in self.blocks):
                found = ngrams.get_indexer(keys)
                ratio += np.where(found < 0, 0.0, ratios[found]) if len(ratios) else 0.0
            ratio[offsets[:-1]] = 0.0
            sums, sizes = np.add.reduceat(ratio, offsets[:-1]), np.diff(offsets) - 1
            out[first : first + len(sums)] = np.where(sizes > 1, sums / np.maximum(sizes, 1), 0.0)
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of being toxic, by text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.offset, -30, 30)))


def fit_curve(evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve with the highest weighted likelihood, by
    Newton's method with a slight pull of the slope towards 0."""
    scale = max(float(np.sqrt(np.average(evidence**2, weights=weights))), 1e-9) if len(evidence) else 1.0
    x, beta = np.column_stack([evidence / scale, np.ones(len(evidence))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (labels - p)) - np.array([0.01, 0.001]) * beta
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.diag([0.01, 0.001]), gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return beta[0] / scale, beta[1]


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit a model to ``labelled`` (``text``, ``toxic`` 0 or 1).

    Three quarters of the texts, drawn by a hash of the text so that copies stay together,
    are counted; the rest fit the curve. Null texts count as empty, rows without a label are
    ignored. Without labelled texts every score is 0.5.
    """
    rows = stage(labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")), "labelled-texts")
    held = F.pmod(F.xxhash64("text"), F.lit(4)) == 0

    def count(rows: dict[str, list]) -> dict[str, list]:
        found = {"ngram": [], "ordinary": [], "toxic": []}
        for label in (0, 1):
            for _, codes, offsets in letter_chunks([t for t, toxic in zip(rows["text"], rows["toxic"]) if toxic == label]):
                keys = ngram_keys(codes, ORDER)
                keys[offsets[:-1]] = 0
                used = np.concatenate([np.unique(keys[a:b]) for a, b in zip(offsets[:-1], offsets[1:])])
                kinds, counts = np.unique(used[used > 0], return_counts=True)
                found["ngram"].append(kinds)
                found["toxic" if label else "ordinary"].append(counts)
                found["ordinary" if label else "toxic"].append(np.zeros_like(counts))
        return {k: np.concatenate(v) if v else [] for k, v in found.items()}

    counts = stage(map_batches(rows.where(~held), count, "ngram long, ordinary long, toxic long").groupBy("ngram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "letter-counts")
    model = ToxicityModel.from_counts(counts)

    measured = map_batches(rows.where(held), lambda r: {"evidence": model.evidence(r["text"]), "toxic": r["toxic"]}, "evidence double, toxic int")
    classes = measured.groupBy(F.round(F.col("evidence") / EVIDENCE_STEP).alias("class"), "toxic").count().toPandas()
    model.slope, model.offset = fit_curve(classes["class"].to_numpy(float) * EVIDENCE_STEP, classes["toxic"].to_numpy(float), classes["count"].to_numpy(float))
    return model


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row of ``docs``; a null text counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), lambda r: {"doc_id": r["doc_id"], "score": model.score(r["text"])}, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_AT) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns unchanged."""
    return filter_by_text(docs, lambda texts: model.score(texts) < threshold)
