"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams of a language, or of a document, by rank.
A document is in the language whose profile is nearest: the sum, over the document's
n-grams, of how far each is out of place, with the profile's length for one it lacks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.llm.letters import BITS, letter_chunks, ngram_keys
from quantlake.llm.rows import map_batches

LETTER = (1 << BITS) - 1
PROFILE_SIZE = 400
UNKNOWN = "und"


def word_ngrams(codes: np.ndarray, return_counts: bool = False) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """The n-grams of each word with its edges, tagged by their order. With ``return_counts`` each
    comes once, beside the number of its occurrences. ``codes`` begin and end with 0.

    Every letter is the middle of one triple. Only triples are counted letter by letter; letters
    and pairs are part of them, so their counts are sums over the few distinct triples.
    """
    triples, counts = np.unique(ngram_keys(codes, 3)[2:][codes[1:-1] > 0], return_counts=True)
    letters, at_end = triples >> BITS & LETTER, triples & LETTER == 0
    n_letters, n_last = np.bincount(letters, counts), np.bincount(letters[at_end], counts[at_end])
    singles, last = np.flatnonzero(n_letters), np.flatnonzero(n_last)
    pairs, starts = np.unique(triples >> BITS, return_index=True)  # in the order of the triples
    kinds = np.concatenate([singles | 1 << 60, pairs | 2 << 60, last << BITS | 2 << 60, triples | 3 << 60])
    counts = np.concatenate([n_letters[singles], np.add.reduceat(counts, starts), n_last[last], counts]).astype(np.int64)
    return (kinds, counts) if return_counts else np.repeat(kinds, counts)


def ranked(keys: np.ndarray, size: int, counts: np.ndarray | None = None) -> np.ndarray:
    """The ``size`` most frequent keys, most frequent first; ties by key. ``counts`` are the
    occurrences of ``keys`` if these are distinct."""
    if counts is None:
        keys, counts = np.unique(keys, return_counts=True)
    if len(keys) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        keys, counts = keys[counts >= least], counts[counts >= least]
    return keys[np.lexsort((keys, -counts))[:size]]


@dataclass
class LanguageProfiles:
    """Ranks of n-grams by language: ``ranks[i, k]`` is the place of ``ngrams[i]`` in language k."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int = PROFILE_SIZE

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text. The score is 1 less the mean displacement of the
        text's n-grams as a share of the profile's length. Texts without letters are unknown."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        # A row for each language, and last a column for n-grams that no profile has. What a
        # language lacks is so far away that it counts as the profile's length.
        places = np.where(self.ranks < 0, 2 * self.size, self.ranks)
        places = np.append(places.T, np.full((len(self.languages), 1), 2 * self.size), axis=1)
        for first, codes, offsets in letter_chunks(texts):
            for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:]), first):
                kinds, counts = word_ngrams(codes[start:end], return_counts=True)
                top = ranked(kinds, self.size, counts)
                if not len(top) or not self.languages:
                    continue
                at = np.minimum(np.searchsorted(self.ngrams, top), len(self.ngrams) - 1)
                at[self.ngrams[at] != top] = len(self.ngrams)
                away = np.minimum(np.abs(places[:, at] - np.arange(len(top))), self.size)
                distance = away.sum(axis=1) / (self.size * len(top))
                best = int(distance.argmin())
                names[i], scores[i] = self.languages[best], float(1 - distance[best])
        return names, scores


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Profiles from all texts of ``labelled`` (``text``, ``lang``); rows without either are
    ignored. Ties in frequency go by the n-gram, so the result doesn't depend on row order."""

    def count(rows: dict[str, list]) -> dict[str, list]:
        out = {"lang": [], "ngram": [], "n": []}
        for lang in sorted(set(rows["lang"])):
            for _, codes, _ in letter_chunks([t for t, l in zip(rows["text"], rows["lang"]) if l == lang]):
                kinds, counts = word_ngrams(codes, return_counts=True)
                out["lang"] += [lang] * len(kinds)
                out["ngram"] += kinds.tolist()
                out["n"] += counts.tolist()
        return out

    counts = map_batches(labelled.where("lang is not null and text is not null").select("text", "lang"), count, "lang string, ngram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).toPandas()
    languages, ngrams = sorted(set(top["lang"])), np.unique(top["ngram"].to_numpy(np.int64))
    ranks = np.full((len(ngrams), len(languages)), -1, np.int64)
    ranks[np.searchsorted(ngrams, top["ngram"].to_numpy(np.int64)), [languages.index(x) for x in top["lang"]]] = top["rank"]
    return LanguageProfiles(languages, ngrams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``). Of equally
    near languages the first by name counts."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def work(rows: dict[str, list]) -> dict[str, list]:
        names, scores = shared.value.identify(rows["text"])
        return {"doc_id": rows["doc_id"], "lang_pred": names, "score": scores}

    return map_batches(docs.select("doc_id", "text"), work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
