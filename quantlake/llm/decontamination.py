"""Finding and removing benchmark passages in training text with an FM-index per shard.

Words are runs of digits, ASCII letters (case ignored) and non-ASCII characters. A phrase
is ten consecutive words of a benchmark item; a shorter item is one phrase. Every shard of
documents gets its own FM-index over word numbers: all phrases are searched backwards at
once through the ranks of a wavelet matrix, occurrences are located by sampled suffix
positions, and overlapping ones merge into spans.

A word that no phrase uses can't be part of an occurrence, so it only separates runs of
phrase words, and runs shorter than the shortest phrase are left out of the index.
Benchmarks are read in blocks of bounded size, one broadcast each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quantlake.llm.rows import map_batches, rewrite_column

WINDOW_WORDS = 10
#: Bytes of benchmark text searched at a time; bounds what is broadcast.
BLOCK_BYTES = 2 << 20
#: Words of documents under one FM-index; a longer document is a shard of its own.
SHARD_WORDS = 1 << 20
#: One in so many suffix positions is stored; the others are found by walking to one.
SAMPLE_RATE = 8

WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in order, in UTF-8, A-Z lower-cased; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Phrases:
    """The distinct phrases of some benchmark items as rows of word numbers, from 1."""

    def __init__(self, items: Iterable[tuple[object, str | None]], width: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text)]
            for start in range(max(1, len(ids) - width + 1) if ids else 0):
                owners.setdefault(tuple(ids[start : start + width]), set()).add(str(item_id))
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.words = np.zeros((len(owners), width), np.int64)
        for row, phrase in enumerate(owners):
            self.words[row, width - len(phrase) :] = phrase
        self.shortest = int(self.lengths.min()) if owners else 0


def suffix_order(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of the suffixes of ``symbols`` in order, by doubling the compared
    length. Each 0 counts as a symbol of its own, so comparisons end at separators. With
    ``depth``, suffixes that agree on so many symbols may stand in any order."""
    zeros = symbols == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, symbols + zeros.sum())
    step, n = 1, len(symbols)
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (rank.max() + 2) + following if n > step else rank
        order = np.argsort(key, kind="stable")
        if depth and 2 * step >= depth:
            return order
        changed = np.diff(key[order]) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changed)])
        if changed.all():
            return order
        step *= 2


class FmIndex:
    """Counts and locates sequences of positive symbols in ``symbols``, which ends with 0."""

    def __init__(self, symbols: np.ndarray, rate: int = SAMPLE_RATE):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels: list[tuple[int, int, np.ndarray]] = []
        rest = self.last
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (rest >> bit) & 1
            self.levels.append((bit, len(rest) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])
        # The start of a run is always sampled: no walk goes past a separator.
        sampled = (order % rate == 0) | (self.last == 0)
        self.sampled, self.slot, self.positions = sampled, np.cumsum(sampled) - 1, order[sampled]

    def before(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Row of the suffix that puts the symbol before the suffix at each row."""
        low, high = np.zeros_like(rows), rows
        for bit, zeros, ones in self.levels:
            one = (symbols >> bit) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return self.smaller[symbols] + high - low

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all occurrences, and the phrase of each."""
        which = np.flatnonzero(phrases.words.max(axis=1, initial=0) <= len(self.smaller) - 2)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last))
        for back in range(1, phrases.words.shape[1] + 1):
            symbol = phrases.words[which, -back]
            more = symbol > 0
            low[more], high[more] = self.before(symbol[more], low[more]), self.before(symbol[more], high[more])
            alive = low < high
            which, low, high = which[alive], low[alive], high[alive]
        sizes = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]])[: len(sizes)], sizes) + np.arange(sizes.sum())
        return self.locate(rows), np.repeat(which, sizes)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        found, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            here = self.sampled[rows]
            found[open_[here]] = self.positions[self.slot[rows[here]]] + steps
            open_, rows = open_[~here], rows[~here]
            rows, steps = self.before(self.last[rows], rows), steps + 1
        return found


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open runs in order, overlapping and touching ones joined."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def search_shard(ids: list[np.ndarray], phrases: Phrases) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
    """(index, runs of hit words, items) of the documents, given as word numbers, that hold a phrase."""
    offsets = np.cumsum([0, *(len(x) + 1 for x in ids)])
    text = np.zeros(offsets[-1], np.int64)
    for start, x in zip(offsets, ids):
        text[start : start + len(x)] = x
    edges = np.diff(np.concatenate([[0], text > 0, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = ends - starts >= max(1, phrases.shortest)
    if not phrases.owners or not long.any():
        return
    cover = np.zeros(len(text) + 1, np.int8)
    cover[starts[long]] += 1
    cover[ends[long] + 1] -= 1
    kept = np.flatnonzero(np.cumsum(cover[:-1]))
    at, which = FmIndex(text[kept]).search(phrases)
    begin = kept[at]
    doc = np.searchsorted(offsets, begin, side="right") - 1
    order = np.argsort(doc, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(order) else []:
        d = int(doc[part[0]])
        first = begin[part] - offsets[d]
        yield d, merge_runs(list(zip(first.tolist(), (first + phrases.lengths[which[part]]).tolist()))), {i for w in np.unique(which[part]) for i in phrases.owners[w]}


def search_texts(texts: list[str | None], phrases: Phrases, shard_words: int = SHARD_WORDS) -> tuple[list[int], list[list[tuple[int, int]]], list[set[str]]]:
    """Number of words, runs of hit words and items found, by text."""
    counts, runs, items = [0] * len(texts), [[] for _ in texts], [set() for _ in texts]
    shard, first, size = [], 0, 0
    for i, text in enumerate(texts):
        words = split_words(text)
        counts[i] = len(words)
        shard.append(np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int64, len(words)))
        size += len(words)
        if size >= shard_words or i + 1 == len(texts):
            for d, hit, found in search_shard(shard, phrases):
                runs[first + d], items[first + d] = hit, found
            shard, first, size = [], i + 1, 0
    return counts, runs, items


def word_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character spans from the first to the last word of each run of words."""
    places = [m.span() for m in WORD.finditer(text)]
    return [(places[a][0], places[b - 1][1]) for a, b in runs]


def phrase_blocks(items: DataFrame, width: int, block_bytes: int) -> Iterator[Broadcast]:
    """The phrases of ``items`` (``item_id``, ``text``), broadcast in blocks of bounded size."""
    context = items.sparkSession.sparkContext
    block, size, sent = [], 0, False
    for row in items.select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= block_bytes:
            yield context.broadcast(Phrases(block, width))
            block, size, sent = [], 0, True
    if block or not sent:
        yield context.broadcast(Phrases(block, width))


def search_blocks(texts: list[str | None], blocks: list[Broadcast]) -> tuple[list[int], list[list[tuple[int, int]]], list[set[str]]]:
    """What ``search_texts`` finds of the phrases of all ``blocks``, with their runs merged."""
    counts, runs, items = [0] * len(texts), [[] for _ in texts], [set() for _ in texts]
    for block in blocks:
        counts, more_runs, more_items = search_texts(texts, block.value)
        for i in range(len(texts)):
            runs[i] += more_runs[i]
            items[i] |= more_items[i]
    return counts, [merge_runs(r) for r in runs], items


def find_passages(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_words, runs, items``.

    ``runs`` are half-open ranges of word indexes covered by phrases of ``items``, merged;
    ``items`` are the ids, as text, of the items that own them. Null and empty texts have no
    words, items without words have no phrases, and items that repeat count once by id.
    """
    blocks = list(phrase_blocks(items, width, block_bytes))

    def work(rows: dict[str, list]) -> dict[str, list]:
        counts, runs, found = search_blocks(rows["text"], blocks)
        return {
            "doc_id": rows["doc_id"],
            "n_words": counts,
            "runs": [[{"first": a, "last": b} for a, b in r] for r in runs],
            "items": [sorted(i) for i in found],
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), work, f"doc_id {kind}, n_words int, runs array<struct<first:int,last:int>>, items array<string>")


def remove_passages(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; rows without one, and all
    other columns, are unchanged. All passages are found in the text as given, then cut at once."""
    blocks = list(phrase_blocks(items, width, block_bytes))

    def clean(texts: list[str | None]) -> list[str | None]:
        out = list(texts)
        for i, found in enumerate(search_blocks(texts, blocks)[1]):
            for start, end in reversed(word_spans(texts[i], found) if found else []):
                out[i] = out[i][:start] + out[i][end:]
        return out

    return rewrite_column(docs, "text", clean, "text")
