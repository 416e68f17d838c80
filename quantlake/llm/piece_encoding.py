"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are laid end to end and indexed by a suffix array. Every piece
of the vocabulary is found by binary search as a range of suffixes, which gives all places
where it occurs. These edges, sorted by where they end, are relaxed from left to right: a
place keeps the one piece that can follow what the place before it has kept. Reading back
from the end of each word gives its pieces.

Words are those of :meth:`quantlake.llm.pieces.Pieces.words`. The ids are the same as the
SentencePiece library's.
"""

from __future__ import annotations

from itertools import count, islice

import numpy as np
from pyspark.sql import DataFrame

from quantlake.llm.decontamination import suffix_order
from quantlake.llm.pieces import BEGIN, SPACE, UNREACHED, Pieces
from quantlake.llm.rows import map_batches

#: Characters under one suffix array, and of texts encoded together; longer ones stand alone.
INDEX_CHARS = 1 << 19
CHUNK_CHARS = 1 << 22
#: Distinct words whose ids are kept for later texts before starting afresh.
REMEMBERED_WORDS = 600_000


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes ``starts[i] ... starts[i] + sizes[i] - 1`` for all i in turn."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class PieceMatcher:
    """Finds and relaxes the occurrences of all pieces of a vocabulary."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.ids = np.array(sorted(pieces.ids.values()), np.int64)
        self.sizes = np.array([len(pieces.texts[i]) for i in self.ids], np.int64)
        self.letters = np.zeros((len(self.ids), pieces.longest), np.int64)
        for row, i in enumerate(self.ids):
            self.letters[row, : self.sizes[row]] = [ord(c) + 1 for c in pieces.texts[i]]
        self.forget()

    def _bound(self, symbols: np.ndarray, order: np.ndarray, above: bool) -> np.ndarray:
        """For each piece the first suffix that begins with it, or the first one above those."""
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            differs, rest = np.zeros(len(open_), np.int64), np.arange(len(open_))
            for k in range(self.letters.shape[1]):
                rest = rest[(differs[rest] == 0) & (k < self.sizes[open_[rest]])]
                differs[rest] = symbols[np.minimum(order[middle[rest]] + k, len(symbols) - 1)] - self.letters[open_[rest], k]
            right = differs <= 0 if above else differs < 0
            low[open_[right]], high[open_[~right]] = middle[right] + 1, middle[~right]
        return low

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and where each word's begin."""
        pieces = self.pieces
        lengths = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        symbols = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        symbols[starts + lengths] = 0

        order = suffix_order(symbols, self.letters.shape[1])
        first = self._bound(symbols, order, above=False)
        times = self._bound(symbols, order, above=True) - first
        begin, piece = order[ragged(first, times)], np.repeat(self.ids, times)
        size = np.repeat(self.sizes, times)
        known = np.zeros(len(symbols), bool)
        known[begin[size == 1]] = True
        alone = np.flatnonzero(~known & (symbols > 0))
        begin, piece, size = np.append(begin, alone), np.append(piece, np.full(len(alone), pieces.unknown)), np.append(size, np.ones_like(alone))

        word_start = np.repeat(starts, lengths + 1)
        distance = begin + size - word_start[begin]
        order = np.argsort(distance, kind="stable")
        begin, piece, size = begin[order], piece[order], size[order]
        last, length = np.full(len(symbols), UNREACHED, np.int64), np.zeros(len(symbols), np.int64)
        last[starts] = BEGIN
        for edges in np.split(np.arange(len(order)), np.flatnonzero(np.diff(distance[order])) + 1):
            before = last[begin[edges]]
            pairs, at = np.unique((before + 2) * (pieces.unknown + 1) + piece[edges], return_inverse=True)
            fits = np.array([pieces.apart(left - 2, right) for left, right in zip(*(x.tolist() for x in np.divmod(pairs, pieces.unknown + 1)))], bool)
            edges = edges[fits[at]]
            last[begin[edges] + size[edges]], length[begin[edges] + size[edges]] = piece[edges], size[edges]

        used, place = np.zeros(len(symbols), bool), starts + lengths
        while len(place := place[last[place] != BEGIN]):
            used[place] = True
            place = place - length[place]
        ends = np.flatnonzero(used)
        ids, owner = last[ends], np.searchsorted(starts, ends, side="right") - 1
        if (ids == pieces.unknown).any():
            spelled = [[i] if i != pieces.unknown else [pieces.byte_ids[b] for b in chr(symbols[e - 1] - 1).encode("utf-8", "surrogatepass")] for i, e in zip(ids.tolist(), ends)]
            owner = np.repeat(owner, [len(s) for s in spelled])
            ids = np.array([i for s in spelled for i in s], np.int64)
        return ids, np.searchsorted(owner, np.arange(len(words) + 1))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        out: list[np.ndarray] = []
        while len(out) < len(texts):
            if len(self.numbers) > REMEMBERED_WORDS:
                self.forget()
            before, chunk, size = len(self.numbers), [], 0
            for text in texts[len(out) :]:
                if chunk and size + len(text or "") > CHUNK_CHARS:
                    break
                words = self.pieces.words(text)
                chunk.append(np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int64))
                size += len(text or "")
            ids, bounds = self._encode_distinct(list(islice(self.numbers, before, None)))
            self.bounds = np.concatenate([self.bounds, bounds[1:] + self.bounds[-1]])
            self.found = np.concatenate([self.found, ids.astype(np.int32)])
            out += [self.found[ragged(self.bounds[words], self.bounds[words + 1] - self.bounds[words])] for words in chunk]
        return out

    def forget(self) -> None:
        """Drop the words encoded so far, with their numbers, ids and bounds."""
        self.numbers: dict[str, int] = {}
        self.found, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode_distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        cuts = np.cumsum([len(w) + 1 for w in words]) // INDEX_CHARS
        for part in np.split(np.arange(len(words)), np.flatnonzero(np.diff(cuts)) + 1) if words else []:
            found, starts = self.encode_words(words[part[0] : part[-1] + 1])
            bounds.append(starts[1:] + bounds[-1][-1])
            ids.append(found)
        return np.concatenate(ids), np.concatenate(bounds)


def decode(ids: list[int], spelled: list[bytes]) -> str:
    """The text of ``ids``, given the bytes of every piece, without the space put before it."""
    return b"".join(map(spelled.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def piece_bytes(pieces: Pieces) -> list[bytes]:
    spelled = [t.replace(SPACE, " ").encode() for t in pieces.texts]
    for value, i in zip(count(), pieces.byte_ids):
        spelled[i] = bytes([value])
    return spelled


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, text`` for every row of ``encoded`` (``doc_id``, ``ids``): the inverse of
    ``encode_documents``. Null and empty ids give an empty text; bytes that aren't UTF-8, which
    ids cut out of a text may spell, become replacement characters."""
    shared = encoded.sparkSession.sparkContext.broadcast(piece_bytes(Pieces.load(model_path)))
    work = lambda rows: {"doc_id": rows["doc_id"], "text": [decode(ids or [], shared.value) for ids in rows["ids"]]}
    return map_batches(encoded.select("doc_id", "ids"), work, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, restored`` for every row of ``docs`` (``doc_id``, ``text``).

    ``restored`` tells whether decoding the ids gives the text back. It does for every text
    but those that hold the mark for a space itself, which becomes a space. Null texts have
    no ids and count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_path))
    matchers: list[tuple[PieceMatcher, list[bytes]]] = []

    def work(rows: dict[str, list]) -> dict[str, list]:
        if not matchers:
            matchers.append((PieceMatcher(shared.value), piece_bytes(shared.value)))
        matcher, spelled = matchers[0]
        ids = matcher.encode(rows["text"])
        return {"doc_id": rows["doc_id"], "ids": ids, "restored": [decode(i.tolist(), spelled) == (t or "") for i, t in zip(ids, rows["text"])]}

    return map_batches(docs.select("doc_id", "text"), work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, restored boolean")
