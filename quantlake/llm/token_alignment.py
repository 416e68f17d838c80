"""How the tokens of two tokenizers correspond, over a whole corpus.

Each text is encoded twice, by byte-level BPE (A) and by SentencePiece (B). Where tokens of both
end at the same byte, they close a group. Tokens that share bytes are linked, and the links of a
pair of ids are counted in all texts.

The distinct pairs get a minimal perfect hash, so their counts are one dense vector. Tasks fill a
vector each and the vectors are summed as a tree. A second pass aligns the texts again and looks
their pairs up; the keys stored beside the counts tell pairs that have no place. The index has a
fixed largest size. Pairs beyond it, those found in the fewest places, are counted and looked up
by joins.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from quantlake.llm.rows import map_batches
from quantlake.session import ship_package
from quantlake.sources.staging import stage

#: Pairs that every worker keeps in memory, at about 16 bytes each.
INDEXED_PAIRS = 1 << 22
#: Tokens that are aligned at once.
CHUNK_TOKENS = 1 << 17
#: Texts that are encoded before their ids are handed on.
CHUNK_TEXTS = 500
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: How byte-level BPE splits a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable Latin-1 characters
    for themselves, and those from U+0100 on for the other bytes in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@cache
def _signed_ids(n_ids: int) -> list[str]:
    """Each id with each sign that may follow it in a list of groups, made once for all texts."""
    return [f"{i}{sign}" for i in range(n_ids) for sign in ",|;"]


@dataclass
class TokenizerPair:
    """Both tokenizers, and the bytes of each of their tokens."""

    a: tiktoken.Encoding
    b: SentencePieceProcessor
    a_bytes: list[bytes]
    b_bytes: list[bytes]

    @classmethod
    def load(cls, byte_path: str, piece_path: str) -> TokenizerPair:
        """Read a byte-level BPE in JSON form, whose ids follow its merges, and a SentencePiece model."""
        with open(byte_path, encoding="utf-8") as file:
            settings = json.load(file)
        letters, model = _byte_letters(), settings["model"]
        added = {t["content"] for t in settings["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, word)): i for word, i in model["vocab"].items() if word not in added}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if settings["normalizer"] or settings["pre_tokenizer"].get("type") != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{byte_path} isn't a byte-level BPE whose ids follow its merges")
        a_bytes = [b""] * (1 + max(model["vocab"].values()))
        for word, i in ranks.items():
            a_bytes[i] = word
        pieces = SentencePieceProcessor(model_file=piece_path)
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(len(pieces))]
        return cls(tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}), pieces, a_bytes, b_bytes)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a space and ``text`` under A and B; none if a tokenizer changes the text."""
        if not text:
            return [], []
        spaced = " " + text
        a, b = self.a.encode_ordinary(spaced), self.b.encode(text)
        whole = spaced.encode()
        if self.a.decode_bytes(a) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return [], []
        return a, b


class Alignment:
    """Tokens of several texts side by side. ``a`` and ``b`` list the ids of all texts in order,
    ``n_a`` and ``n_b`` their numbers; both cover the same bytes."""

    def __init__(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> None:
        self.a, self.b, self.n_ids = a, b, max(len(a_sizes), len(b_sizes))
        ends_a, ends_b = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
        marks = np.zeros(1 + (int(ends_a[-1]) if len(a) else 0), np.uint8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        ends = np.flatnonzero(marks)
        closes = marks[ends]
        # Between two neighbouring ends lies the shared part of exactly one linked pair.
        self.link_a = np.cumsum(closes & 1, dtype=np.int64) - (closes & 1)
        self.link_b = np.cumsum(closes >> 1, dtype=np.int64) - (closes >> 1)
        self.together = closes == 3
        self.texts = np.repeat(np.arange(len(n_a)), n_a)[self.link_a]
        self.pairs = a[self.link_a].astype(np.int64) * len(b_sizes) + b[self.link_b]

    def per_text(self, n_texts: int, chosen: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.texts if chosen is None else self.texts[chosen], minlength=n_texts)

    def groups(self, n_a: np.ndarray, n_b: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        shared = np.flatnonzero(self.together)
        last_a, last_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        last_a[self.link_a[shared]] = last_b[self.link_b[shared]] = True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        signed = np.concatenate([self.a, self.b]).astype(np.int64) * 3 + np.concatenate([last_a, 2 * last_b])
        parts = list(map(_signed_ids(self.n_ids).__getitem__, signed[order].tolist()))
        edges = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        return ["".join(parts[start:end])[:-1] for start, end in zip(edges, edges[1:])]


class PairIndex:
    """A minimal perfect hash of distinct integers: each has a place of its own below their number.

    A level gives each key a slot. Keys alone in theirs stay, the others go on to the next level.
    A key's place is the number of taken slots before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.starts, taken, left = [0], [], np.unique(keys)
        while len(left):
            slots = self._slots(left, len(taken), size := 2 * len(left) + 62 & ~63 or 64)
            alone = np.bincount(slots, minlength=size)[slots] == 1
            level = np.zeros(size, bool)
            level[slots[alone]] = True
            taken.append(level)
            self.starts.append(self.starts[-1] + size)
            left = left[~alone]
        self.bits = np.packbits(np.concatenate(taken) if taken else np.zeros(0, bool), bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])
        self.keys = np.zeros(int(self.before[-1]), np.int64)
        self.keys[self._places(keys)] = keys

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        places, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            at = start + self._slots(keys[left], level, end - start)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            taken = (word >> bit & np.uint64(1)).astype(bool)
            places[left[taken]] = (self.before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1))))[taken]
            left = left[~taken]
        return places

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1 for those that aren't in the index."""
        places = self._places(keys)
        known = places >= 0
        known[known] = self.keys[places[known]] == keys[known]
        return np.where(known, places, -1)


def encode_texts(docs: DataFrame, tokenizers: TokenizerPair, kind: np.dtype) -> DataFrame:
    """``doc_id, a, b`` for every row of ``docs``: its ids as integers of ``kind`` in binary form."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_TEXTS):
                part = batch.slice(start, CHUNK_TEXTS)
                ids = [[np.array(i, kind).tobytes() for i in shared.value.encode(text.as_py())] for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array([pair[side] for pair in ids], pa.binary()) for side in (0, 1))], ["doc_id", "a", "b"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, a binary, b binary")


def _ids(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of a binary column, read in place, and their number by text."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return values.view(kind), np.diff(bounds) // kind.itemsize


def _chunks(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray], kind: np.dtype) -> Iterator[tuple[pa.RecordBatch, Alignment, np.ndarray, np.ndarray]]:
    """A batch of encoded texts in slices of bounded size, each with its alignment and token numbers."""
    chunk = np.cumsum(_ids(batch.column("a"), kind)[1]) // CHUNK_TOKENS
    edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        part = batch.slice(start, end - start)
        (a, n_a), (b, n_b) = (_ids(part.column(side), kind) for side in "ab")
        yield part, Alignment(a, b, n_a, n_b, *sizes), n_a, n_b


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, indexed_pairs: int = INDEXED_PAIRS) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_a, n_b, n_groups, n_links,
    n_best, count_sum, groups``.

    ``n_best`` counts the links to an A token that is linked to its B token more often than any
    other in the corpus, or as often; ``count_sum`` adds up the counts of all links. Texts that
    are null or empty, or that a tokenizer doesn't keep as they are, have zeros and no groups.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizers = TokenizerPair.load(byte_path, piece_path)
    sizes = tuple(np.array([len(t) for t in texts], np.int64) for texts in (tokenizers.a_bytes, tokenizers.b_bytes))
    n_pieces = len(tokenizers.b_bytes)
    kind = np.min_scalar_type(max(map(len, sizes)))
    encoded = stage(encode_texts(docs, tokenizers, kind), "encoded")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for _, alignment, _, _ in _chunks(batch, sizes, kind):
                    pairs, n = np.unique(alignment.pairs, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n})

    partial = stage(encoded.select("a", "b").mapInArrow(count, "pair long, n long"), "pair-counts")
    pairs = partial.groupBy("pair").agg(F.count("*").alias("places"))
    complete = pairs.count() <= indexed_pairs
    chosen = pairs if complete else pairs.orderBy(F.desc("places"), "pair").limit(indexed_pairs)
    index = PairIndex(chosen.select("pair").toArrow().column("pair").to_numpy())
    shared_index = spark.sparkContext.broadcast(index)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared_index.value.keys), np.int64)
        for batch in batches:
            places = shared_index.value.find(batch.column("pair").to_numpy())
            np.add.at(counts, places[places >= 0], batch.column("n").to_numpy()[places >= 0])
        yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()]})

    vectors = partial.mapInArrow(fill, "counts binary").rdd.map(lambda row: np.frombuffer(row.counts, np.int64))
    counts = vectors.treeReduce(np.add) if len(index.keys) else np.zeros(0, np.int64)
    best = np.zeros(n_pieces, np.int64)
    np.maximum.at(best, index.keys % n_pieces, counts)
    others = None
    if not complete:
        missing = lambda rows: {"pair": (keys := np.array(rows["pair"], np.int64))[lost := shared_index.value.find(keys) < 0], "n": np.array(rows["n"])[lost]}
        others = stage(map_batches(partial, missing, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "other-pairs")
        for row in others.groupBy((F.col("pair") % n_pieces).cast("int").alias("b")).agg(F.max("n").alias("n")).toLocalIterator():
            best[row.b] = max(best[row.b], row.n)
    shared_counts = spark.sparkContext.broadcast((counts, best))

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, others array<struct<pair: long, links: long>>"
    target = to_arrow_schema(StructType.fromDDL(schema))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared_counts.value
        for batch in batches:
            for part, alignment, n_a, n_b in _chunks(batch, sizes, kind) if batch.num_rows else ():
                kinds, at = np.unique(alignment.pairs, return_inverse=True)
                places = shared_index.value.find(kinds)
                known = places >= 0
                n = np.zeros(len(kinds), np.int64)
                n[known] = counts[places[known]]
                sums = np.zeros(len(n_a), np.int64)
                np.add.at(sums, alignment.texts, n[at])
                rest: list[list[dict[str, int]]] = [[] for _ in n_a]
                if not known.all():
                    lost = np.flatnonzero(~known[at])
                    cells, links = np.unique(np.stack([alignment.texts[lost], at[lost]]), axis=1, return_counts=True)
                    for text, place, k in zip(*cells.tolist(), links.tolist()):
                        rest[text].append({"pair": int(kinds[place]), "links": k})
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_a": n_a, "n_b": n_b,
                    "n_groups": alignment.per_text(len(n_a), alignment.together), "n_links": alignment.per_text(len(n_a)),
                    "n_best": alignment.per_text(len(n_a), (known & (n == best[kinds % n_pieces]))[at]),
                    "count_sum": sums, "groups": alignment.groups(n_a, n_b), "others": rest,
                }, schema=target)

    aligned = encoded.mapInArrow(look_up, schema)
    if others is None:
        return aligned.drop("others")
    aligned = stage(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    flag = lambda rows: rows | {"best": [n == shared_counts.value[1][pair % n_pieces] for pair, n in zip(rows["pair"], rows["n"])]}
    links = aligned.select("row", F.inline("others")).join(map_batches(others, flag, "pair long, n long, best boolean"), "pair")
    added = links.groupBy("row").agg(F.sum(F.col("links") * F.col("n")).alias("more"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"))
    plus = lambda name, more: (F.col(name) + F.coalesce(F.col(more), F.lit(0))).alias(name)
    return aligned.join(added, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more"), "groups")
