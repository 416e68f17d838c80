"""Collocations: phrases whose words occur together more than apart.

A phrase of two to four words scores twice its count over the sum of the counts of its two
parts, in millionths, at the cut where that is least. Phrases are found by best-first growth.
The counts of a prefix bound the score of everything that begins with it: with a first word
counted ``l`` times and a prefix counted ``a`` times, no longer phrase scores above
``2 a / (l + a)``. Each pass over the texts counts what continues the most promising prefixes of
every language, on either side. It is over when no prefix left could reach the last place.

What a pass is to count is handed to it as a bitmap of hashed phrases. Its size is fixed. A
phrase that shares a bit with another is counted needlessly and exactly, so the counts are right
however full the bitmap is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quantlake.session import ship_package
from quantlake.sources.staging import stage

LEAST_COUNT = 30
LONGEST = 4
UNKNOWN = "und"
#: Bits of the map that tells a pass which phrases matter (16 MB).
FILTER_BITS = 27
CHUNK_CHARS = 1 << 23

BREAKS = ".,;:!?\n\v\f\r"
_BREAK = re.compile(f"[{BREAKS}]")
_SPACING = bytes.maketrans(b"\t" + BREAKS.encode(), b" " + b"." * len(BREAKS))
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of texts in one language in order, as indexes into ``kinds``; 0 is a break."""

    def __init__(self, lang: str, texts: list[str]) -> None:
        self.lang = lang
        words = b" . ".join(t.encode().lower().translate(_SPACING).replace(b".", b" . ") for t in texts).split()
        index: dict[bytes, int] = defaultdict(count().__next__)
        index[b"."]
        self.ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
        self.kinds = list(index)
        seed = xxhash.xxh32_intdigest(lang)
        self.hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in self.kinds], np.uint64)

    def keep(self, bits: np.ndarray) -> None:
        """Treat words outside the filter ``bits`` as breaks."""
        self.ids = np.where(has_bit(bits, self.hashes), np.arange(len(self.kinds)), 0)[self.ids]

    def windows(self, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1 to ``longest``: whether a phrase starts at each place, and its hash."""
        whole, hashes = self.ids > 0, self.hashes[self.ids]
        first, out = hashes, [(whole, hashes)]
        for size in range(2, longest + 1):
            whole = whole[:-1] & (self.ids[size - 1 :] > 0)
            hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))) * _MIX + first[size - 1 :]
            out.append((whole, hashes))
        return out

    def counts(self, starts: np.ndarray, size: int, hashes: np.ndarray) -> dict[str, list]:
        """The distinct phrases of ``size`` words at ``starts``, with their counts."""
        keys = self.ids[starts]
        for i in range(1, size):
            if i > 1:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * len(self.kinds) + self.ids[starts + i]
        _, at, n = np.unique(keys, return_index=True, return_counts=True)
        at = starts[at]
        columns = [[self.kinds[k] for k in self.ids[at + i].tolist()] for i in range(size)]
        return {
            "lang": [self.lang] * len(at),
            "phrase": [b" ".join(words).decode() for words in zip(*columns)],
            "size": [size] * len(at),
            "hash": hashes[at].view(np.int64),
            "n": n,
        }


def has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def filter_bits(phrases: DataFrame) -> np.ndarray:
    """A bitmap of the column ``hash``, built in Spark; only the map reaches the driver."""
    slot = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for block in phrases.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toLocalIterator():
        start = (block.block - 1) * len(block.bits)
        bits[start : start + len(block.bits)] = np.frombuffer(block.bits, np.uint8)
    return bits


def text_parts(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut where no phrase can cross."""
    start = 0
    while len(text) - start > size and (cut := _BREAK.search(text, start + size)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def _count(docs: DataFrame, work: Callable[[Words], Iterator[dict[str, list]]], schema: str) -> DataFrame:
    """What ``work`` yields for the texts of each language in each task, a chunk at a time."""
    ship_package(docs.sparkSession)
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)

        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            sizes.pop(lang)
            for columns in work(Words(lang, waiting.pop(lang))):
                yield pa.RecordBatch.from_pydict(columns, schema=target)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for part in text_parts(text):
                    waiting[lang].append(part)
                    sizes[lang] += len(part)
                    if sizes[lang] >= CHUNK_CHARS:
                        yield from flush(lang)
            while sum(sizes.values()) > 2 * CHUNK_CHARS:
                yield from flush(max(sizes, key=sizes.get))
        for lang in list(waiting):
            yield from flush(lang)

    texts = docs.where("text is not null").select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    return texts.mapInArrow(run, schema)


PHRASES = "lang string, phrase string, size int, hash long, n long"


def count_words(docs: DataFrame) -> DataFrame:
    """Counts of all words, and for each language the number of its words as phrase ``null``."""

    def work(words: Words) -> Iterator[dict[str, list]]:
        whole, hashes = words.windows(1)[0]
        found = words.counts(np.flatnonzero(whole), 1, hashes)
        yield found
        yield {"lang": [words.lang], "phrase": [None], "size": [0], "hash": [0], "n": [int(whole.sum())]}

    return _summed(_count(docs, work, PHRASES))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.first("size").alias("size"), F.first("hash").alias("hash"), F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, words: DataFrame, least: int) -> tuple[DataFrame, np.ndarray]:
    """Pairs of neighbouring words that occur ``least`` times, and their filter.

    Hashes are counted first, since most pairs are rare; texts are sent for the others only.
    """
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(filter_bits(words))

    def hashed(words: Words) -> Iterator[dict[str, list]]:
        words.keep(frequent.value)
        whole, hashes = words.windows(2)[1]
        kinds, n = np.unique(hashes[whole], return_counts=True)
        yield {"hash": kinds.view(np.int64), "n": n}

    bits = filter_bits(_count(docs, hashed, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    likely = spark.sparkContext.broadcast(bits)

    def named(words: Words) -> Iterator[dict[str, list]]:
        words.keep(frequent.value)
        whole, hashes = words.windows(2)[1]
        yield words.counts(np.flatnonzero(whole & has_bit(likely.value, hashes)), 2, hashes)

    return _summed(_count(docs, named, PHRASES)).where(F.col("n") >= least), bits


def count_continuations(docs: DataFrame, pairs: np.ndarray, grown: DataFrame, least: int) -> DataFrame:
    """Phrases that occur ``least`` times and are one of ``grown`` with a word before or after.
    ``pairs`` is the filter of frequent pairs, of which every frequent phrase consists."""
    context = docs.sparkSession.sparkContext
    known, wanted = context.broadcast(pairs), context.broadcast(filter_bits(grown))

    def work(words: Words) -> Iterator[dict[str, list]]:
        _, (two, pair_hashes), (three, triple_hashes), (four, hashes) = words.windows(LONGEST)
        two = two & has_bit(known.value, pair_hashes)
        three, four = two[:-1] & two[1:], two[:-2] & two[1:-1] & two[2:]
        for size, whole, part, own in ((3, three, pair_hashes, triple_hashes), (4, four, triple_hashes, hashes)):
            starts = np.flatnonzero(whole)
            grows = has_bit(wanted.value, part[starts]) | has_bit(wanted.value, part[starts + 1])
            yield words.counts(starts[grows], size, own)

    return _summed(_count(docs, work, PHRASES)).where(F.col("n") >= least)


def _without_last(phrase: Column) -> Column:
    return F.regexp_replace(phrase, " [^ ]+$", "")


def _without_first(phrase: Column) -> Column:
    return F.regexp_replace(phrase, "^[^ ]+ ", "")


def _millionths(a: Column, rest: Column) -> Column:
    """``floor(2000000 a / rest)`` in decimals, since the product may need more than 64 bits."""
    return F.expr("2000000BD") * a.cast("decimal(20,0)") / rest.cast("decimal(20,0)")


def score_phrases(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``phrases`` with ``l``, ``r`` and ``score`` of the cut that scores least, and the ``bound``
    of what continues them. Those with a part that isn't among ``parts`` are left out."""
    words = F.split("phrase", " ")
    counts = parts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    cuts = phrases.select("lang", "phrase", "size", "hash", "n", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    sides = cuts.select(
        "*",
        F.explode(F.array(
            F.struct(F.lit("l").alias("side"), F.array_join(F.slice(words, 1, F.col("k")), " ").alias("part")),
            F.struct(F.lit("r").alias("side"), F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("part")),
        )).alias("s"),
    ).select("lang", "phrase", "size", "hash", "n", "k", "s.side", "s.part")
    joined = sides.join(counts, ["lang", "part"]).groupBy("lang", "phrase", "size", "hash", "n")
    # Each side of each cut has one count, so a maximum picks it.
    counted = joined.agg(*(F.max(F.when((F.col("k") == k) & (F.col("side") == side), F.col("count"))).alias(f"{side}{k}") for k in range(1, LONGEST) for side in "lr"), F.count("*").alias("found"))
    cut = lambda k: F.when(F.col("size") > k, F.struct(F.floor(_millionths(F.col("n"), F.col(f"l{k}") + F.col(f"r{k}"))).cast("long").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    return counted.where(F.col("found") == 2 * (F.col("size") - 1)).select(
        "lang", "phrase", "size", "hash", "n",
        F.least(*(cut(k) for k in range(1, LONGEST))).alias("cut"),
        F.floor(_millionths(F.col("n"), F.col("l1") + F.col("n"))).cast("long").alias("bound"),
    ).select("lang", "phrase", "size", "hash", "n", "cut.score", "cut.l", "cut.r", "bound")


def absorbed(phrases: DataFrame) -> DataFrame:
    """``lang, phrase`` of all that lie in a phrase one word longer at least 80 % as frequent.
    One that lies in a still longer such phrase also lies in one of these."""
    longer = phrases.where("size > 2").select("lang", F.col("n").alias("longer"), F.explode(F.array(_without_last(F.col("phrase")), _without_first(F.col("phrase")))).alias("phrase"))
    most = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(most, ["lang", "phrase"]).where("5 * longer >= 4 * n").select("lang", "phrase")


def _best(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def find_collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT, block: int | None = None) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; null texts count as empty and rows without a language
    form one of their own. A phrase needs ``least`` occurrences, counted with overlaps, copies
    and all, within text free of punctuation. Phrases that mostly occur in a longer one are left
    out. Equal scores go by count, then by the phrase. The first pass grows the ``block`` best
    prefixes of each language. Without any frequent phrase the result has no rows.
    """
    counted = stage(count_words(docs).where(F.col("phrase").isNull() | (F.col("n") >= least)), "words")
    words, totals = counted.where("phrase is not null"), counted.where("phrase is null").select("lang", F.col("n").alias("total"))
    pairs, frequent_pairs = count_pairs(docs, words, least)
    pairs = stage(pairs, "pairs")
    phrases = stage(score_phrases(pairs, words), "scored-pairs")
    grown = phrases.select("lang", "phrase").limit(0)
    longer = pairs.limit(0)
    block = block or 4 * top
    while True:
        settled = phrases.join(grown, ["lang", "phrase"], "left_semi").unionByName(phrases.where(F.col("size") == LONGEST))
        best = _best(settled.join(absorbed(phrases.select("lang", "phrase", "size", "n").unionByName(longer.select("lang", "phrase", "size", "n")).distinct()), ["lang", "phrase"], "left_anti"), top)
        last = best.where(F.col("rank") == top).select("lang", F.col("score").alias("last"))
        open_ends = phrases.where(F.col("size") < LONGEST).join(grown, ["lang", "phrase"], "left_anti").join(last, "lang", "left").where("last is null or bound >= last")
        # Until a language has its full number of phrases, only its best prefixes grow.
        order = Window.partitionBy("lang").orderBy(F.desc("bound"))
        ends = stage(open_ends.withColumn("place", F.rank().over(order)).where((F.col("place") <= block) | F.col("last").isNotNull()).select("lang", "phrase", "size", "hash"), "growing")
        if ends.isEmpty():
            return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
        # A phrase of four words is scored by its last three too, which their first two lead to.
        inner = ends.where("size = 3").select("lang", _without_first(F.col("phrase")).alias("phrase")).distinct()
        growing = stage(ends.unionByName(pairs.join(inner, ["lang", "phrase"], "left_semi").select("lang", "phrase", "size", "hash")).distinct(), "grown")
        found = count_continuations(docs, frequent_pairs, growing, least)
        longer = stage(longer.unionByName(found).dropDuplicates(["lang", "phrase"]), "longer")
        grown = stage(grown.unionByName(growing.select("lang", "phrase")).distinct(), "all-grown")
        parts = words.unionByName(pairs).unionByName(longer)
        phrases = stage(score_phrases(pairs.unionByName(longer), parts), "scored")
        block *= 2
