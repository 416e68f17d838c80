"""Removing passages that occur more than once in a corpus, by prefix-free parsing.

A rolling hash over short strings parses every text: each 200-byte string is filed under its
least short string, which depends on nothing but its content, and neighbouring strings under
the same one form a phrase. Equal passages therefore have equal phrases, except around their
ends. Phrases are counted first. All strings of a phrase that occurs again are repeated, and
a phrase whose short string is unique has none that are. Only the distinct phrases that
share their short string are compared: their suffixes are put in order, and equal neighbours
are repeated strings.

So the text of frequent passages is compared once, however often they occur, and unique text
not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.near_dedup import mix, powers
from quantlake.llm.piece_encoding import ragged
from quantlake.llm.rows import map_batches
from quantlake.session import ship_package
from quantlake.sources.staging import stage

MIN_BYTES = 200
TRIGGER_BYTES = 24
#: Bits of a place in a block, which holds up to two times ``BLOCK_BYTES`` and some overlap.
PLACE_BITS = 21
#: Bytes parsed at a time; longer texts are parsed in overlapping blocks.
BLOCK_BYTES = 1 << 19
#: Phrases with one short string that a task compares together; more are dealt out in pairs of parts.
PART_PHRASES = 4_000
#: Bytes of phrases ordered at a time.
ORDER_BYTES = 1 << 20

_BASE = 0xD1342543DE82EF95
_BACK = pow(_BASE, -1, 2**64)


def _blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, text and offset in it of each byte) of several texts, or of part of a long one."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text) - MIN_BYTES + 1), BLOCK_BYTES):
            parts.append((i, start, text[start : start + BLOCK_BYTES + MIN_BYTES - 1]))
            size += len(parts[-1][2])
            if size >= BLOCK_BYTES:
                yield _joined(parts)
                parts, size = [], 0
    if size:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for _, _, p in parts])
    return np.frombuffer(b"".join(p for _, _, p in parts), np.uint8), np.repeat([i for i, _, _ in parts], sizes), ragged(np.array([s for _, s, _ in parts]), sizes)


def parse(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The phrases of all texts: the ``text`` each is in, where its first string starts,
    how many strings it has, its ``trigger`` and a hash of all its bytes."""
    found: dict[str, list] = {"text": [], "start": [], "strings": [], "trigger": [], "phrase": []}
    for data, owner, offset in _blocks(texts):
        n = len(data) - MIN_BYTES + 1
        if n < 1:
            continue
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), dtype=np.uint64)])
        back = powers(_BACK, len(data))
        short = mix((sums[TRIGGER_BYTES:] - sums[:-TRIGGER_BYTES]) * back[: len(data) - TRIGGER_BYTES + 1])
        # The place in the low bits makes the first of equal hashes the least one.
        least = (short & ~np.uint64((1 << PLACE_BITS) - 1)) | np.arange(len(short), dtype=np.uint64)
        width, covered = MIN_BYTES - TRIGGER_BYTES + 1, 1
        while covered < width:
            step = min(covered, width - covered)
            least, covered = np.minimum(least[:-step], least[step:]), covered + step
        at = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        whole = np.flatnonzero((owner[:n] == owner[MIN_BYTES - 1 :]) & (offset[MIN_BYTES - 1 :] - offset[:n] == MIN_BYTES - 1))
        if not len(whole):
            continue
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at[whole]) != 0) | (np.diff(whole) != 1)]))
        start, strings = whole[new], np.diff(np.append(new, len(whole)))
        found["text"].append(owner[start])
        found["start"].append(offset[start])
        found["strings"].append(strings)
        found["trigger"].append(short[at[start]].view(np.int64))
        found["phrase"].append(mix((sums[start + strings + MIN_BYTES - 1] - sums[start]) * back[start] + strings.astype(np.uint64)).view(np.int64))
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in found.items()}


def repeated_strings(phrases: list[bytes], groups: np.ndarray) -> list[np.ndarray]:
    """For each phrase, which of its strings occur again in its group."""
    sizes = np.array([len(p) for p in phrases])
    symbols = np.frombuffer(b"".join(phrases), np.uint8).astype(np.int64)
    group, step = np.repeat(np.unique(groups, return_inverse=True)[1], sizes), 1
    rank = group * 256 + symbols
    while 2 * step <= MIN_BYTES:
        rank, step = _pair_ranks(rank, step), 2 * step
    starts = np.cumsum(sizes) - sizes
    strings = ragged(starts, sizes - MIN_BYTES + 1)
    pair = rank[strings] * (int(rank.max()) + 1) + rank[strings + MIN_BYTES - step]
    kinds, counts = np.unique(pair, return_inverse=True, return_counts=True)[1:]
    return np.split(counts[kinds] > 1, np.cumsum(sizes - MIN_BYTES + 1)[:-1])


def _pair_ranks(rank: np.ndarray, step: int) -> np.ndarray:
    """Ranks of twice the length, from the ranks of the two halves."""
    following = np.zeros_like(rank)
    following[:-step] = rank[step:] + 1
    return np.unique(rank * (int(rank.max()) + 2) + following, return_inverse=True)[1]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.diff(np.concatenate([[0], flags, [0]]).astype(np.int8))
    return list(zip(np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) - np.flatnonzero(edges == 1)).tolist()))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of phrases that come sorted by group; a group is never cut."""
    held: list[dict] = []
    group = lambda r: (r["trigger"], r["part_a"], r["part_b"])

    def flush(rows: list[dict]) -> pa.RecordBatch:
        numbers: dict[tuple, int] = {}
        again = repeated_strings([r["content"] for r in rows], np.array([numbers.setdefault(group(r), len(numbers)) for r in rows]))
        found = [(r["row"], r["start"] + a, n) for r, flags in zip(rows, again) if r["times"] == 1 for a, n in _runs(flags)]
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64()))], ["row", "start", "strings"])

    size = 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= ORDER_BYTES and group(row) != group(held[-1]):
                yield flush(held)
                held, size = [], 0
            held.append(row)
            size += len(row["content"])
    if held:
        yield flush(held)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def find_repeats(docs: DataFrame) -> DataFrame:
    """``row, start, strings``: where repeated strings start, as runs of starts, for every
    row of ``docs`` (``row``, ``text``) that has any."""

    def phrases(rows: dict[str, list]) -> dict[str, list]:
        found = parse([_bytes(t) for t in rows["text"]])
        return {"row": np.array(rows["row"], np.int64)[found.pop("text")], **found}

    # Parsed twice rather than written: the phrases of all texts take more room than time.
    parsed = map_batches(docs, phrases, "row long, start long, strings long, trigger long, phrase long")
    common = stage(parsed.groupBy("trigger").count().where("count > 1").select("trigger"), "common-triggers")
    shared = stage(parsed.join(common, "trigger", "left_semi"), "shared-phrases")
    distinct = stage(shared.groupBy("trigger", "phrase").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "start", "strings")).alias("at")), "distinct-phrases")
    again = shared.join(distinct.where("times > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select("row", "start", "strings")

    mixed = stage(distinct.groupBy("trigger").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("trigger", F.ceil(F.col("n") / PART_PHRASES).cast("int").alias("parts")), "mixed-triggers")
    wanted = distinct.join(mixed, "trigger").select("at.row", F.struct("trigger", "phrase", "parts", "times", "at.start", "at.strings").alias("cut"))
    texts = docs.join(wanted.groupBy("row").agg(F.collect_list("cut").alias("cuts")), "row").dropDuplicates(["row"])

    def cut(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {k: [] for k in ("row", "start", "times", "trigger", "phrase", "parts", "content")}
        for row, text, cuts in zip(rows["row"], rows["text"], rows["cuts"]):
            data = _bytes(text)
            for c in cuts:
                out["row"].append(row)
                out["content"].append(data[c["start"] : c["start"] + c["strings"] + MIN_BYTES - 1])
                for k in ("start", "times", "trigger", "phrase", "parts"):
                    out[k].append(c[k])
        return out

    part = F.pmod("phrase", "parts").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(part, other).alias("part_a"), F.greatest(part, other).alias("part_b")))
    contents = map_batches(texts, cut, "row long, start long, times long, trigger long, phrase long, parts int, content binary")
    group = ["trigger", "part_a", "part_b"]
    dealt = contents.select("row", "start", "times", "trigger", "content", F.explode(pairs).alias("pair")).select("row", "start", "times", "trigger", "content", "pair.*").repartition(*group).sortWithinPartitions(*group)
    return again.unionByName(dealt.mapInArrow(_compare, "row long, start long, strings long"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_bytes, spans, kept``.

    ``spans`` are the maximal runs (start, end) of bytes under a repeated string, ``kept`` the
    other bytes. Strings are judged on the texts as given and never cross documents; null
    texts count as empty, and a row that occurs twice repeats itself.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    repeats = find_repeats(keyed.select("row", "text")).groupBy("row").agg(F.collect_set(F.struct("start", "strings")).alias("repeats"))

    def work(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": rows["doc_id"], "n_bytes": [], "spans": [], "kept": []}
        for text, repeats in zip(rows["text"], rows["repeats"]):
            data, spans = _bytes(text), []
            for start, end in sorted((r["start"], r["start"] + r["strings"] + MIN_BYTES - 1) for r in repeats or []):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
            edges = [0, *(x for s in spans for x in s), len(data)]
            out["n_bytes"].append(len(data))
            out["spans"].append([{"start": a, "end": b} for a, b in spans])
            out["kept"].append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(keyed.join(repeats, "row", "left").drop("row"), work, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
