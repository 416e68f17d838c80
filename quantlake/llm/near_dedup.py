"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

A document is the set of its five-word shingles. One permutation places the shingles on a
circle; a second one, turned by one place for each coordinate, gives the whole signature.
Documents with equal sets count as one. Others that agree on a band of coordinates are
candidates; their connected components, which contain every link, are then compared on the
full sets. A component too large for one task is dealt out in pairs of parts, so that any
two of its documents still meet.

With 32 bands of 4, a pair at the threshold of 0.75 is missed in 5 of a million cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.graph import connected_components
from quantlake.llm.rows import map_batches
from quantlake.session import ship_package
from quantlake.sources.staging import stage

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
#: Shingles of a component that one part may hold.
PART_SHINGLES = 1 << 20
CHUNK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_PLACE = _RANDOM.integers(0, 2**64, SHINGLE_WORDS + 1, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text of fewer words
    is one shingle; null and empty texts have none.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    first = 0
    while first < len(encoded):
        last, size = first, 0
        while last < len(encoded) and (last == first or size + len(encoded[last]) < CHUNK_BYTES):
            size += len(encoded[last]) + 1
            last += 1
        data = np.frombuffer(b" ".join(encoded[first:last]) + b" ", np.uint8)
        gap = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.diff(np.concatenate([[1], gap, [1]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers(_BASE, len(data)), dtype=np.uint64)])
        words = mix((sums[ends] - sums[starts]) * powers(_BACK, len(data))[starts]) if len(starts) else np.zeros(0, np.uint64)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(e) + 1 for e in encoded[first:last])]))
        windows = np.zeros(len(words), np.uint64)
        for k in range(SHINGLE_WORDS):
            windows[: len(words) - k] += words[k:] * _PLACE[k]
        windows = mix(windows)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(windows[a : b - SHINGLE_WORDS + 1])
            else:
                short = np.append(words[a:b], np.uint64(b - a)) * np.append(_PLACE[: b - a], _PLACE[-1])
                yield mix(short.sum(dtype=np.uint64, keepdims=True))[: b - a]
        first = last


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS * BAND_ROWS`` coordinates for each set, none of them empty."""
    out = np.empty((len(sets), BANDS * BAND_ROWS), np.uint32)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) < 1 << 14):
            size += len(sets[last])
            last += 1
        place = (mix(np.concatenate(sets[first:last]) + np.uint64(_BASE)) >> np.uint64(32)).astype(np.uint32)
        offsets = np.cumsum([0, *(len(s) for s in sets[first : last - 1])])
        for turn in range(out.shape[1]):
            x = place + np.uint32(turn)
            x ^= x >> np.uint32(16)
            x *= np.uint32(0x85EBCA6B)
            x ^= x >> np.uint32(13)
            x *= np.uint32(0xC2B2AE35)
            x ^= x >> np.uint32(16)
            out[first:last, turn] = np.minimum.reduceat(x, offsets)
        first = last
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; keys of different bands differ."""
    parts = coordinates.reshape(len(coordinates), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(parts), 0)
    for row in range(BAND_ROWS):
        keys = mix(keys * _PLACE[row] + parts[:, :, row])
    return keys.view(np.int64)


def _describe(rows: dict[str, list]) -> dict[str, list]:
    """Size, digest and band keys of each document's set."""
    sets = list(shingle_sets(rows["text"]))
    full = [i for i, s in enumerate(sets) if len(s)]
    bands: list = [[] for _ in sets]
    for i, keys in zip(full, band_keys(signatures([sets[i] for i in full]))):
        bands[i] = keys
    total = lambda s, add: int((mix(s + np.uint64(add)).sum(dtype=np.uint64) if len(s) else np.uint64(0)).astype(np.int64))
    return {"doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets], "digest_0": [total(s, 1) for s in sets], "digest_1": [total(s, 2) for s in sets], "bands": bands}


def find_links(sets: list[np.ndarray], bands: np.ndarray, min_percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links between sets that share a band key, enough to connect all that are connected."""
    sizes = np.array([len(s) for s in sets])
    offsets = np.cumsum([0, *sizes])
    shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
    root, links = np.arange(len(sets)), []
    marked = np.zeros(int(shingles.max()) + 1, bool)
    for band in range(bands.shape[1]):
        order = np.argsort(bands[:, band], kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(bands[order, band])) + 1):
            for pivot in members:
                if (root[members] == root[members[0]]).all():
                    break
                others = members[root[members] != root[pivot]]
                own = shingles[offsets[pivot] : offsets[pivot + 1]]
                marked[own] = True
                starts = np.cumsum(sizes[others]) - sizes[others]
                at = np.arange(sizes[others].sum()) + np.repeat(offsets[others] - starts, sizes[others])
                shared = np.add.reduceat(marked[shingles[at]], starts, dtype=np.int64) if len(others) else np.zeros(0, np.int64)
                marked[own] = False
                for other in others[100 * shared >= min_percent * (sizes[pivot] + sizes[others] - shared)]:
                    if root[other] != root[pivot]:
                        links.append((int(pivot), int(other)))
                        root[root == root[other]] = root[pivot]
    return links


def group_near_copies(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_shingles,
    component_id, kept``.

    Documents are linked when their sets share at least ``min_percent`` of their union;
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` marks its
    row. Texts without words are linked with nothing. Rows that repeat a ``doc_id`` count as
    one document.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = stage(map_batches(docs.select("doc_id", "text"), _describe, f"doc_id {kind}, n_shingles long, digest_0 long, digest_1 long, bands array<long>"), "shingle-signatures")
    same = ["n_shingles", "digest_0", "digest_1"]
    classes = stage(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "shingle-classes")

    keys = classes.select("node", F.explode("bands").alias("band"))
    shared = stage(keys.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-bands")
    candidates = connected_components(keys.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b")))
    members = stage(candidates.join(classes, "node").select("node", "component", "n_shingles", "bands"), "candidates")
    parts = stage(members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts")), "candidate-parts")

    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(part, other).alias("part_a"), F.greatest(part, other).alias("part_b")))
    dealt = members.join(parts, "component").select("node", "component", "bands", pairs.alias("pairs"))
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(dealt, "node").select("node", "component", "bands", "text", F.explode("pairs").alias("pair"))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        found = find_links(list(shingle_sets(group["text"].tolist())), np.stack(group["bands"].to_list()), min_percent)
        return pd.DataFrame({"a": [nodes[a] for a, _ in found], "b": [nodes[b] for _, b in found]}, columns=["a", "b"])

    links = texts.select("node", "component", "bands", "text", "pair.part_a", "pair.part_b").groupBy("component", "part_a", "part_b").applyInPandas(verify, f"a {kind}, b {kind}")
    linked = connected_components(links)
    named = stage(classes.select(*same, "node").join(linked, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id")), "near-copy-classes")
    component = F.coalesce("component_id", "doc_id")
    return sets.select("doc_id", *same).join(named, same, "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns unchanged."""
    dropped = group_near_copies(docs, min_percent).where("not kept").select(F.col("doc_id").alias("near_copy_id__")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("near_copy_id__"), "left_anti")
