"""Exact deduplication of documents by deterministic block naming.

Each text is cut into fixed-size blocks. The distinct blocks are sorted and numbered, so
equal blocks get one integer name; then the names of adjacent blocks are paired, the
distinct pairs are numbered in the same way, and so on until every document has one name.
Two documents have the same name exactly when their texts are equal.

Texts are compared after every run of ASCII white space is replaced by one space; a null
text counts as empty. Only names, never texts, travel back to the documents: a block is
looked up by a 128-bit digest that is checked to be free of collisions, and drawn anew with
another seed if it isn't.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.sources.staging import stage

BLOCK_CHARS = 4096


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _blocks(text: Column, size: int) -> Column:
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def _digest(block: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * seed + i), block).alias(f"digest_{i}") for i in (0, 1)]


def _number(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Distinct ``rows`` with an integer ``name`` each, ascending within sorted partitions."""
    return stage(rows.distinct().sortWithinPartitions(*order).select(*keys, F.monotonically_increasing_id().alias("name")), "block-names")


def group_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, keep_id, group_size,
    kept, text_sha256``.

    ``keep_id`` is the smallest ``doc_id`` among equal texts and ``kept`` marks its row.
    Rows that repeat a ``doc_id`` with the same text are all marked alike; a null
    ``doc_id`` is kept only where no copy has one. An empty table gives no rows.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    for seed in count():
        names = _number(
            texts.select(F.explode(_blocks(F.col("text"), block_chars)).alias("block")).select(*_digest(F.col("block"), seed), "block"),
            ["digest_0", "digest_1"], ["block"],
        )
        if names.groupBy("digest_0", "digest_1").count().where("count > 1").isEmpty():
            break

    parts = stage(
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("text_sha256"), _blocks(F.col("text"), block_chars).alias("blocks"))
        .select("row", "doc_id", "text_sha256", F.size("blocks").alias("n"), F.posexplode("blocks").alias("pos", "block"))
        .select("row", "doc_id", "text_sha256", "n", "pos", *_digest(F.col("block"), seed)),
        "document-blocks",
    )
    level = stage(parts.join(names, ["digest_0", "digest_1"]).select("row", "pos", "n", "name"), "block-level")
    found = level.where("n = 1").select("row", F.lit(0).alias("level"), "name")
    longest = level.agg(F.max("n")).first()[0] or 0
    for depth in range(1, max(longest - 1, 0).bit_length() + 1):
        pairs = (
            level.where("n > 1")
            .groupBy("row", "n", F.expr("pos div 2").cast("int").alias("pos"))
            .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        )
        names = _number(pairs.select("left", "right"), ["left", "right"], ["left", "right"])
        level = stage(pairs.join(names, ["left", "right"]).select("row", "pos", F.expr("cast((n + 1) div 2 as int)").alias("n"), "name"), "block-level")
        found = found.unionByName(level.where("n = 1").select("row", F.lit(depth).alias("level"), "name"))

    named = stage(found.join(parts.where("pos = 0").select("row", "doc_id", "text_sha256"), "row"), "document-names")
    groups = stage(named.groupBy("level", "name").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return named.join(groups, ["level", "name"]).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _row_key(doc_id: Column, digest: Column) -> Column:
    return F.concat_ws(":", digest, doc_id.cast("string"))


def drop_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    kept = group_copies(docs, block_chars).where("kept").select(_row_key(F.col("doc_id"), F.col("text_sha256")).alias("copy_key__"))
    keyed = docs.withColumn("copy_key__", _row_key(docs["doc_id"], F.sha2(normalised(docs["text"]), 256)))
    return keyed.join(kept, "copy_key__", "left_semi").dropDuplicates(["copy_key__"]).drop("copy_key__")
