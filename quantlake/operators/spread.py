"""Cross-provider price gaps: every tick against each other provider's latest quote of
the same market (a backward as-of join).

All ticks of a symbol are ordered by record time, provider, partition, offset. Each
tick of provider p is fanned out once per other provider q that subscribes to the
symbol (a fan-out bounded by the subscription grid), and q's own ticks are its quotes.
Within a time chunk of (symbol, q) the latest earlier quote is a running
``last(ignorenulls)``; the latest quote from earlier chunks comes from a small
per-chunk table, so no partition ever holds a whole symbol's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.operators.feed import sized_broadcast
from quantlake.operators.signals import CHUNK_SECONDS, _chunk

SPREAD_COLUMNS = [
    "symbol", "provider", "topic", "partition", "offset", "ts", "close",
    "other_provider", "other_close", "other_ts", "gap", "pct_gap",
]


def cross_provider_spread(ticks: DataFrame, grid: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """One row per tick and other provider that has already quoted the symbol."""
    chunk = _chunk("ts", chunk_seconds)
    base = ticks.select("symbol", "provider", "topic", "partition", "offset", "ts", "close", "percentage").withColumn(
        "_chunk", chunk
    )
    others = sized_broadcast(grid.select("symbol", F.col("provider").alias("other_provider")).distinct(), bound_by=grid)
    probes = (
        base.join(others, "symbol")
        .where(F.col("other_provider") != F.col("provider"))
        .withColumn("_quote", F.lit(None).cast("struct<close:double,ts:timestamp,percentage:double>"))
    )
    quotes = base.withColumn("other_provider", F.col("provider")).withColumn(
        "_quote", F.struct(F.col("close").alias("close"), F.col("ts").alias("ts"), F.col("percentage").alias("percentage"))
    )
    rows = probes.unionByName(quotes)
    order = [F.col("ts"), F.col("provider"), F.col("partition"), F.col("offset"), F.col("topic")]

    within = Window.partitionBy("symbol", "other_provider", "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("_in_chunk", F.last("_quote", ignorenulls=True).over(within))

    # Each provider's latest quote of a chunk, carried to the later chunks of the symbol.
    latest = base.groupBy("symbol", "provider", "_chunk").agg(
        F.max_by(F.struct("close", "ts", "percentage"), F.struct("ts", "partition", "offset", "topic")).alias("_last")
    )
    chunks = latest.select("symbol", "_chunk").distinct().join(others, "symbol")
    earlier = Window.partitionBy("symbol", "other_provider").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.join(latest.withColumnRenamed("provider", "other_provider"), ["symbol", "other_provider", "_chunk"], "left").select(
        "symbol", "other_provider", "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_carry")
    )
    probed = rows.where(F.col("other_provider") != F.col("provider")).join(carry, ["symbol", "other_provider", "_chunk"], "left")
    q = F.coalesce(F.col("_in_chunk"), F.col("_carry"))
    return (
        probed.withColumn("_q", q)
        .where(F.col("_q").isNotNull())
        .select(
            "symbol", "provider", "topic", "partition", "offset", "ts", "close", "other_provider",
            F.col("_q.close").alias("other_close"),
            F.col("_q.ts").alias("other_ts"),
            F.abs(F.col("close") - F.col("_q.close")).alias("gap"),
            F.abs(F.col("percentage") - F.col("_q.percentage")).alias("pct_gap"),
        )
    )


def spread_alerts(spread: DataFrame, min_gap_pct: float = 0.1, max_age_seconds: float = 60.0) -> DataFrame:
    """Gaps of at least ``min_gap_pct`` percent of the close against a quote at most
    ``max_age_seconds`` old."""
    age = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("other_ts"))) / F.lit(1_000_000.0)
    gap_pct = F.col("gap") / F.col("close") * 100.0
    return (
        spread.where(F.col("close") > 0)
        .select(
            "symbol", "provider", "topic", "partition", "offset", "ts", "other_provider",
            gap_pct.alias("gap_pct"), age.alias("age_seconds"),
        )
        .where((F.col("gap_pct") >= min_gap_pct) & (F.col("age_seconds") <= max_age_seconds))
    )


def approx_spread_quantiles(spread: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count, approximate median and 95th percentile of gap / close per symbol."""
    rel = F.col("gap") / F.col("close")
    q = F.percentile_approx(rel, [0.5, 0.95], accuracy)
    return (
        spread.where(F.col("close") > 0)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("symbol", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )
