"""Moving-average buy/sell signals over ticks, per provider and market.

Ticks of a (provider, symbol) key are ordered by record time, then partition, offset
and topic. A key can hold a large share of all ticks, so no window here is
partitioned by the key alone: ticks are first cut into time chunks and ranked inside
each chunk, and the per-chunk counts (a small table) give every tick its position in
the key. Averages are then taken in blocks of positions. Window sums are differences
of exact decimal totals of a block, so a buy signal ("B") is decided exactly:
close x n > window sum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.sources.staging import stage

KEY = ["provider", "symbol"]
ORDER = ["ts", "partition", "offset", "topic"]
WINDOW_TICKS = 200
# Width of the time chunks that split a key's ticks across tasks.
CHUNK_SECONDS = 300
# Ticks per block of the second pass; each block carries the previous window as context.
BLOCK_TICKS = 1 << 16

# Closes are split into multiples of this unit and an exact rest below it.
CLOSE_UNIT = 10**12
REST_DECIMAL = "decimal(30,18)"
UNITS_DECIMAL = "decimal(26,0)"
SIGNAL_COLUMNS = [*KEY, "topic", "partition", "offset", "ts", "datetime", "percentage", "close", "sma", "signal"]


def _chunk(ts_col: str = "ts", seconds: int = CHUNK_SECONDS):
    """Time chunk of a tick. Never NULL, so joins on it add no inferred filter that
    would make the two uses of the tick plan differ (and stop Spark reusing its shuffle)."""
    return F.coalesce(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(seconds * 1_000_000)).cast("long"), F.lit(0).cast("long"))


def with_positions(ticks: DataFrame, chunk_seconds: int = CHUNK_SECONDS, range_chunks: int | None = None) -> DataFrame:
    """Add ``_g``, the 1-based position of the tick within its key.

    Ticks are ranked inside chunks: by default record-time chunks of ``chunk_seconds``.
    With ``range_chunks`` the ticks are first range-partitioned by key and full order
    into that many contiguous, sampled-to-balance ranges, which also splits a burst of
    one market sharing a single timestamp (one more shuffle of the ticks). Per-chunk
    counts come from a map-side combined aggregate, not from the ranked rows.
    """
    if range_chunks:
        # Written once: a second run of the partitioning would draw other bounds.
        t = stage(ticks.repartitionByRange(range_chunks, *KEY, *ORDER).withColumn("_chunk", F.spark_partition_id().cast("long")), "tick-ranges")
    else:
        t = ticks.withColumn("_chunk", _chunk("ts", chunk_seconds))
    before = Window.partitionBy(*KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = t.groupBy(*KEY, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select(*KEY, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"))
    rank = F.row_number().over(Window.partitionBy(*KEY, "_chunk").orderBy(*ORDER))
    return t.withColumn("_rn", rank).join(counts, [*KEY, "_chunk"]).withColumn("_g", F.col("_n_before") + F.col("_rn")).drop("_n_before", "_rn", "_chunk")


def last_ticks(ticks: DataFrame, count: int) -> DataFrame:
    """The last ``count`` ticks of each key. Spark drops most others before the shuffle."""
    newest_first = Window.partitionBy(*KEY).orderBy(*[F.col(c).desc() for c in ORDER])
    return ticks.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= count).drop("_rn")


def with_context_blocks(t: DataFrame, block_ticks: int, context: int) -> DataFrame:
    """Cut positions ``_g`` into blocks of ``block_ticks`` and copy the last ``context``
    ticks of every block into the next one (flagged ``_ctx``), so a pass partitioned
    by block sees the history it needs. Adds ``_blk`` and ``_ctx``."""
    if context >= block_ticks:
        raise ValueError("the carried context must be shorter than a block")
    blk = F.coalesce(F.floor((F.col("_g") - 1) / block_ticks).cast("long"), F.lit(0).cast("long"))
    tail = F.pmod(F.col("_g") - 1, F.lit(block_ticks)) >= block_ticks - context
    own = F.struct(blk.alias("_blk"), F.lit(False).alias("_ctx"))
    nxt = F.struct((blk + 1).alias("_blk"), F.lit(True).alias("_ctx"))
    return t.select("*", F.inline(F.when(tail, F.array(own, nxt)).otherwise(F.array(own))))


def whole_units(value: Column) -> Column:
    """How often ``CLOSE_UNIT`` goes into a whole decimal, dropping the rest."""
    unit = F.lit(CLOSE_UNIT).cast("decimal(13,0)")
    return ((value - value % unit) / unit).cast(UNITS_DECIMAL)


def rolling_sma(
    ticks: DataFrame,
    window: int = WINDOW_TICKS,
    chunk_seconds: int = CHUNK_SECONDS,
    block_ticks: int = BLOCK_TICKS,
    range_chunks: int | None = None,
) -> DataFrame:
    """Mean close (``sma``) of each tick and the ``window - 1`` ticks before it, the window's
    length (``n_window``) and whether the close is above the mean (``above``).

    Positions are cut into blocks of ``block_ticks``; the last ``window`` ticks of a block
    are copied into the next block as context, so ``lag`` finds the running total just
    before each window inside one block. A close has three parts with a total each: the
    rest below 10^12 with up to 18 decimals, the multiple of 10^12, and the whole value from
    10^38 on. The first two are exact decimals, so nothing of a close stays in the totals once
    it has left the window. Only closes of the third kind are added up as doubles.
    """
    t = with_context_blocks(with_positions(ticks, chunk_seconds, range_chunks), block_ticks, window)
    unit = F.lit(CLOSE_UNIT).cast("decimal(13,0)")
    whole = F.col("close").try_cast("decimal(38,0)")
    rest = F.coalesce(F.col("close_dec") % unit, whole % unit, F.lit(0)).cast(REST_DECIMAL)
    units = F.coalesce(F.when(F.abs("close") < CLOSE_UNIT, F.lit(0)), whole_units((F.col("close_dec") - F.col("close_dec") % unit).cast("decimal(38,0)")), whole_units(whole), F.lit(0))
    beyond = F.coalesce(F.col("close_dec").cast("double"), whole.cast("double")).isNull()
    t = t.withColumn("_rest", rest).withColumn("_units", units.cast(UNITS_DECIMAL))
    t = t.withColumn("_beyond", F.when(beyond, F.col("close")).otherwise(0.0)).withColumn("_n_beyond", beyond.cast("int"))

    block = Window.partitionBy(*KEY, "_blk").orderBy("_g")
    to_here = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ["_rest", "_units", "_beyond", "_n_beyond"]
    for part in parts:
        t = t.withColumn(f"{part}_total", F.sum(part).over(to_here))
    # A block's total needs no more digits; with more, Spark would round differences.
    t = t.withColumn("_rest_total", F.col("_rest_total").cast("decimal(36,18)")).withColumn("_units_total", F.col("_units_total").cast("decimal(34,0)"))
    for part in parts:
        t = t.withColumn(f"{part}_sum", F.col(f"{part}_total") - F.coalesce(F.lag(f"{part}_total", window).over(block), F.lit(0)))
    n = F.least(F.col("_g"), F.lit(window)).cast("int")
    times = n.cast(f"decimal({len(str(window))},0)")
    rest_above = (F.col("_rest") * times - F.col("_rest_sum")).cast("decimal(35,18)")
    units_above = F.col("_units") * times - F.col("_units_sum")
    # Rests amount to less than 10^12 for each tick of the window, so further apart units decide.
    near = F.abs(units_above) <= 2 * window
    exactly_above = F.when(near, units_above.cast(f"decimal({len(str(2 * window))},0)") * unit + rest_above > 0).otherwise(units_above > 0)
    plain = F.col("_n_beyond_sum") == 0
    mean = (F.col("_units_sum").cast("double") * CLOSE_UNIT + F.col("_rest_sum").cast("double") + F.when(plain, 0.0).otherwise(F.col("_beyond_sum"))) / n
    return (
        t.where(~F.col("_ctx"))
        .withColumn("n_window", n)
        .withColumn("sma", mean)
        .withColumn("above", F.when(plain, exactly_above).otherwise(F.col("close") > F.col("sma")))
        .select(*ticks.columns, "n_window", "sma", "above")
    )


def sma_signal(sma: DataFrame) -> DataFrame:
    """``B`` when the close is strictly above its moving average, else ``S``; decided on
    exact decimals, so equal prices always give ``S``."""
    return sma.withColumn("signal", F.when(F.col("above"), "B").otherwise("S"))


def latest_per_key(signals: DataFrame, columns: list[str]) -> DataFrame:
    """The values of each key's last tick; a partial aggregate, so no key's ticks are
    gathered in one place."""
    order = F.struct(*[F.col(c) for c in ORDER])
    return signals.groupBy(*KEY).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_last")).select(
        *KEY, *[F.col(f"_last.{c}").alias(c) for c in columns]
    )


# --- exponential moving average ---------------------------------------------------------

EMA_SPAN = 200


def _alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def rolling_ema(
    ticks: DataFrame, span: int = EMA_SPAN, chunk_seconds: int = CHUNK_SECONDS, range_chunks: int | None = None
) -> DataFrame:
    """Exponential moving average of the close (first value = first close; then
    ema += a (close - ema) with a = 2 / (span + 1)), with ``B`` when close > ema.

    The recurrence is evaluated without a sequential scan. With d = 1 - a, the r-th tick of
    a block of positions has the average d^r * (carry + sum(a x_i d^-i)), where the carry is
    the average at the end of the block before. A block's length makes d^length e^-100, so
    powers stay far from overflow, and a carry is the sum of what the last seven blocks
    and the first close left: anything older is below the smallest double.
    """
    a = _alpha(span)
    d = 1.0 - a
    length = math.ceil(-100.0 / math.log(d))
    t = with_positions(ticks.select(*KEY, "topic", "partition", "offset", "ts", "close"), chunk_seconds, range_chunks)
    t = t.withColumn("_blk", F.floor((F.col("_g") - 1) / length)).withColumn("_r", F.col("_g") - F.col("_blk") * length)
    power = lambda exponent: F.pow(F.lit(d), exponent)

    blocks = t.groupBy(*KEY, "_blk").agg(
        F.sum(a * F.col("close") * power(length - F.col("_r"))).alias("_left"), F.max(F.when(F.col("_g") == 1, F.col("close"))).alias("_first")
    )
    by_key = Window.partitionBy(*KEY).orderBy("_blk")
    carry = F.first("_first").over(by_key) * power(F.col("_blk") * length)
    for back in range(1, 8):
        carry += F.coalesce(F.lag("_left", back).over(by_key), F.lit(0.0)) * d ** (length * (back - 1))
    carries = blocks.select(*KEY, "_blk", carry.alias("_carry"))

    to_here = Window.partitionBy(*KEY, "_blk").orderBy("_g").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_block = F.sum(a * F.col("close") * power(-F.col("_r"))).over(to_here)
    return (
        t.withColumn("_in_block", in_block)
        .join(carries, [*KEY, "_blk"])
        .withColumn("ema", power(F.col("_r")) * (F.col("_carry") + F.col("_in_block")))
        .withColumn("signal", F.when(F.col("close") > F.col("ema"), "B").otherwise("S"))
        .drop("_blk", "_r", "_g", "_in_block", "_carry")
    )
