"""One-minute candles from live ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions.ticker import topic_of


def candles_from_ticks(ticks: DataFrame) -> DataFrame:
    """One row per provider, market and minute that has a tick: first, highest, lowest and
    last close and the number of ticks. A tick whose symbol isn't its topic's is left out,
    so no candle mixes two markets. ``coin`` and ``year`` are the keys of the candle lake."""
    own = ticks.where(F.col("topic") == topic_of(F.col("provider"), F.col("symbol")))
    order = F.struct("ts", "partition", "offset")
    return (
        own.groupBy("provider", "symbol", F.date_trunc("minute", "ts").alias("timestamp"))
        .agg(F.min_by("close", order).alias("open"), F.max("close").alias("high"), F.min("close").alias("low"), F.max_by("close", order).alias("close"), F.count(F.lit(1)).alias("ticks"))
        .withColumn("coin", F.substring_index("symbol", "/", 1))
        .withColumn("year", F.year("timestamp"))
    )
