"""The price-direction job over landed candles and ticker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.ticker import market_of_symbol, usable
from quantlake.operators import direction, feed
from quantlake.plans.candles import landed_candles
from quantlake.plans.ticks import records_for_decoding
from quantlake.sources.landing import is_ingestible
from quantlake.sources.staging import stage


def price_direction_model(spark: SparkSession, data_dir: str, bar_seconds: int = 3600) -> DataFrame:
    """Likely direction of each market's next price, learned from its candles and ticks. A
    market is named by its coin and currency, such as BTCUSDT."""
    file_market = F.regexp_extract("file_path", r"([^/]+)_[^/_]*$", 1)
    candles = landed_candles(spark, data_dir).where(is_ingestible(F.col("file_path"))).select(file_market.alias("market"), F.col("timestamp").alias("ts"), "close")
    ticks = feed.decode(records_for_decoding(spark, data_dir)).where(usable(F.col("t")))
    ticks = ticks.select(market_of_symbol(F.col("t.symbol")).alias("market"), F.col("timestamp").alias("ts"), F.col("t.close").alias("close"))
    bars = direction.price_bars(candles.unionByName(ticks), bar_seconds)
    return direction.price_directions(stage(direction.with_features(bars), "bars"))
