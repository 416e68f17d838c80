"""One sound candle for each market and minute, from landed files and the exchange backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICES = ["close", "open", "high", "low"]
REPAIRED_COLUMNS = ["coin", "symbol", "year", "timestamp", "open", "high", "low", "close", "volume", "source"]


def file_candles(landed: DataFrame) -> DataFrame:
    """Candles of files named ``{COIN}{QUOTE}_{YEAR}.csv`` in a folder ``{COIN}``, with their market."""
    coin, name = F.regexp_extract("file_path", "([^/]+)/[^/]+$", 1), F.regexp_extract("file_path", "([^/]+)$", 1)
    quote = F.regexp_extract(F.expr("substring(name, length(coin) + 1)"), "^([^_]+)_[0-9]{4}[.]csv$", 1)
    named = landed.withColumn("coin", coin).withColumn("name", name).where(F.col("name").startswith(F.col("coin")) & (F.col("coin") != ""))
    return named.withColumn("quote", quote).where("quote <> ''").withColumn("symbol", F.concat_ws("/", "coin", "quote"))


def repair_candles(landed: DataFrame, backfilled: DataFrame) -> DataFrame:
    """The best sound candle of each market and minute.

    Sound are candles with a time, prices above zero and a low and high around the open and close.
    Landed ones come before backfilled ones. Of several the one with the most volume counts, then
    the one with the higher close, open, high and low.
    """
    columns = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]
    both = file_candles(landed).select(*columns, F.lit("file").alias("source")).unionByName(backfilled.select(*columns, F.lit("backfill").alias("source")))
    sound = both.where("timestamp is not null and open > 0 and high > 0 and low > 0 and close > 0 and low <= least(open, close) and high >= greatest(open, close)")
    best = F.max(F.struct((F.col("source") == "file").alias("landed"), "volume", *PRICES, "source")).alias("best")
    return sound.groupBy("symbol", "timestamp").agg(best).select(
        F.substring_index("symbol", "/", 1).alias("coin"), "symbol", F.year("timestamp").alias("year"), "timestamp", "best.open", "best.high", "best.low", "best.close", "best.volume", "best.source",
    )
