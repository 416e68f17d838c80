"""Daily statistics of candle closes.

Only ``close`` is used. Days are UTC calendar dates; the year label is carried as a
key, not used as a time filter, so a file's next-year minutes form their own dates.
Rows without a timestamp are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.stats import stable_mean
from quantlake.functions.time import utc_date

SERIES_KEYS = ["coin", "year"]


def daily_price_stats(candles: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Highest, lowest and population standard deviation of the close per key and date.

    Repeated rows count as often as they occur; a date whose closes are all NULL has
    NULL in all three; one value has deviation 0. The aggregate is computed map-side
    first, so only one row per key, date and task is shuffled.
    """
    return (
        candles.where(F.col("timestamp").isNotNull())
        .groupBy(*keys, utc_date(F.col("timestamp")).alias("date"))
        .agg(
            F.max("close").alias("max_price"),
            F.min("close").alias("min_price"),
            F.stddev_pop("close").alias("volatility"),
        )
    )


def daily_max_change(daily: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Absolute change of each date's ``max_price`` from the previous date present.

    The previous date is the latest earlier one of the same series, however far back;
    the first date and NULL maxima give NULL. The window holds at most one row per
    day of a series, so its partitions stay small at any data volume.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    prev = F.lag("max_price").over(w)
    return daily.withColumn("prev_max_price", prev).withColumn(
        "daily_change", F.abs(F.col("max_price") - F.col("prev_max_price"))
    )


def daily_mean_close(candles: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Mean of the non-null closes per key and UTC date, and the number of rows.

    This is the series the correlation job compares. The mean is exact for a day of
    equal prices, so a constant coin stays exactly constant.
    """
    return (
        candles.where(F.col("timestamp").isNotNull())
        .groupBy(*keys, utc_date(F.col("timestamp")).alias("date"))
        .agg(stable_mean(F.col("close")).alias("daily_close"), F.count(F.lit(1)).alias("rows"))
    )
