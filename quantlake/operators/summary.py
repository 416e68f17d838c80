"""Yearly extremes: the days with the highest and lowest price, the largest daily
change and the highest volatility of every series.

All four are found in one aggregation over the daily rows instead of four sorts.
NULL values never win and ties go to the earliest date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions.stats import arg_extreme
from quantlake.operators.daily import SERIES_KEYS, daily_max_change, daily_price_stats


def _extreme_day(daily: DataFrame, keys: list[str], measure: str, out: str, largest: bool) -> DataFrame:
    day, value = arg_extreme(F.col(measure), F.col("date"), largest=largest)
    return (
        daily.groupBy(*keys)
        .agg(day.alias("date"), value.alias(out))
        .where(F.col(out).isNotNull())
    )


def max_price_day(daily: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Date with the greatest daily ``max_price`` per series."""
    return _extreme_day(daily, keys, "max_price", "max_price", True)


def min_price_day(daily: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Date with the least daily ``min_price`` per series (zero prices count)."""
    return _extreme_day(daily, keys, "min_price", "min_price", False)


def max_change_day(changes: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Date with the greatest ``daily_change`` per series."""
    return _extreme_day(changes, keys, "daily_change", "daily_change", True)


def max_volatility_day(daily: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Date with the greatest population standard deviation of close per series."""
    return _extreme_day(daily, keys, "volatility", "volatility", True)


def yearly_summary_from_daily(changes: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """The four (date, value) pairs per series from daily rows with ``daily_change``."""
    pairs = [
        ("max_price", "max_price", True),
        ("min_price", "min_price", False),
        ("daily_change", "max_change", True),
        ("volatility", "max_volatility", True),
    ]
    aggs = []
    for measure, out, largest in pairs:
        day, value = arg_extreme(F.col(measure), F.col("date"), largest=largest)
        aggs += [day.alias(f"{out}_date"), value.alias(out)]
    return changes.groupBy(*keys).agg(*aggs)


def yearly_summary(candles: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Per series: dates and values of the highest price, lowest price, largest daily
    change and highest volatility, from minute candles."""
    return yearly_summary_from_daily(daily_max_change(daily_price_stats(candles, keys), keys), keys)
