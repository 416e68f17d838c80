"""Pearson correlation of daily mean closes between coins.

The minute candles are first reduced to one series of daily closes per coin and year label.
The series are then dealt into blocks of coins, and each task correlates all coins of two
blocks as arrays, like one block of a matrix product. So a series is copied once per block of
coins, and no row per pair and day is ever made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions.stats import pearson
from quantlake.operators.daily import daily_mean_close
from quantlake.session import ship_package

#: About as many coins as a block has. A task holds the daily closes of two blocks.
BLOCK_COINS = 256


def distinct_coins(candles: DataFrame) -> DataFrame:
    """(year, coin) pairs that have at least one row with a time and a close."""
    return (
        candles.where(F.col("timestamp").isNotNull() & F.col("close").isNotNull())
        .select("year", "coin")
        .distinct()
    )


def coin_pairs(coins: DataFrame) -> DataFrame:
    """Each unordered pair of different coins of the same year label once (coin_a < coin_b).

    An equi-join on the year with a strict order filter, not a cross join.
    """
    a = coins.select("year", F.col("coin").alias("coin_a"))
    b = coins.select("year", F.col("coin").alias("coin_b"))
    return a.join(b, "year").where(F.col("coin_a") < F.col("coin_b"))


def coin_panel(candles: DataFrame, year: int, coins: list[str]) -> DataFrame:
    """Long panel (coin, date, daily_close) of the listed coins for one year label.

    The coin and year filters are applied before aggregating, so a partitioned lake
    is pruned to just those folders.
    """
    subset = candles.where((F.col("year") == year) & F.col("coin").isin(list(coins)))
    return daily_mean_close(subset).select("coin", "date", "daily_close")


def select_coin_series(panel: DataFrame, coin: str) -> DataFrame:
    """One coin's series from the panel, its value named ``{coin}_close``."""
    return panel.where(F.col("coin") == coin).select("date", F.col("daily_close").alias(f"{coin}_close"))


def align_coin_pair(panel: DataFrame, coin_a: str, coin_b: str) -> DataFrame:
    """Two coins' series on the days both have (NULL closes kept)."""
    return select_coin_series(panel, coin_a).join(select_coin_series(panel, coin_b), "date", "inner")


def _block_moments(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Population moments of all pairs between two blocks of coins, or within one."""
    year, left, right = key
    names, block = table["coin"].to_pylist(), table["block"].to_numpy()
    dates = table["dates"].combine_chunks()
    coin = np.repeat(np.arange(len(names)), dates.value_lengths().to_numpy())
    days, day = np.unique(dates.flatten().to_numpy(), return_inverse=True)
    known, closes = np.zeros((len(names), len(days)), bool), np.zeros((len(names), len(days)))
    known[coin, day] = True
    closes[coin, day] = table["closes"].combine_chunks().flatten().to_numpy()

    def centred(values: np.ndarray, shared: np.ndarray, n: np.ndarray) -> np.ndarray:
        # Taking the least value off first makes equal prices exactly zero.
        values = np.where(shared, values - np.where(shared, values, np.inf).min(1, keepdims=True), 0)
        return np.where(shared, values - values.sum(1, keepdims=True) / n[:, None], 0)

    order = np.array(sorted(range(len(names)), key=names.__getitem__))
    parts = []
    for at, one in enumerate(order):
        others = order[at + 1 :]
        if left != right:
            others = others[block[others] != block[one]]
        shared = known[one] & known[others]
        n = shared.sum(1)
        with np.errstate(all="ignore"):
            x, y = centred(closes[one], shared, n), centred(closes[others], shared, n)
            moments = (x * y).sum(1) / n, np.sqrt((x * x).sum(1) / n), np.sqrt((y * y).sum(1) / n)
        parts.append((np.full(len(others), one), others, n, *moments))
    a, b, n, cov, sd_a, sd_b = map(np.concatenate, zip(*parts))
    coins = pa.array(names, pa.string())
    return pa.table({
        "year": pa.array([year.as_py()] * len(a), year.type), "coin_a": coins.take(pa.array(a)), "coin_b": coins.take(pa.array(b)),
        "n_days": n, "cov": cov, "sd_a": sd_a, "sd_b": sd_b,
    })


def pair_moments(daily: DataFrame, block_coins: int = BLOCK_COINS) -> DataFrame:
    """Population moments of every coin pair (``coin_a < coin_b``) of a year label, over the dates
    both have a non-null close. Coins without any such date aren't paired."""
    valid = daily.where("year is not null and coin is not null and date is not null and daily_close is not null")
    blocks = valid.groupBy("year").agg(F.ceil(F.count_distinct("coin") / block_coins).cast("int").alias("blocks"))
    series = valid.groupBy("year", "coin").agg(F.collect_list(F.struct(F.unix_date("date").alias("date"), "daily_close")).alias("days"))
    placed = series.join(blocks, "year").withColumn("block", F.pmod(F.xxhash64("coin"), "blocks").cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("left"), F.greatest("block", other).alias("right")))
    dealt = placed.select("year", "coin", "block", F.col("days.date").alias("dates"), F.col("days.daily_close").alias("closes"), F.explode(meets).alias("pair"))
    ship_package(daily.sparkSession)
    year = daily.schema["year"].dataType.simpleString()
    return dealt.select("year", "pair.*", "coin", "block", "dates", "closes").groupBy("year", "left", "right").applyInArrow(
        _block_moments, f"year {year}, coin_a string, coin_b string, n_days long, cov double, sd_a double, sd_b double"
    )


def correlation_from_daily(daily: DataFrame, block_coins: int = BLOCK_COINS) -> DataFrame:
    """Correlation for every pair of coins sharing a year label, from daily series. Pairs without
    shared dates have 0 days and NULL. Stage the daily table first: it is read twice."""
    r = pearson(F.col("n_days"), F.col("cov"), F.col("sd_a"), F.col("sd_b"))
    return pair_moments(daily, block_coins).select("year", "coin_a", "coin_b", "n_days", r.alias("correlation"))


def correlation_all_years(candles: DataFrame) -> DataFrame:
    """Correlation of daily mean close for all coin pairs in every year label."""
    return correlation_from_daily(daily_mean_close(candles))


def pairwise_correlation(candles: DataFrame, year: int, coins: list[str]) -> DataFrame:
    """The correlation job for one year label and a coin list."""
    subset = candles.where((F.col("year") == year) & F.col("coin").isin(list(coins)))
    return correlation_all_years(subset).drop("year")
