"""Candle analyses over the lake built from landed candle files.

The landed rows carry their file path; the lake view derives coin and year label from
it (see ``quantlake.sources.landing``). Parameters default to those of the batch
jobs: seven major coins (BNB, BTC, DOGE, ETH, SOL, USDC, XRP), year 2022 for correlation, five percent and one day
for anomaly counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.text import or_none, shortest_plain_text, shortest_text
from quantlake.operators import anomalies, correlation, daily, inventory, summary
from quantlake.session import scratch_path
from quantlake.sources.landing import lake_rows
from quantlake.sources.sinks import write_text_lines
from quantlake.sources.staging import stage
from quantlake.sources.tables import read_table

# Coins the correlation job compares by default.
DEFAULT_COINS = ["BNB", "BTC", "DOGE", "ETH", "SOL", "USDC", "XRP"]


def landed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed candle rows (one per CSV data line, with its file path)."""
    return read_table(spark, data_dir, "candle_csv")


def lake(spark: SparkSession, data_dir: str, coins: list[str] | None = None) -> DataFrame:
    """The lake rows of every ingestible landed file."""
    return lake_rows(landed_candles(spark, data_dir), coins)


# --- daily statistics and yearly extremes -------------------------------------------


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and population deviation of the close per coin, year label and UTC date."""
    return daily.daily_price_stats(lake(spark, data_dir))


def daily_max_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's highest close, the previous date's, and the absolute change between them."""
    d = daily.daily_max_change(daily.daily_price_stats(lake(spark, data_dir)))
    return d.select("coin", "year", "date", "max_price", "prev_max_price", "daily_change")


def max_price_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and year label, the date with the highest daily maximum close."""
    return summary.max_price_day(daily.daily_price_stats(lake(spark, data_dir)))


def min_price_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and year label, the date with the lowest daily minimum close."""
    return summary.min_price_day(daily.daily_price_stats(lake(spark, data_dir)))


def max_change_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and year label, the date whose daily maximum moved most from the previous date."""
    return summary.max_change_day(daily.daily_max_change(daily.daily_price_stats(lake(spark, data_dir))))


def max_volatility_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and year label, the date with the highest population deviation of close."""
    return summary.max_volatility_day(daily.daily_price_stats(lake(spark, data_dir)))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per coin and year label, the days and values of the highest price,
    lowest price, largest daily change and highest volatility."""
    return summary.yearly_summary(lake(spark, data_dir))


def summary_lines(rows: DataFrame) -> DataFrame:
    """The four lines the yearly analysis prints for each coin and year of lake rows."""
    templates = [
        ("Maximum Price in the Year: ", "max_price", " with $"),
        ("Minimum Price in the Year: ", "min_price", " with $"),
        ("Maximum Daily Change: ", "max_change", " with a change of $"),
        ("Highest Volatility Day: ", "max_volatility", " with a volatility of "),
    ]
    lines = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("line_no"),
                F.concat(
                    F.lit(head),
                    or_none(F.date_format(F.col(f"{value}_date"), "yyyy-MM-dd")),
                    F.lit(mid),
                    or_none(shortest_plain_text(F.col(value))),
                ).alias("line"),
            )
            for i, (head, value, mid) in enumerate(templates)
        ]
    )
    return summary.yearly_summary(rows).select("coin", "year", F.inline(lines))


def summary_report_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four lines the yearly analysis prints per coin and year, also written to a
    text sink (``out_dir``, a fresh shared folder by default)."""
    report = summary_lines(lake(spark, data_dir))
    return write_text_lines(report, out_dir or scratch_path(spark, "summary-report"), ["coin", "year", "line_no"])


# --- anomalies -----------------------------------------------------------------------


def timeframe_bucket(spark: SparkSession, data_dir: str, timeframe: str = "3h") -> DataFrame:
    """Every timed lake row with the width and start of its bucket of ``timeframe``."""
    return inventory.timeframe_bucket(lake(spark, data_dir), timeframe)


def resample_mean_close(spark: SparkSession, data_dir: str, timeframe: str = "1h") -> DataFrame:
    """Mean close and row count per coin, year label and bucket of ``timeframe``."""
    return anomalies.resample_mean_close(lake(spark, data_dir), timeframe)


def bucket_returns(spark: SparkSession, data_dir: str, timeframe: str = "1h") -> DataFrame:
    """Per bucket: mean close, the previous bucket's, and the return between them."""
    return anomalies.bucket_returns(lake(spark, data_dir), timeframe)


def return_anomalies(spark: SparkSession, data_dir: str, timeframe: str = "1h", anomaly_percent: float = 2.0) -> DataFrame:
    """The buckets whose return is beyond ``anomaly_percent`` percent either way."""
    return anomalies.return_anomalies(anomalies.bucket_returns(lake(spark, data_dir), timeframe), anomaly_percent)


def count_anomalies(
    spark: SparkSession,
    data_dir: str,
    timeframe: str = "1d",
    anomaly_percent: float = 5.0,
    coin: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """The anomaly detection job; ``coin`` and ``year`` narrow it to one series."""
    rows = lake(spark, data_dir)
    if coin is not None:
        rows = rows.where(F.col("coin") == coin)
    if year is not None:
        rows = rows.where(F.col("year") == year)
    return anomalies.count_anomalies(rows, timeframe, anomaly_percent)


def anomaly_lines(counts: DataFrame) -> DataFrame:
    """The line the anomaly job prints for each series of ``count_anomalies``."""
    return counts.select("coin", "year", F.concat(F.lit("Number of anomalies detected: "), F.col("anomalies").cast("string")).alias("line"))


def anomaly_report_lines(
    spark: SparkSession, data_dir: str, timeframe: str = "1d", anomaly_percent: float = 5.0, out_dir: str | None = None
) -> DataFrame:
    """The line the anomaly job prints for each coin and year label, also written to a
    text sink."""
    report = anomaly_lines(anomalies.count_anomalies(lake(spark, data_dir), timeframe, anomaly_percent))
    return write_text_lines(report, out_dir or scratch_path(spark, "anomaly-report"), ["coin", "year"])


def anomaly_count_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly counts per coin and year for every timeframe and a set of thresholds."""
    return anomalies.anomaly_count_grid(lake(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate 50/90/99 % quantiles of hourly |return| per coin and year."""
    return anomalies.approx_return_quantiles(anomalies.bucket_returns(lake(spark, data_dir), "1h"))


# --- correlation ---------------------------------------------------------------------


def daily_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close and row count per coin, year label and UTC date."""
    return daily.daily_mean_close(lake(spark, data_dir))


def union_coin_panel(spark: SparkSession, data_dir: str, year: int = 2022, coins: list[str] = DEFAULT_COINS) -> DataFrame:
    """Long panel (coin, date, daily_close) of the listed coins for one year label."""
    return correlation.coin_panel(lake(spark, data_dir), year, coins)


def distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (year label, coin) pairs with at least one timed row with a close."""
    return correlation.distinct_coins(lake(spark, data_dir))


def coin_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered pair of different coins sharing a year label."""
    return correlation.coin_pairs(correlation.distinct_coins(lake(spark, data_dir)))


def select_coin_series(spark: SparkSession, data_dir: str, coin: str = "ETH", year: int = 2022) -> DataFrame:
    """One coin's daily mean series from the panel, named ``{coin}_close``."""
    return correlation.select_coin_series(correlation.coin_panel(lake(spark, data_dir), year, DEFAULT_COINS), coin)


def align_coin_pair(spark: SparkSession, data_dir: str, year: int = 2022, coin_a: str = "BTC", coin_b: str = "ETH") -> DataFrame:
    """Two coins' daily mean series on the dates both have, for one year label."""
    return correlation.align_coin_pair(correlation.coin_panel(lake(spark, data_dir), year, [coin_a, coin_b]), coin_a, coin_b)


def correlate(rows: DataFrame) -> DataFrame:
    """Correlation of daily mean close for every coin pair of each year label of lake rows. The
    daily closes are aggregated once and staged, since the pair list and both sides of the
    join read them."""
    return correlation.correlation_from_daily(stage(daily.daily_mean_close(rows), "daily-close"))


def pairwise_correlation(spark: SparkSession, data_dir: str, year: int = 2022, coins: list[str] = DEFAULT_COINS) -> DataFrame:
    """The correlation job: every pair of the listed coins with data in ``year``."""
    return correlate(lake(spark, data_dir, coins).where(F.col("year") == year)).drop("year")


def correlation_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily mean close for every coin pair of every year label."""
    return correlate(lake(spark, data_dir))


def correlation_lines(correlations: DataFrame) -> DataFrame:
    """The line the correlation job prints for each pair."""
    line = F.concat(
        F.lit("Correlation between "), F.col("coin_a"), F.lit(" and "), F.col("coin_b"), F.lit(": "),
        or_none(shortest_text(F.col("correlation"))),
    )
    return correlations.select("coin_a", "coin_b", line.alias("line"))


def correlation_report_lines(
    spark: SparkSession, data_dir: str, year: int = 2022, coins: list[str] = DEFAULT_COINS, out_dir: str | None = None
) -> DataFrame:
    """The lines the correlation job prints, one per pair, also written to a text sink."""
    report = correlation_lines(pairwise_correlation(spark, data_dir, year, coins))
    return write_text_lines(report, out_dir or scratch_path(spark, "correlation-report"), ["coin_a", "coin_b"])


# --- lake inventory and row keys -----------------------------------------------------


def discover_candle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed files an ingest reads, with coin, year label and row count."""
    return inventory.discover_candle_files(landed_candles(spark, data_dir))


def candle_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: ingestibility, year label and counts of the defects found."""
    return inventory.candle_file_audit(landed_candles(spark, data_dir))


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and year partition: files, rows, time coverage and defects."""
    return inventory.lake_inventory(landed_candles(spark, data_dir))


def time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lake row with epoch seconds, day text, second text and UTC date."""
    return inventory.with_time_keys(lake(spark, data_dir))


def preview_candles(spark: SparkSession, data_dir: str, coin: str = "BTC", year: int = 2021) -> DataFrame:
    """The 20 earliest candles of one coin and year label, in time order."""
    rows = lake(spark, data_dir).where((F.col("coin") == coin) & (F.col("year") == year))
    return inventory.preview_candles(rows)
