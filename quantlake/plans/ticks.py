"""Tick analyses over broker records of ticker messages.

Inputs are the record table (``tick_messages``: Kafka's columns), the feed settings
(``subscriptions``) and committed consumer positions (``consumer_commits``). The live
consumer semantics are reproduced in batch: 200-tick simple moving average, exact
buy/sell flag, latest-price board, cross-provider gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.text import or_none, shortest_text
from quantlake.operators import arbitrage, feed, signals, spread, tick_candles
from quantlake.session import scratch_path
from quantlake.sources.sinks import write_table, write_text_lines
from quantlake.sources.staging import stage
from quantlake.sources.tables import read_table, spread_if_undersplit


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broker records of ticker messages."""
    return read_table(spark, data_dir, "tick_messages")


def records_for_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records about to be JSON-decoded, spread over all cores if the table is under-split."""
    return spread_if_undersplit(records(spark, data_dir))


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enabled (provider, symbol, topic) subscriptions."""
    return feed.subscription_grid(read_table(spark, data_dir, "subscriptions"))


def ticks(spark: SparkSession, data_dir: str, number_text: bool = False) -> DataFrame:
    """Usable subscribed ticks (see ``quantlake.operators.feed.subscribed_ticks``),
    decoded once and staged: the signal and spread passes read the narrow typed
    table instead of parsing every message again."""
    return stage(feed.subscribed_ticks(records_for_decoding(spark, data_dir), grid(spark, data_dir), number_text), "ticks")


def subscription_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider and market pairs the consumers read, with their topic names."""
    return grid(spark, data_dir)


def subscribe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the subscribed topics, unchanged, with the grid's provider."""
    return feed.subscribe(records(spark, data_dir), grid(spark, data_dir))


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tick rows of every record with a string symbol and a numeric close."""
    return feed.decode_ticks(records_for_decoding(spark, data_dir))


def encode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact JSON payload per subscribed tick: symbol, close, datetime, percentage
    (a missing or non-numeric percentage and a non-string datetime are written as null)."""
    t = feed.subscribed_ticks(records_for_decoding(spark, data_dir), grid(spark, data_dir))
    payload = F.to_json(
        F.struct(
            F.col("symbol").alias("symbol"),
            F.col("close").alias("close"),
            F.col("datetime").alias("datetime"),
            F.col("percentage").alias("percentage"),
        ),
        {"ignoreNullFields": "false"},
    )
    return t.select("topic", "partition", "offset", payload.alias("payload"))


def quarantine_bad_ticks(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Unusable records with their reason, appended to a quarantine table and returned."""
    rejects = feed.quarantine_bad_ticks(records_for_decoding(spark, data_dir), grid(spark, data_dir))
    target = quarantine_dir or scratch_path(spark, "quarantine")
    write_table(rejects, target)
    return spark.read.parquet(target)


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: damaged, repeated and mislabelled messages."""
    return feed.tick_quality_report(records_for_decoding(spark, data_dir))


def tick_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: volumes, partitions, time coverage and whether it is subscribed."""
    return feed.tick_topics(records(spark, data_dir), grid(spark, data_dir))


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each feed consumer group resumes on each subscribed topic partition."""
    return feed.group_start_positions(
        records(spark, data_dir), grid(spark, data_dir), read_table(spark, data_dir, "consumer_commits")
    )


def _signals(spark: SparkSession, data_dir: str, number_text: bool = False) -> DataFrame:
    return signals.sma_signal(signals.rolling_sma(ticks(spark, data_dir, number_text)))


def rolling_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick: window length and 200-tick moving average of the close."""
    s = signals.rolling_sma(ticks(spark, data_dir))
    return s.select("provider", "symbol", "topic", "partition", "offset", "ts", "close", "n_window", "sma")


def sma_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick: moving average and the exact buy/sell flag."""
    return _signals(spark, data_dir).select(*signals.SIGNAL_COLUMNS)


def latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and market: close, datetime and signal of the last tick."""
    recent = signals.last_ticks(ticks(spark, data_dir), signals.WINDOW_TICKS)
    return signals.latest_per_key(
        signals.sma_signal(signals.rolling_sma(recent)), ["close", "datetime", "signal", "ts", "topic", "partition", "offset"]
    )


def signal_report_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The line the live consumer prints per tick, also written to a text sink in tick
    order. Numbers print as the consumer prints a parsed JSON value: integers as
    written, other numbers as their shortest round-trip text."""
    s = _signals(spark, data_dir, number_text=True)
    close = F.coalesce(F.col("close_int"), shortest_text(F.col("close_num")))
    pct = F.coalesce(F.col("percentage_int"), shortest_text(F.col("percentage_num")))
    line = F.concat(
        F.col("provider"), F.lit(" - "), F.col("symbol"), F.lit(" - "), or_none(F.col("datetime")), F.lit(" - "),
        or_none(pct), F.lit("% - "), close,
        F.lit(" - Signal: "), F.col("signal"),
    )
    report = s.select("topic", "partition", "offset", line.alias("line"))
    return write_text_lines(report, out_dir or scratch_path(spark, "signal-report"), ["topic", "partition", "offset"])


def resume_signals_from_commits(spark: SparkSession, data_dir: str, commits_dir: str | None = None) -> DataFrame:
    """Signals a restarted group emits: windows span all ticks, output starts at the
    group's positions. The new positions (next offset to read) are appended to a
    commit log (``commits_dir``, a fresh shared folder by default)."""
    starts = feed.group_start_positions(
        records(spark, data_dir), grid(spark, data_dir), read_table(spark, data_dir, "consumer_commits")
    ).select("group_id", "topic", "partition", "start_offset")
    starts = stage(starts, "start-positions")
    s = _signals(spark, data_dir)
    s = s.join(feed.sized_broadcast(starts), ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))
    out = stage(s.select("group_id", "provider", "symbol", "topic", "partition", "offset", "ts", "close", "sma", "signal"), "resumed-signals")
    write_table(feed.next_commits(out), commits_dir or scratch_path(spark, "consumer-commits"))
    return out.drop("group_id")


def rolling_ema_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick: 200-period exponential average of the close and its buy/sell flag."""
    e = signals.rolling_ema(ticks(spark, data_dir))
    return e.select("provider", "symbol", "topic", "partition", "offset", "ts", "close", "ema", "signal")


def cross_provider_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick and other provider: the gap to that provider's latest quote."""
    return spread.cross_provider_spread(ticks(spark, data_dir), grid(spark, data_dir))


def spread_alerts(spark: SparkSession, data_dir: str, min_gap_pct: float = 0.1, max_age_seconds: float = 60.0) -> DataFrame:
    """Gaps of at least ``min_gap_pct`` percent against quotes at most ``max_age_seconds`` old."""
    return spread.spread_alerts(cross_provider_spread(spark, data_dir), min_gap_pct, max_age_seconds)


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: count, approximate median and 95th percentile of gap / close."""
    return spread.approx_spread_quantiles(cross_provider_spread(spark, data_dir))


def spread_report_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The line the consumer's price-difference helper prints for each gap between a
    tick and another provider's latest quote, also written to a text sink."""
    gaps = cross_provider_spread(spark, data_dir)
    line = F.concat(F.lit("Difference for "), F.col("symbol"), F.lit(": "), shortest_text(F.col("gap")))
    report = gaps.select("topic", "partition", "offset", "other_provider", line.alias("line"))
    return write_text_lines(report, out_dir or scratch_path(spark, "spread-report"), ["topic", "partition", "offset", "other_provider"])


def arbitrage_opportunities(spark: SparkSession, data_dir: str, fee: float = 0.0005, max_age_seconds: int = 60) -> DataFrame:
    """Every moment at which a market could be bought at one provider and sold at another
    with profit after fees."""
    markets = grid(spark, data_dir)
    quotes = stage(arbitrage.market_quotes(records_for_decoding(spark, data_dir), markets), "quotes")
    return arbitrage.arbitrage_opportunities(quotes, markets, fee, max_age_seconds)


def candles_from_ticks(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """One-minute candles of the live feed, written to a lake partitioned by coin and year,
    where they replace the coin-years they belong to. A fresh shared folder is the default."""
    root = lake_root or scratch_path(spark, "tick-candles")
    candles = tick_candles.candles_from_ticks(ticks(spark, data_dir)).hint("rebalance", "coin", "year")
    candles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("coin", "year").parquet(root)
    return spark.read.schema(candles.schema).parquet(root).select("provider", "symbol", "timestamp", "open", "high", "low", "close", "ticks")
