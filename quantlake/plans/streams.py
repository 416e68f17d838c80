"""Streaming jobs run over everything available, then read back from their sinks.

Each job starts its queries with ``trigger(availableNow=True)`` (or the feed's
five-second processing-time trigger), checkpoints under the shared folder and writes
Parquet sinks; the returned DataFrame reads the sink, so results never pass through
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators import feed
from quantlake.operators.arbitrage import arbitrage_alerts
from quantlake.operators.recommend import train_recommender
from quantlake.session import scratch_path
from quantlake.sources.staging import stage
from quantlake.sources.tables import read_table, spread_if_undersplit
from quantlake.streaming import arbitrage as arbitrage_stream
from quantlake.streaming import feed as feed_stream
from quantlake.streaming import signals as signal_stream
from quantlake.streaming import spread as spread_stream
from quantlake.streaming.history import current_rows
from quantlake.streaming.sources import RECORD_SCHEMA, run_available, table_stream


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.subscription_grid(read_table(spark, data_dir, "subscriptions"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tick log as a stream, in one micro-batch. Its files needn't follow each other in
    time, and each slice with earlier ticks would have all rows after them computed again."""
    return table_stream(spark, data_dir, "tick_messages", RECORD_SCHEMA, max_files_per_trigger=None)


def _append(df: DataFrame, sink: str, checkpoint: str, trigger_seconds: int | None = None):
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    return writer.trigger(availableNow=True).start()


def run_sma_consumer(
    spark: SparkSession,
    records: DataFrame,
    grid: DataFrame,
    folder: str,
    quarantine: str,
    checkpoint: str,
    trigger_seconds: int | None = None,
):
    """The live signal consumer: signal rows and the ticks they come from are kept under
    ``folder`` (read them with ``signal_rows``); unusable records, with their reason, go to
    ``quarantine``. Both queries keep their progress under ``checkpoint``. Without
    ``trigger_seconds`` it consumes everything available and returns; with it, it keeps
    running on that trigger and the two started queries are returned."""
    signals = signal_stream.start_sma_signals(records, grid, folder, f"{checkpoint}/signals", trigger_seconds=trigger_seconds)
    rejects = _append(feed.quarantine_bad_ticks(records, grid), quarantine, f"{checkpoint}/quarantine", trigger_seconds)
    if trigger_seconds:
        return signals, rejects
    run_available(signals)
    run_available(rejects)
    return None


def signal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The signal of each tick that ``run_sma_consumer`` has consumed."""
    return current_rows(spark, folder, signal_stream.SIGNAL_SCHEMA)


def stream_sma_signal(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The live signal consumer over all records: moving average and buy/sell flag per tick."""
    work = work_dir or scratch_path(spark, "sma-stream")
    records = _records(spark, data_dir)
    run_sma_consumer(spark, records, _grid(spark, data_dir), f"{work}/signals", f"{work}/quarantine", f"{work}/checkpoint")
    return signal_rows(spark, f"{work}/signals")


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board of latest prices, maintained from the live signals."""
    work = scratch_path(spark, "board-stream")
    stream_sma_signal(spark, data_dir, work)
    signal_stream.refresh_board(spark, f"{work}/signals", f"{work}/board")
    return signal_stream.latest_prices(spark, f"{work}/board")


def stream_ema_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live signals against an exponential average."""
    work = scratch_path(spark, "ema-stream")
    records = _records(spark, data_dir)
    run_available(signal_stream.start_ema_signals(records, _grid(spark, data_dir), f"{work}/signals", f"{work}/checkpoint"))
    return current_rows(spark, f"{work}/signals", signal_stream.EMA_SCHEMA)


def stream_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live price gaps between providers."""
    work = scratch_path(spark, "spread-stream")
    records = _records(spark, data_dir)
    run_available(spread_stream.start_spread(records, _grid(spark, data_dir), f"{work}/spread", f"{work}/checkpoint"))
    return current_rows(spark, f"{work}/spread", spread_stream.SPREAD_SCHEMA, spread_stream.GROUP)


def stream_arbitrage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live arbitrage detector: one alert for each spell in which a market can be bought
    at one provider and sold at another with profit. An alert shows from the micro-batch on
    that holds its first opportunity."""
    work = scratch_path(spark, "arbitrage-stream")
    records = _records(spark, data_dir)
    run_available(arbitrage_stream.start_opportunities(records, _grid(spark, data_dir), f"{work}/opportunities", f"{work}/checkpoint"))
    return arbitrage_alerts(current_rows(spark, f"{work}/opportunities", arbitrage_stream.OPPORTUNITY_SCHEMA, arbitrage_stream.GROUP))


def live_recommendations(spark: SparkSession, data_dir: str, live_from: str = "2024-03-11T06:00:00Z") -> DataFrame:
    """Buy or sell for every tick from ``live_from`` on, by a model that learned from the ticks
    before. The model is trained once and saved; the stream rates ticks with the saved one."""
    work = scratch_path(spark, "recommendations")
    grid, start = _grid(spark, data_dir), F.lit(live_from).cast("timestamp")
    records = spread_if_undersplit(read_table(spark, data_dir, "tick_messages").where(F.col("timestamp") < start))
    trained = train_recommender(stage(feed.subscribed_ticks(records, grid), "training-ticks"), f"{work}/model")
    live = feed.subscribed_ticks(_records(spark, data_dir).where(F.col("timestamp") >= start), grid)
    run_available(signal_stream.start_recommendations(live, f"{work}/model" if trained else None, f"{work}/rated", f"{work}/checkpoint"))
    rated = current_rows(spark, f"{work}/rated", signal_stream.RECOMMENDATION_SCHEMA)
    return rated.select("provider", "symbol", "topic", "partition", "offset", "ts", "close", "up_probability", "recommendation")


def _run_feed(spark: SparkSession, data_dir: str, work: str, trigger_seconds: int) -> str:
    polls = table_stream(spark, data_dir, "ticker_polls", feed_stream.POLL_SCHEMA)
    q = feed_stream.start_ticker_feed(polls, f"{work}/feed", f"{work}/checkpoint/feed", trigger_seconds)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return f"{work}/feed"


def ingest_tick_feed(spark: SparkSession, data_dir: str, trigger_seconds: int = 5) -> DataFrame:
    """Landed ticker snapshots as a stream of ticker rows (five-second trigger)."""
    work = scratch_path(spark, "ticker-feed")
    return feed_stream.read_feed(spark, _run_feed(spark, data_dir, work, trigger_seconds))


def publish_ticks(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish landed ticker snapshots, one topic per provider and market, keyed by
    market: the feed is landed first (once per path and line), then its rows stream to
    the topics. Offline the topic sink is Parquet partitioned by topic. Returns the records."""
    work = scratch_path(spark, "publish")
    feed_dir = _run_feed(spark, data_dir, work, 5)
    records = feed_stream.as_broker_records(feed_stream.feed_stream(spark, feed_dir))
    q = feed_stream.publish(records, f"{work}/topics", f"{work}/checkpoint/topics", bootstrap_servers)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    if bootstrap_servers:
        return feed_stream.as_broker_records(feed_stream.read_feed(spark, feed_dir))
    return spark.read.schema("key binary, value binary, topic string").parquet(f"{work}/topics").select("topic", "key", "value")
