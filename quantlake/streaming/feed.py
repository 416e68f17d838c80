"""Landed ticker snapshot files as a stream, and publishing ticks to broker topics.

Snapshot files land at ``.../tickers/{provider}/{YYYY-MM-DD}/{HH}00-{shard}.jsonl``;
the provider is known only from the path. A file landed twice is read once: the file
source skips paths it has seen, and each micro-batch is appended to the feed table
only after removing (path, line) rows already there. That check reads just the
landing days the batch touches (the table is partitioned by day), so it keeps no
unbounded state and never drops a late file. Re-running a failed batch appends
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.functions.ticker import parse_ticker, topic_of, usable
from quantlake.session import use_utc
from quantlake.sources.files import path_exists

POLL_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("line", T.StringType())])
FEED_COLUMNS = ["provider", "symbol", "topic", "exchange_ts", "datetime", "close", "percentage", "line"]


def ticker_file_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    """Lines of landed ``*.jsonl`` snapshot files with their file path, as a stream."""
    use_utc(spark)
    return (
        spark.readStream.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.jsonl")
        .text(landing_root)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    )


def provider_of_path(path):
    return F.regexp_extract(path, r"landing/tickers/([^/]+)/", 1)


# End of the year 9999; epoch milliseconds beyond it are no time.
LATEST_MS = 253_402_300_799_999


def landing_day(path):
    """The landing date folder of a snapshot path, as text (NULL if absent)."""
    day = F.regexp_extract(path, r"landing/tickers/[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(day != "", day)


def accepted_lines(polls: DataFrame) -> DataFrame:
    """Ticker rows of (path, line) rows whose line is a JSON object with a string symbol
    and a numeric close, with the landing day and a digest of the line for de-duplication."""
    p = parse_ticker(polls.where(F.col("line").isNotNull()), "line").where(usable(F.col("t")))
    provider = provider_of_path(F.col("path"))
    return p.select(
        provider.alias("provider"),
        F.col("t.symbol").alias("symbol"),
        topic_of(provider, F.col("t.symbol")).alias("topic"),
        F.when(F.abs("t.exchange_ms") <= LATEST_MS, F.timestamp_millis(F.col("t.exchange_ms"))).alias("exchange_ts"),
        F.col("t.datetime").alias("datetime"),
        F.col("t.close").alias("close"),
        F.col("t.percentage").alias("percentage"),
        "line",
        "path",
        F.md5(F.col("line")).alias("line_md5"),
        F.coalesce(landing_day(F.col("path")), F.lit("unknown")).alias("day"),
    )


def append_new_lines(batch: DataFrame, feed_dir: str) -> None:
    """Append a micro-batch of accepted rows, skipping (path, line) already in the table."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["path", "line_md5"])
    if path_exists(spark, feed_dir):
        days = [r.day for r in fresh.select("day").distinct().collect()]  # a handful of dates
        seen = spark.read.parquet(feed_dir).where(F.col("day").isin(days)).select("path", "line_md5")
        fresh = fresh.join(seen, ["path", "line_md5"], "left_anti")
    fresh.write.mode("append").partitionBy("day").parquet(feed_dir)


def start_ticker_feed(polls: DataFrame, feed_dir: str, checkpoint: str, trigger_seconds: int = 5):
    """Land accepted ticker rows of a (path, line) stream into the feed table."""
    return (
        accepted_lines(polls).writeStream.foreachBatch(lambda b, _epoch: append_new_lines(b, feed_dir))
        .option("checkpointLocation", checkpoint).trigger(processingTime=f"{trigger_seconds} seconds").start()
    )


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spark.read.parquet(feed_dir).select(*FEED_COLUMNS)


def feed_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The feed table's rows as a stream, for publishing."""
    schema = T.StructType(
        [
            T.StructField("provider", T.StringType()), T.StructField("symbol", T.StringType()),
            T.StructField("topic", T.StringType()), T.StructField("exchange_ts", T.TimestampType()),
            T.StructField("datetime", T.StringType()), T.StructField("close", T.DoubleType()),
            T.StructField("percentage", T.DoubleType()), T.StructField("line", T.StringType()),
            T.StructField("path", T.StringType()), T.StructField("line_md5", T.StringType()),
            T.StructField("day", T.StringType()),
        ]
    )
    return spark.readStream.schema(schema).option("basePath", feed_dir).parquet(feed_dir)


def as_broker_records(feed: DataFrame) -> DataFrame:
    """(topic, key, value) records: keyed by market so one market stays in one partition."""
    return feed.select("topic", F.encode(F.col("symbol"), "UTF-8").alias("key"), F.encode(F.col("line"), "UTF-8").alias("value"))


def publish(records: DataFrame, sink_dir: str, checkpoint: str, bootstrap_servers: str | None = None, trigger_seconds: int = 5):
    """Write (topic, key, value) records to Kafka, or offline to Parquet files
    partitioned by topic; returns the started query."""
    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=f"{trigger_seconds} seconds")
    if bootstrap_servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).start()
    return writer.format("parquet").partitionBy("topic").option("path", sink_dir).start()
