"""The live producer: exchanges are asked for their current tickers on a timer.

The caller supplies the client, a function of an exchange's name, the markets wanted and the time
of the poll in epoch milliseconds, which returns tickers as JSON text by market. Spark polls in
its tasks, one range of times of one exchange in each, and keeps the time reached in the query's
checkpoint. A restart goes on from there.

What a micro-batch was told is stored before anything else happens, so a ticker is published as
it was received. Only tickers that differ from the market's last one are. The folder holds

- ``polls/batch=N``: the answers that brought something new, and the polls that failed;
- ``topics/batch=N``: the published records;
- ``latest``: the last ticker of each market, with which the next micro-batch begins.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from quantlake.functions.ticker import topic_of
from quantlake.session import use_utc
from quantlake.sources.files import make_folder, path_exists
from quantlake.sources.versions import version_path, write_version

Client = Callable[[str, list[str], int], dict[str, str]]
POLL_SCHEMA = "provider string, symbol string, poll_ms long, line string, opens boolean, closes boolean, error string"
LATEST_SCHEMA = "provider string, symbol string, poll_ms long, line string"
RECORD_SCHEMA = "topic string, key binary, poll_ts timestamp, value binary"
#: Polls of one exchange that one task makes, at most.
POLLS_PER_TASK = 20_000


@dataclass(frozen=True)
class Feed:
    """The markets of one exchange and how often to ask for them."""

    provider: str
    symbols: tuple[str, ...]
    seconds: int


@dataclass
class PollRange(InputPartition):
    feed: Feed
    start: int
    end: int


class PollReader(DataSourceStreamReader):
    """Polls at every multiple of each feed's interval from ``since`` until now."""

    def __init__(self, client: Client, feeds: list[Feed], since: int, clock: Callable[[], int]) -> None:
        self.client, self.feeds, self.since, self.clock = client, feeds, since, clock

    def initialOffset(self) -> dict:
        return {"until": self.since}

    def latestOffset(self) -> dict:
        return {"until": max(self.since, self.clock())}

    def partitions(self, start: dict, end: dict) -> list[PollRange]:
        ranges = []
        for feed in self.feeds:
            step = feed.seconds * 1000
            first = -(-start["until"] // step) * step
            ranges += [PollRange(feed, at, min(end["until"], at + step * POLLS_PER_TASK)) for at in range(first, end["until"], step * POLLS_PER_TASK)]
        return ranges or [PollRange(Feed("", (), 1), 0, 0)]

    def read(self, partition: PollRange) -> Iterator[tuple]:
        """The tickers that differ from the market's one before in this range. ``opens`` marks the
        first of a market, which may repeat the range before, and ``closes`` the last."""
        provider, symbols = partition.feed.provider, list(partition.feed.symbols)
        waiting: dict[str, tuple] = {}
        for at in range(partition.start, partition.end, partition.feed.seconds * 1000):
            try:
                answer = self.client(provider, symbols, at)
            except Exception as failure:  # whatever a client raises concerns this poll only
                yield provider, None, at, None, False, False, f"{type(failure).__name__}: {failure}"
                continue
            for symbol in symbols:
                line, last = answer.get(symbol), waiting.get(symbol)
                if line is not None and (last is None or last[1] != line):
                    if last:
                        yield provider, symbol, *last, False, None
                    waiting[symbol] = (at, line, last is None)
        for symbol, last in waiting.items():
            yield provider, symbol, *last, True, None

    def commit(self, end: dict) -> None:
        """Nothing to clean up: an exchange keeps no position."""


def feeds_of(subscriptions: DataFrame) -> list[Feed]:
    """The enabled subscriptions (a table of settings, one row per exchange) as feeds."""
    rows = subscriptions.where("enabled and poll_seconds > 0").select("provider", F.array_sort(F.array_distinct("symbols")).alias("symbols"), "poll_seconds")
    return [Feed(r.provider, tuple(s for s in r.symbols if s is not None), r.poll_seconds) for r in rows.collect()]


def poll_stream(spark: SparkSession, client: Client, feeds: list[Feed], since: int | None = None, clock: Callable[[], int] | None = None) -> DataFrame:
    """Answers of ``client`` as a stream, from ``since`` (epoch ms, by default now) on."""
    use_utc(spark)
    clock = clock or (lambda: int(time.time() * 1000))
    reader = PollReader(client, feeds, clock() if since is None else since, clock)

    class TickerPolls(DataSource):
        @classmethod
        def name(cls) -> str:
            return "ticker_polls"

        def schema(self) -> str:
            return POLL_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return reader

    spark.dataSource.register(TickerPolls)
    return spark.readStream.format("ticker_polls").load()


def start_producer(polls: DataFrame, folder: str, checkpoint: str, trigger_seconds: int = 5, bootstrap_servers: str | None = None) -> StreamingQuery:
    """Publish each new ticker of ``polls`` to its market's topic, under ``folder`` and, with
    ``bootstrap_servers``, in Kafka. A poll that fails is noted and the next one made."""
    spark = polls.sparkSession
    for part in ("polls", "topics"):
        make_folder(spark, f"{folder}/{part}")

    def publish(answers: DataFrame, batch: int) -> None:
        answers.write.mode("overwrite").parquet(f"{folder}/polls/batch={batch}")
        told = spark.read.schema(POLL_SCHEMA).parquet(f"{folder}/polls/batch={batch}").where("line is not null")
        # The state before this micro-batch, also when it is run again.
        before = version_path(f"{folder}/latest", batch - 1)
        latest = spark.read.schema(LATEST_SCHEMA).parquet(before) if path_exists(spark, before) else spark.createDataFrame([], LATEST_SCHEMA)

        # Only the ends of ranges can repeat a ticker, so only they are put in order.
        ends = told.where("opens or closes").select("provider", "symbol", "poll_ms", "line", "opens").unionByName(latest.withColumn("opens", F.lit(False)))
        in_time = Window.partitionBy("provider", "symbol").orderBy("poll_ms")
        repeated = ends.withColumn("last", F.lag("line").over(in_time)).where("opens and line = last").select("provider", "symbol", "poll_ms")
        records = told.join(repeated, ["provider", "symbol", "poll_ms"], "left_anti").select(
            topic_of(F.col("provider"), F.col("symbol")).alias("topic"), F.encode("symbol", "UTF-8").alias("key"),
            F.timestamp_millis("poll_ms").alias("poll_ts"), F.encode("line", "UTF-8").alias("value"),
        )
        records.write.mode("overwrite").parquet(f"{folder}/topics/batch={batch}")
        if bootstrap_servers:
            stored = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/topics/batch={batch}")
            stored.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
        newest = ends.groupBy("provider", "symbol").agg(F.max("poll_ms").alias("poll_ms"), F.max_by("line", "poll_ms").alias("line"))
        write_version(newest, f"{folder}/latest", batch)

    return polls.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(processingTime=f"{trigger_seconds} seconds").start()


def published_records(spark: SparkSession, folder: str) -> DataFrame:
    """Everything published so far: ``topic, key, poll_ts, value``."""
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/topics").select("topic", "key", "poll_ts", "value")


def failed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """The polls that failed, with the client's error: ``provider, poll_ts, error``."""
    polls = spark.read.schema(POLL_SCHEMA).parquet(f"{folder}/polls")
    return polls.where("error is not null").select("provider", F.timestamp_millis("poll_ms").alias("poll_ts"), "error")
