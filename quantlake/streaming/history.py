"""Stream results that don't depend on how the input is cut into micro-batches.

Each micro-batch appends its ticks to a log and then runs a batch operator over what they
change: in each group (a market, or a symbol at all providers), the ticks from the first new
one on, with the few before them that the operator looks back on. Ticks that arrive late so
correct the rows after them. The folder of such a stream holds

- ``ticks``: the log by day, which is also the state a restart goes on from;
- ``days``: the number of ticks of each market and day, and their first time;
- ``rows``: the results. They replace those that earlier micro-batches gave for the same group
  from its first new tick on; ``current_rows`` leaves the replaced ones out.

Each of them consists of blocks. A micro-batch writes one, and every eight blocks of a size are
merged into one of the next size, so that even a stream of millions of micro-batches reads a few
dozen. Which blocks to read follows from the number of micro-batches; nothing lists the others.
A micro-batch that is run again after a failure overwrites its own blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quantlake.operators.signals import KEY, last_ticks
from quantlake.sources.files import _fs, path_exists
from quantlake.sources.versions import current_version, finish_version

DAYS_SCHEMA = "provider string, symbol string, day date, ticks long, first timestamp, block string"
#: Blocks of one size that are merged into one of the next.
FANOUT = 8
PARTS = ["ticks", "days", "rows"]
Block = tuple[int, int]


def blocks_of(batches: int) -> list[Block]:
    """The blocks, as first micro-batch and end, that hold the first ``batches`` ones."""
    found, start = [], 0
    while start < batches:
        size = 1
        while start % (size * FANOUT) == 0 and start + size * FANOUT <= batches:
            size *= FANOUT
        found.append((start, start + size))
        start += size
    return found


def _path(folder: str, part: str, block: Block) -> str:
    return f"{folder}/{part}/block=b{block[0]}-{block[1]}"


def _end(block: str = "block"):
    """The end of a block, by which blocks follow each other in time."""
    return F.substring_index(block, "-", -1).cast("long")


def _read(spark: SparkSession, folder: str, part: str, blocks: list[Block], schema: str | T.StructType) -> DataFrame:
    paths = [path for b in blocks if path_exists(spark, path := _path(folder, part, b))]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{folder}/{part}").parquet(*paths)


def _days_needed(days: DataFrame, batch: int, group: list[str], look_back: int) -> DataFrame:
    """For each market that the batch changes: ``since``, the first new tick of its group, and
    ``from_day``, a day early enough for ``look_back`` ticks before it."""
    new = days.where(_end() == batch + 1).groupBy(*group).agg(F.min("first").alias("since"))
    per_day = days.groupBy(*KEY, "day").agg(F.sum("ticks").alias("ticks")).join(new, group)
    earlier = F.col("day") < F.to_date("since")
    newest_first = Window.partitionBy(*KEY).orderBy(F.desc("day"))
    counted = per_day.withColumn("before", F.sum(F.when(earlier, F.col("ticks")).otherwise(0)).over(newest_first))
    enough = F.max(F.when(earlier & (F.col("before") >= look_back), F.col("day")))
    return counted.groupBy(*KEY).agg(F.first("since").alias("since"), F.coalesce(enough, F.min("day")).alias("from_day"))


def _without_replaced(rows: DataFrame, days: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` less those that a later block of ``days`` replaced."""
    later = Window.partitionBy(*group).orderBy(_end()).rowsBetween(1, Window.unboundedFollowing)
    changes = days.groupBy("block", *group).agg(F.min("first").alias("first"))
    replaced = changes.select("block", *group, F.min("first").over(later).alias("replaced_from"))
    return rows.join(replaced, ["block", *group]).where("replaced_from is null or ts < replaced_from").drop("replaced_from")


def start(
    ticks: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    look_back: int,
    folder: str,
    checkpoint: str,
    group: list[str] = KEY,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Start a stream that keeps ``compute(all ticks)`` up to date under ``folder``.

    ``compute`` is a batch operator whose rows carry ``group`` and the tick's ``ts``, and depend
    on ticks of their group only: earlier ones, of which the last ``look_back`` of each market
    matter. Without ``trigger_seconds`` the query ends when all input is consumed.
    """
    spark = ticks.sparkSession
    log_schema = T.StructType([*ticks.schema.fields, T.StructField("block", T.StringType()), T.StructField("day", T.DateType())])
    merged: dict[int, list[str]] = defaultdict(list)

    def write(df: DataFrame, part: str, block: Block) -> None:
        writer = df.drop("block").write.mode("overwrite")
        (writer.partitionBy("day") if part == "ticks" else writer).parquet(_path(folder, part, block))

    def merge(batch: int) -> None:
        """Merge the blocks that ``batch`` completes. Those merged one turn earlier are removed:
        nobody reads them any more. Only blocks of this run are."""
        size = FANOUT
        while (batch + 1) % size == 0:
            whole = (batch + 1 - size, batch + 1)
            parts = [(start, start + size // FANOUT) for start in range(*whole, size // FANOUT)]
            days = _read(spark, folder, "days", parts, DAYS_SCHEMA)
            write(_read(spark, folder, "ticks", parts, log_schema).hint("rebalance", "day"), "ticks", whole)
            rows = [path for p in parts if path_exists(spark, path := _path(folder, "rows", p))]
            if rows:
                found = spark.read.option("basePath", f"{folder}/rows").parquet(*rows)
                write(_without_replaced(found, days, group).hint("rebalance"), "rows", whole)
            write(days.groupBy(*KEY, "day").agg(F.sum("ticks").alias("ticks"), F.min("first").alias("first")).coalesce(1), "days", whole)
            for path in merged.pop(size, []):
                fs, old = _fs(spark, path)
                fs.delete(old, True)
            merged[size] = [_path(folder, part, p) for p in parts if p in written for part in PARTS]
            written.add(whole)
            written.difference_update(parts)
            size *= FANOUT

    written: set[Block] = set()

    def update(new: DataFrame, batch: int) -> None:
        own = (batch, batch + 1)
        blocks = [*blocks_of(batch), own]
        write(new.withColumn("day", F.to_date("ts")).hint("rebalance", "day"), "ticks", own)
        written.add(own)
        days = _read(spark, folder, "ticks", [own], log_schema).groupBy(*KEY, "day").agg(F.count("*").alias("ticks"), F.min("ts").alias("first"))
        write(days.coalesce(1), "days", own)

        # Kept, as several steps below use it. It has a row for each market that changes, so one partition holds it.
        needed = _days_needed(_read(spark, folder, "days", blocks, DAYS_SCHEMA), batch, group, look_back).repartition(1).persist()
        first_day, first_new = needed.agg(F.min("from_day"), F.min(F.unix_micros("since"))).first()
        if first_day is not None:
            affected = _read(spark, folder, "ticks", [own], log_schema).where("ts is not null").select(*ticks.columns)
            if batch:
                log = _read(spark, folder, "ticks", blocks[:-1], log_schema)
                known = log.where(F.col("day") >= F.lit(first_day)).join(needed, KEY).where(F.col("day") >= F.col("from_day"))
                before = last_ticks(known.where(F.col("ts") < F.col("since")), look_back)
                # Where the new ticks are the latest, this reads nothing: days and files end before them.
                new_from = F.timestamp_micros(F.lit(first_new))
                after = log.where((F.col("day") >= F.to_date(new_from)) & (F.col("ts") >= new_from)).join(needed, KEY).where(F.col("ts") >= F.col("since"))
                affected = affected.unionByName(before.unionByName(after).select(*ticks.columns))
            since = needed.groupBy(*group).agg(F.min("since").alias("since"))
            rows = compute(affected).join(since, group).where(F.col("ts") >= F.col("since")).drop("since")
            write(rows.withColumn("batch", F.lit(batch).cast("long")), "rows", own)
        needed.unpersist()
        merge(batch)
        finish_version(spark, folder, batch)

    writer = ticks.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else {"availableNow": True}
    return writer.trigger(**trigger).start()


def current_rows(spark: SparkSession, folder: str, schema: str, group: list[str] = KEY, since: int = -1) -> DataFrame:
    """The results of such a stream as of its last finished micro-batch, without those that a
    later one replaced. ``since`` leaves out blocks that end with that micro-batch or earlier."""
    last = current_version(spark, folder)
    blocks = [] if last is None else [b for b in blocks_of(last + 1) if b[1] > since + 1]
    rows = _read(spark, folder, "rows", blocks, f"{schema}, block string")
    return _without_replaced(rows, _read(spark, folder, "days", blocks, DAYS_SCHEMA), group).select(*[c for c in rows.columns if c != "block"])
