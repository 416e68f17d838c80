"""The ticker feed: subscriptions, broker records and their decoding.

Records carry Kafka's columns (key, value, topic, partition, offset, timestamp). The
topic of a provider's market is ``{provider}_{symbol without /}``. A consumer reads
the topics of the enabled subscriptions; a record is a usable tick when its JSON value
is an object with a string symbol listed by that provider (exact case) and a numeric,
non-null close. Unusable records are set aside with a reason instead of stopping the
feed.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions.ticker import market_of_topic, parse_ticker, provider_of_topic, topic_of, usable

# Largest subscription grid that is broadcast to the record scan; larger grids are
# shuffle-joined instead.
GRID_BROADCAST_ROWS = 100_000

TICK_COLUMNS = ["provider", "symbol", "topic", "partition", "offset", "ts", "datetime", "percentage", "close", "close_dec"]


def subscription_grid(subscriptions: DataFrame) -> DataFrame:
    """Distinct (provider, symbol, topic) of the enabled subscriptions."""
    return (
        subscriptions.where(F.col("enabled"))
        .select("provider", F.explode("symbols").alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
        .withColumn("topic", topic_of(F.col("provider"), F.col("symbol")))
    )


_BOUNDED: "weakref.WeakKeyDictionary[DataFrame, bool]" = weakref.WeakKeyDictionary()


def _has_at_most(df: DataFrame, max_rows: int) -> bool:
    try:
        known = _BOUNDED.get(df)
    except TypeError:
        known = None
    if known is None:
        known = df.limit(max_rows + 1).count() <= max_rows
        try:
            _BOUNDED[df] = known
        except TypeError:
            pass
    return known


def sized_broadcast(small: DataFrame, max_rows: int = GRID_BROADCAST_ROWS, bound_by: DataFrame | None = None) -> DataFrame:
    """Broadcast ``small`` only after checking its row count (or that of ``bound_by``,
    a table it is derived from with no more rows, such as the subscription grid);
    otherwise leave the join to a shuffle and adaptive execution. The check runs once
    per checked DataFrame."""
    return F.broadcast(small) if _has_at_most(bound_by if bound_by is not None else small, max_rows) else small


def grid_topics(grid: DataFrame) -> DataFrame:
    return grid.select("provider", "topic").distinct()


def subscribe(records: DataFrame, grid: DataFrame) -> DataFrame:
    """Every record of the grid's topics, unchanged, tagged with the grid's provider."""
    topics = sized_broadcast(grid_topics(grid), bound_by=grid)
    return records.join(topics, "topic").select("provider", "topic", "partition", "offset", "timestamp", "key", "value")


def decode(records: DataFrame) -> DataFrame:
    """All records with their parsed ticker fields in column ``t``."""
    return parse_ticker(records, "value")


def decode_ticks(records: DataFrame) -> DataFrame:
    """Typed tick rows of every record with a string symbol and numeric close."""
    d = decode(records)
    return d.where(usable(F.col("t"))).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        provider_of_topic(F.col("topic")).alias("provider"),
        F.col("t.symbol").alias("symbol"),
        F.col("t.close").alias("close"),
        F.col("t.percentage").alias("percentage"),
        F.col("t.datetime").alias("datetime"),
    )


def subscribed_ticks(records: DataFrame, grid: DataFrame, number_text: bool = False) -> DataFrame:
    """Usable ticks of subscribed topics whose message symbol the provider lists.

    Columns: provider, symbol (of the message), topic, partition, offset, ts (record
    time), datetime, percentage, close, close_dec (exact). With ``number_text`` also
    ``close_int`` and ``percentage_int`` (the digits of integer-valued fields, NULL when
    the message wrote a fraction or exponent) and ``close_num`` / ``percentage_num``
    (the doubles read from the message tokens, keeping the sign of a negative zero),
    for printing numbers as the message wrote them.
    Repeated messages stay.
    """
    subscribed = decode(subscribe(records, grid)).where(usable(F.col("t")))
    listed = sized_broadcast(grid.select("provider", F.col("symbol").alias("_sym")), bound_by=grid)
    ticks = subscribed.join(
        listed, (subscribed["provider"] == listed["provider"]) & (F.col("t.symbol") == F.col("_sym")), "left_semi"
    )
    cols = [
        "provider",
        F.col("t.symbol").alias("symbol"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.col("t.datetime").alias("datetime"),
        F.col("t.percentage").alias("percentage"),
        F.col("t.close").alias("close"),
        F.col("t.close_dec").alias("close_dec"),
    ]
    if number_text:
        # Read as text, a number keeps all its digits; of a repeated key the last counts here too.
        text = F.from_json(F.col("value").cast("string"), "close string, percentage string")
        for name in ("close", "percentage"):
            number = F.when(F.col(f"t.{name}").isNotNull(), text[name])
            cols += [F.when(number.rlike("^-?[0-9]+$"), number).alias(f"{name}_int"), number.try_cast("double").alias(f"{name}_num")]
    return ticks.select(*cols)


QUARANTINE_REASONS = ["null_value", "bad_json", "no_symbol", "no_close", "unsubscribed"]


def quarantine_bad_ticks(records: DataFrame, grid: DataFrame) -> DataFrame:
    """Records the signal consumer cannot use, each with the first reason that applies."""
    d = decode(records)
    topics = sized_broadcast(grid.select(F.col("topic").alias("_topic")).distinct(), bound_by=grid)
    listed = sized_broadcast(grid.select(F.col("provider").alias("_prov"), F.col("symbol").alias("_sym")).distinct(), bound_by=grid)
    d = d.join(topics, d["topic"] == topics["_topic"], "left")
    d = d.join(
        listed,
        (provider_of_topic(d["topic"]) == listed["_prov"]) & (F.col("t.symbol") == listed["_sym"]),
        "left",
    )
    t = F.col("t")
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~t["is_object"], "bad_json")
        .when(~t["symbol_is_string"], "no_symbol")
        .when(~t["close_is_number"] | t["close"].isNull(), "no_close")
        .when(F.col("_topic").isNull() | F.col("_sym").isNull(), "unsubscribed")
    )
    return d.select("topic", "partition", "offset", "timestamp", reason.alias("reason")).where(F.col("reason").isNotNull())


def tick_quality_report(records: DataFrame) -> DataFrame:
    """Per topic: damaged, repeated and mislabelled ticker messages."""
    d = decode(records)
    t = F.col("t")
    is_obj = F.coalesce(t["is_object"], F.lit(False))
    with_str = is_obj & t["symbol_is_string"]
    numeric = with_str & t["close_is_number"] & t["close"].isNotNull()
    mismatch = numeric & (F.replace(t["symbol"], F.lit("/"), F.lit("")) != market_of_topic(F.col("topic")))
    # Values are compared through a 128-bit digest so the shuffle carries 16 bytes per
    # row instead of the whole message.
    per_value = d.groupBy("topic", F.unhex(F.md5(F.col("value"))).alias("value")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value").isNotNull() & ~is_obj).alias("bad_json"),
        F.count_if(is_obj & ~t["symbol_is_string"]).alias("no_symbol"),
        F.count_if(with_str & ~(t["close_is_number"] & t["close"].isNotNull())).alias("no_close"),
        F.count_if(mismatch).alias("symbol_mismatch"),
    )
    return per_value.groupBy("topic").agg(
        F.sum("records").alias("records"),
        F.sum("null_values").alias("null_values"),
        F.sum("bad_json").alias("bad_json"),
        F.sum("no_symbol").alias("no_symbol"),
        F.sum("no_close").alias("no_close"),
        (F.sum(F.when(F.col("value").isNotNull(), F.col("records")).otherwise(0)) - F.count("value")).alias("repeated_values"),
        F.sum("symbol_mismatch").alias("symbol_mismatch"),
    ).select(
        "topic",
        *[F.col(c).cast("long").alias(c) for c in ["records", "null_values", "bad_json", "no_symbol", "no_close", "repeated_values", "symbol_mismatch"]],
    )


def tick_topics(records: DataFrame, grid: DataFrame) -> DataFrame:
    """Inventory of the topics with volumes, time coverage and subscription status."""
    per_topic = records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    subscribed = grid.select(F.col("topic").alias("_topic")).distinct()
    return per_topic.join(subscribed, per_topic["topic"] == subscribed["_topic"], "left").select(
        "topic",
        provider_of_topic(F.col("topic")).alias("provider"),
        market_of_topic(F.col("topic")).alias("market"),
        "records",
        "partitions",
        "first_ts",
        "last_ts",
        F.col("_topic").isNotNull().alias("subscribed"),
    )


def group_start_positions(records: DataFrame, grid: DataFrame, commits: DataFrame) -> DataFrame:
    """Where each feed consumer group resumes on each subscribed topic and partition.

    The group of provider p is ``{p}-group``. Its position is the committed offset of
    the latest commit (greatest time, ties to the larger offset); without a commit it
    starts at the smallest offset present. ``pending`` counts records at or after it.
    """
    topics = grid_topics(grid).withColumn("group_id", F.concat(F.col("provider"), F.lit("-group")))
    latest = (
        commits.groupBy("group_id", "topic", "partition")
        .agg(F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed"))
        .join(topics.select("group_id", "topic"), ["group_id", "topic"], "left_semi")
    )
    tp = subscribe(records, grid).select("provider", "topic", "partition", "offset")
    tp = tp.join(sized_broadcast(latest.drop("group_id")), ["topic", "partition"], "left")
    per_partition = tp.groupBy("provider", "topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.first("committed", ignorenulls=True).alias("committed"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("offset") >= F.col("committed")).alias("after_commit"),
    )
    return per_partition.select(
        F.concat(F.col("provider"), F.lit("-group")).alias("group_id"),
        "topic",
        "partition",
        F.coalesce(F.col("committed"), F.col("first_offset")).alias("start_offset"),
        F.col("committed").isNotNull().alias("from_commit"),
        F.when(F.col("committed").isNotNull(), F.col("after_commit")).otherwise(F.col("records")).alias("pending"),
    )


def next_commits(processed: DataFrame) -> DataFrame:
    """Commit rows after processing: per group, topic and partition the next offset to
    read (last processed offset + 1)."""
    return processed.groupBy("group_id", "topic", "partition").agg(
        (F.max("offset") + 1).alias("committed_offset"),
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )


def kafka_starting_offsets(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON for a consumer group's start positions.

    The positions table has one row per subscribed topic-partition (bounded by the
    subscription grid), so it is small enough to assemble on the driver.
    """
    import json

    offsets: dict[str, dict[str, int]] = {}
    for r in positions.select("topic", "partition", "start_offset").collect():
        offsets.setdefault(r.topic, {})[str(r.partition)] = int(r.start_offset)
    return json.dumps(offsets, sort_keys=True)
