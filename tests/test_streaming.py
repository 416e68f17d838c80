"""Streaming consumers equal their batch jobs over several micro-batches and a restart."""

import math
import os

import pytest
from pyspark.sql import functions as F

from quantlake.operators import feed, signals
from quantlake.plans import streams, ticks
from quantlake.sources.tables import read_table
from quantlake.sources.versions import current_version
from quantlake.streaming import history
from quantlake.streaming import signals as signal_stream
from quantlake.streaming import spread as spread_stream
from quantlake.streaming.history import blocks_of, current_rows
from quantlake.streaming.sources import MAX_FILES_PER_TRIGGER, record_file_stream, run_available
from tests.builders import records, subscriptions
from tests.compare import assert_same_rows

KEYS = ["topic", "partition", "offset"]


@pytest.fixture(scope="module")
def scattered(spark, data_root, tmp_path_factory):
    """A table folder whose records lie in four files in no order of time."""
    data_dir, folder = os.path.join(data_root, "sf0.01"), str(tmp_path_factory.mktemp("records"))
    read_table(spark, data_dir, "tick_messages").repartition(4, F.hash("offset", "topic")).write.parquet(f"{folder}/tick_messages.parquet")
    read_table(spark, data_dir, "subscriptions").write.parquet(f"{folder}/subscriptions.parquet")
    return folder


def _one_file_at_a_time(spark, folder):
    return record_file_stream(spark, f"{folder}/tick_messages.parquet", max_files_per_trigger=1)


def test_signals_and_board_of_scattered_records_equal_batch_across_a_restart(spark, scattered, workdir):
    grid = ticks.grid(spark, scattered)
    files = sorted(f for f in os.listdir(f"{scattered}/tick_messages.parquet") if f.endswith(".parquet"))
    source, paths = f"{workdir}/source", (f"{workdir}/signals", f"{workdir}/quarantine", f"{workdir}/ck")
    os.makedirs(source)
    for part in (files[:2], files[2:]):
        for name in part:
            os.link(f"{scattered}/tick_messages.parquet/{name}", f"{source}/{name}")
        streams.run_sma_consumer(spark, record_file_stream(spark, source, max_files_per_trigger=1), grid, *paths)
        signal_stream.refresh_board(spark, paths[0], f"{workdir}/board")
    assert_same_rows(streams.signal_rows(spark, paths[0]).toPandas(), ticks.sma_signal(spark, scattered).toPandas())
    board = ticks.latest_price_board(spark, scattered)
    assert_same_rows(signal_stream.latest_prices(spark, f"{workdir}/board").select(*board.columns).toPandas(), board.toPandas())
    assert spark.read.parquet(paths[1]).count() == feed.quarantine_bad_ticks(ticks.records(spark, scattered), grid).count()


def test_blocks_stay_few():
    for batches in (0, 1, 7, 8, 9, 500, 1_000_000):
        blocks = blocks_of(batches)
        assert [b for block in blocks for b in block][1:-1:2] == [start for start, _ in blocks[1:]] and (blocks or [(0, 0)])[-1][1] == batches
        assert len(blocks) <= 7 * (1 + math.log(max(1, batches), 8))


def test_many_micro_batches_leave_few_files_and_equal_batch(spark, workdir, monkeypatch):
    """Made-up ticks, one file each, some of them late; every third block is merged."""
    monkeypatch.setattr(history, "FANOUT", 3)
    grid = feed.subscription_grid(subscriptions(spark, [("orbix", ["BTC/USDT"], True)]))
    times = [1, 9, 4, 90_000, 6, 90_001, 3, 90_002, 7]
    made = records(spark, [("orbix_BTCUSDT", i, t, {"symbol": "BTC/USDT", "close": 10 + i % 3}) for i, t in enumerate(times)])
    source, folder = f"{workdir}/source", f"{workdir}/signals"
    for i in range(len(times)):
        made.where(F.col("offset") == i).coalesce(1).write.mode("append").parquet(source)
        if i in (1, 8):
            stream = record_file_stream(spark, source, max_files_per_trigger=1)
            run_available(signal_stream.start_sma_signals(stream, grid, folder, f"{workdir}/ck", window=3))
            signal_stream.refresh_board(spark, folder, f"{workdir}/board")
    want = signals.sma_signal(signals.rolling_sma(feed.subscribed_ticks(made, grid), 3)).select(*signals.SIGNAL_COLUMNS)
    assert_same_rows(current_rows(spark, folder, signal_stream.SIGNAL_SCHEMA).toPandas(), want.toPandas())
    assert [r.offset for r in signal_stream.latest_prices(spark, f"{workdir}/board").collect()] == [7]
    # Merged twice over; the single blocks of the turn before are gone.
    blocks = os.listdir(f"{folder}/rows")
    assert "block=b0-9" in blocks and "block=b5-6" not in blocks
    assert len([m for m in os.listdir(f"{folder}/finished") if not m.startswith(".")]) == 1


def test_new_ticks_are_read_apart_from_the_log_before_them(spark, workdir, monkeypatch):
    """Made-up ticks. Of the log, the steps before a result read the new block once and the blocks
    before it once for what the window looks back on and once for ticks after a late one."""
    read, read_blocks = history._read, []
    monkeypatch.setattr(history, "_read", lambda s, folder, part, blocks, schema: read_blocks.append((part, blocks)) or read(s, folder, part, blocks, schema))
    grid = feed.subscription_grid(subscriptions(spark, [("orbix", ["BTC/USDT", "ETH/USDT"], True)]))
    batches = [[("BTC", 5), ("ETH", 6), ("BTC", None)], [("BTC", 90_000), ("BTC", 90_000)], [("BTC", 7), ("ETH", 90_001), ("BTC", None)]]
    made = records(spark, [(f"orbix_{coin}USDT", 10 * b + i, t or 0, {"symbol": f"{coin}/USDT", "close": 10 + i}) for b, batch in enumerate(batches) for i, (coin, t) in enumerate(batch)])
    untimed = [10 * b + i for b, batch in enumerate(batches) for i, (_, t) in enumerate(batch) if t is None]
    made = made.withColumn("timestamp", F.when(~F.col("offset").isin(untimed), F.col("timestamp")))
    source, folder = f"{workdir}/source", f"{workdir}/signals"
    for b in range(len(batches)):
        made.where(F.floor(F.col("offset") / 10) == b).coalesce(1).write.mode("append").parquet(source)
        run_available(signal_stream.start_sma_signals(record_file_stream(spark, source), grid, folder, f"{workdir}/ck", window=2))
    assert [blocks for part, blocks in read_blocks if part == "ticks"] == [[(0, 1)]] * 2 + [[(1, 2)]] * 2 + [[(0, 1)]] + [[(2, 3)]] * 2 + [[(0, 1), (1, 2)]]
    timed = feed.subscribed_ticks(made, grid).where("ts is not null")
    want = signals.sma_signal(signals.rolling_sma(timed, 2)).select(*signals.SIGNAL_COLUMNS)
    assert_same_rows(current_rows(spark, folder, signal_stream.SIGNAL_SCHEMA).toPandas(), want.toPandas())


def test_ema_of_scattered_records_equals_batch(spark, scattered, workdir):
    run_available(signal_stream.start_ema_signals(_one_file_at_a_time(spark, scattered), ticks.grid(spark, scattered), f"{workdir}/ema", f"{workdir}/ck"))
    got = current_rows(spark, f"{workdir}/ema", signal_stream.EMA_SCHEMA).toPandas()
    want = ticks.rolling_ema_signal(spark, scattered).toPandas()
    both = got.merge(want, on=KEYS)
    assert len(both) == len(want) == len(got)
    assert ((both["ema_x"] - both["ema_y"]).abs() <= 1e-9 * both["ema_y"].abs()).all()
    borderline = (both["close_y"] - both["ema_y"]).abs() <= 1e-9 * both["ema_y"].abs()
    assert ((both["signal_x"] == both["signal_y"]) | borderline).all()


def test_spread_of_scattered_records_equals_batch(spark, scattered, workdir):
    grid = ticks.grid(spark, scattered)
    run_available(spread_stream.start_spread(_one_file_at_a_time(spark, scattered), grid, f"{workdir}/spread", f"{workdir}/ck"))
    got = current_rows(spark, f"{workdir}/spread", spread_stream.SPREAD_SCHEMA, spread_stream.GROUP)
    assert_same_rows(got.toPandas(), ticks.cross_provider_spread(spark, scattered).select(*got.columns).toPandas())


def test_feed_counts_each_path_and_line_once(spark, data_root, workdir):
    """A snapshot file landed twice, in two micro-batches, is read once."""
    from quantlake.streaming import feed as feed_stream

    data_dir = os.path.join(data_root, "sf0.01")
    polls = read_table(spark, data_dir, "ticker_polls")
    source = os.path.join(workdir, "polls")
    polls.write.parquet(source)
    polls.limit(100).write.mode("append").parquet(source)  # the same lines land again
    stream = spark.readStream.schema(feed_stream.POLL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    q = feed_stream.start_ticker_feed(stream, f"{workdir}/feed", f"{workdir}/ck", trigger_seconds=1)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = feed_stream.read_feed(spark, f"{workdir}/feed")
    want = streams.ingest_tick_feed(spark, data_dir)
    assert_same_rows(got.toPandas(), want.toPandas())


def test_a_stored_log_is_computed_once_however_many_files_it_has(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.01")
    read_table(spark, data_dir, "tick_messages").limit(700).repartition(70, "offset", "topic").write.parquet(f"{workdir}/tick_messages.parquet")
    read_table(spark, data_dir, "subscriptions").write.parquet(f"{workdir}/subscriptions.parquet")
    assert len([f for f in os.listdir(f"{workdir}/tick_messages.parquet") if f.endswith(".parquet")]) > MAX_FILES_PER_TRIGGER
    rows = streams.stream_sma_signal(spark, workdir, f"{workdir}/work")
    assert current_version(spark, f"{workdir}/work/signals") == 0
    assert rows.count() == ticks.sma_signal(spark, workdir).count()
