"""Damaged messages, tables stored as folders, repeated exports and staged tables."""

import pytest
from pyspark.sql import functions as F

from quantlake import session
from quantlake.functions.ticker import parse_ticker, usable
from quantlake.operators import signals
from quantlake.plans import streams, ticks
from quantlake.sources import staging
from quantlake.sources.files import write_csv_per_key

GOOD = '{"symbol": "BTC/USDT", "close": 1.5}'


# The messages are made up, some damaged on purpose.
@pytest.mark.parametrize("text, ok", [
    (GOOD, True), (f"  {GOOD}\n", True), (GOOD + " garbage", False), (GOOD + GOOD, False), (f"{GOOD},{GOOD}", False), (f'{GOOD},"end-of-text"', False), (GOOD[:-1], False), (f"[{GOOD}]", False),
    ('{"symbol": "a", "symbol": "BTC/USDT", "close": 2}', True), ('{"symbol": "BTC/USDT", "close": 1, "timestamp": 1e30}', True), (None, False), ("", False), (b'{"symbol": "\xff", "close": 1}', False),
])
def test_only_whole_json_objects_are_usable(spark, text, ok):
    session.use_utc(spark)
    df = spark.createDataFrame([(text.encode() if isinstance(text, str) else text,)], "value binary")
    assert parse_ticker(df, "value").select(usable(F.col("t"))).first()[0] is ok


def test_streams_read_a_table_folder(spark, sf001, workdir):
    spark.read.parquet(f"{sf001}/tick_messages.parquet").where("topic like 'orbix_BTC%'").orderBy("timestamp").limit(400).repartition(4).write.parquet(f"{workdir}/tick_messages.parquet")
    spark.read.parquet(f"{sf001}/subscriptions.parquet").write.parquet(f"{workdir}/subscriptions.parquet")
    assert streams.stream_sma_signal(spark, workdir).count() == ticks.sma_signal(spark, workdir).count() > 0


def test_range_chunks_lose_no_rows(spark, data_root):
    t = ticks.ticks(spark, f"{data_root}/sf0.1")
    columns = ["topic", "partition", "offset", "n_window", "sma"]
    plain, ranged = (signals.rolling_sma(t, **options).select(*columns) for options in ({}, {"range_chunks": 6}))
    assert plain.count() == ranged.count() and plain.exceptAll(ranged).isEmpty()


def test_a_second_export_replaces_the_first(spark, workdir):
    for value in (1, 2):
        write_csv_per_key(spark.createDataFrame([("a/x.csv", value)], "dest string, open int"), "dest", workdir)
        assert [r.open for r in spark.read.csv(f"{workdir}/a/x.csv", header=True, inferSchema=True).collect()] == [value]


def test_staged_tables_are_removed(spark):
    staged = staging.stage(spark.range(3), "case")
    path = staging._STAGED[-1][1]
    kept, staging._STAGED[:] = staging._STAGED[:-1], staging._STAGED[-1:]
    staging.drop_staged()
    staging._STAGED[:] = kept
    assert staged.columns == ["id"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Cluster
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(Session)


def test_streams_accept_an_empty_table(spark, sf001, workdir):
    spark.read.parquet(f"{sf001}/tick_messages.parquet").where("false").write.parquet(f"{workdir}/tick_messages.parquet")
    spark.read.parquet(f"{sf001}/subscriptions.parquet").write.parquet(f"{workdir}/subscriptions.parquet")
    assert streams.stream_spread(spark, workdir).count() == 0
    assert streams.stream_latest_prices(spark, workdir).count() == 0
