"""Plan shapes that matter at scale: pruned scans, no single-partition windows."""

import os

import pytest

from quantlake.plans import candles, ticks


def test_summary_reads_only_the_columns_it_needs(spark, data_root):
    df = candles.yearly_summary(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert read == "struct<file_path:string,timestamp:timestamp,close:double>"


def test_tick_decode_skips_unsubscribed_topics_before_parsing(spark, data_root):
    from quantlake.operators import feed

    data_dir = os.path.join(data_root, "sf0.001")
    t = feed.subscribed_ticks(ticks.records(spark, data_dir), ticks.grid(spark, data_dir))
    plan = t._jdf.queryExecution().executedPlan().toString()
    join_at = plan.find("BroadcastHashJoin [topic")
    parse_at = plan.find("parseJson")
    assert 0 <= parse_at < join_at  # printed top-down: the parse sits above the topic join


def test_board_keeps_last_ticks_before_the_shuffle(spark, data_root):
    plan = ticks.latest_price_board(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
