"""Arbitrage on hand-made quotes: fees, stale quotes and missing prices."""

import pytest
from pyspark.sql import functions as F

from quantlake.operators.arbitrage import arbitrage_alerts, arbitrage_opportunities, market_quotes
from quantlake.operators.feed import subscription_grid
from quantlake.plans import streams
from quantlake.plans.streams_sql import ARBITRAGE_ALERTS_SQL
from tests.builders import records, subscriptions
from tests.compare import check_against_sql


def found(spark, rows, **options):
    grid = subscription_grid(subscriptions(spark, [("p", ["A/B"], True), ("q", ["A/B"], True)]))
    quotes = [(f"{provider}_AB", i, seconds, {"symbol": "A/B", "ask": ask, "bid": bid, "askVolume": 2, "bidVolume": volume}) for i, (provider, seconds, ask, bid, volume) in enumerate(rows)]
    got = arbitrage_opportunities(market_quotes(records(spark, quotes), grid), grid, **options)
    return sorted((r.offset, r.buy_provider, r.sell_provider, r.quantity) for r in got.collect())


@pytest.mark.parametrize("rows, want", [
    ([("p", 0, 100, 99, 1), ("q", 5, 103, 102, 1)], [(1, "p", "q", 1.0)]),
    ([("p", 0, 103, 102, 3), ("q", 5, 100, 99, 1)], [(1, "q", "p", 2.0)]),
    ([("p", 0, 100, 99, 1), ("q", 5, 101, 100.05, 1)], []),
    ([("p", 0, 100, 99, 1), ("q", 60, 103, 102, 1)], [(1, "p", "q", 1.0)]),
    ([("p", 0, 100, 99, 1), ("q", 61, 103, 102, 1)], []),
    ([("p", 0, 100, 99, 1), ("p", 1, None, 99, 1), ("q", 5, 103, 102, 1)], []),
    ([("p", 0, 0, 99, 1), ("q", 5, 103, 102, None)], []),
    ([("p", 0, 100, 99, 1), ("q", 5, 103, 102, None)], [(1, "p", "q", None)]),
])
def test_cases(spark, rows, want):
    assert found(spark, rows) == want


def test_fee_and_age_are_parameters(spark):
    rows = [("p", 0, 100, 99, 1), ("q", 100, 101, 100.05, 1)]
    assert found(spark, rows, fee=0.0, max_age_seconds=120) == [(1, "p", "q", 1.0)]


def test_a_minute_without_opportunities_ends_an_alert(spark):
    times = ["00:00:00", "00:00:59.999999", "00:01:59.999999", "00:02:10"]
    rows = spark.createDataFrame([("A/B", "p", "q", t, float(i)) for i, t in enumerate(times)], "symbol string, buy_provider string, sell_provider string, t string, profit_pct double")
    got = arbitrage_alerts(rows.withColumn("ts", F.to_timestamp(F.concat(F.lit("2024-03-04 "), "t"))))
    assert sorted((r.opportunities, r.best_profit_pct, r.start_ts.second, r.end_ts.second) for r in got.collect()) == [(2, 1.0, 0, 59), (2, 3.0, 59, 10)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_alerts_match_reference_sql(spark, data_root, folder):
    check_against_sql(streams.stream_arbitrage_alerts(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", ARBITRAGE_ALERTS_SQL)
