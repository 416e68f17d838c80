"""Jobs that compare providers: hand-made cases and reference SQL."""

import random

import pytest

from quantlake.operators.arbitrage import arbitrage_alerts, arbitrage_backtest, arbitrage_opportunities, market_quotes
from quantlake.operators.feed import subscribed_ticks, subscription_grid
from tests.builders import records, subscriptions


@pytest.fixture()
def grid(spark):
    return subscription_grid(subscriptions(spark, [("p", ["A/B"], True), ("q", ["A/B"], True)]))


def backtest(spark, grid, later):
    quote = lambda ask, bid, volume: {"symbol": "A/B", "ask": ask, "bid": bid, "askVolume": volume, "bidVolume": volume}
    rows = [("p_AB", 0, 0, quote(100, 99, 3)), ("q_AB", 0, 60, quote(111, 110, 2)), *[("q_AB", i + 1, seconds, quote(*q)) for i, (seconds, *q) in enumerate(later)]]
    quotes = market_quotes(records(spark, rows), grid)
    (row,) = arbitrage_backtest(arbitrage_alerts(arbitrage_opportunities(quotes, grid, fee=0.0)), quotes, fee=0.0).collect()
    return tuple(row)[3:]


@pytest.mark.parametrize("later, want", [
    ([], (1, 1, 0, 200.0, 20.0)),
    ([(65, 91, 90, 1)], (1, 1, 1, 100.0, -10.0)),
    ([(66, 91, 90, 1)], (1, 1, 0, 200.0, 20.0)),
    ([(64, 111, None, 1)], (1, 0, 0, 0.0, 0.0)),
    ([(64, 111, 110, 0)], (1, 0, 0, 0.0, 0.0)),
])
def test_orders_meet_the_quotes_of_their_arrival(spark, grid, later, want):
    assert backtest(spark, grid, later) == want
