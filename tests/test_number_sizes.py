"""Closes of any size: exact averages and decisions, and their text in the report."""

import math
from decimal import Decimal

from quantlake.operators import feed, signals
from quantlake.plans import ticks
from tests.builders import records, subscriptions

# Made-up closes; huge ones enter and leave windows of ordinary and large ones.
CLOSES = [
    "1e30", "2e12", "3e12", "2999999999999.5", "1e200", "5", "5", "5", "7.25", "1e25", "1e25", "1e25", "3e19", "0.1", "0.1", "0.1",
    "123456789012345678901234567890", "1", "1", "-2e12", "-1.5", "-1", "0.000000000000000001", "0", "0",
]


def message(close, more=""):
    return f'{{"symbol": "BTC/USDT", "close": {close}{more}}}'


def test_no_close_outlasts_its_window(spark):
    grid = feed.subscription_grid(subscriptions(spark, [("orbix", ["BTC/USDT"], True)]))
    made = records(spark, [("orbix_BTCUSDT", i, i, message(c)) for i, c in enumerate(CLOSES)])
    got = {r.offset: r for r in signals.sma_signal(signals.rolling_sma(feed.subscribed_ticks(made, grid), 3)).collect()}
    for i in range(len(CLOSES)):
        window = [Decimal(repr(float(c))) for c in CLOSES[max(0, i - 2) : i + 1]]
        assert math.isclose(got[i].sma, sum(window) / len(window), rel_tol=1e-12)
        assert got[i].signal == ("B" if window[-1] * len(window) > sum(window) else "S")


def test_report_prints_the_number_that_decides(spark, workdir):
    cases = {
        message("12345678901234567890"): "None% - 12345678901234567890", message("9" * 50): f"None% - {'9' * 50}", message("1", ', "close": 2.50'): "None% - 2.5",
        message("1E5", ', "percentage": -0.0'): "-0.0% - 100000.0", message("64000", ', "percentage": 1e-5'): "1e-05% - 64000", message("1e16", ', "percentage": "3"'): "None% - 1e+16",
    }
    records(spark, [("orbix_BTCUSDT", i, i, text) for i, text in enumerate(cases)]).write.parquet(f"{workdir}/tick_messages.parquet")
    subscriptions(spark, [("orbix", ["BTC/USDT"], True)]).write.parquet(f"{workdir}/subscriptions.parquet")
    lines = [r.line for r in ticks.signal_report_lines(spark, workdir).orderBy("offset").collect()]
    assert [line.split(" - Signal")[0] for line in lines] == [f"orbix - BTC/USDT - None - {text}" for text in cases.values()]
