"""The paged history fetch against a fake exchange (all candles are made up)."""
from quantlake.sources.exchange import fetch_pages

Y2021 = 1609459200000
Y2022 = 1640995200000
MIN = 60_000


def fake_exchange(fail_first_calls=0, always_fail=None, gap_at=None):
    """A closure so the fetcher ships to the workers by value."""
    calls = {}

    def fetch(exchange, symbol, timeframe, since, limit):
        key = (exchange, symbol, since)
        calls[key] = calls.get(key, 0) + 1
        if always_fail == symbol:
            raise ConnectionError("exchange down")
        if calls[key] <= fail_first_calls:
            raise TimeoutError("slow response")
        end = Y2022 + 90 * MIN  # the venue has data a little past the year end
        start = since
        if gap_at is not None and since == gap_at:
            start = since + 30 * MIN  # maintenance: rows start after the cursor
        rows = []
        t = start
        while t < end and len(rows) < limit:
            rows.append([float(t), 1.0, 2.0, 0.5, 1.5 + (t // MIN) % 7, 10.0])
            t += MIN
        return rows

    return fetch


def _runs(spark, symbols, since=Y2022 - 1300 * MIN):
    return spark.createDataFrame(
        [("venue", s, 2021, since, Y2022) for s in symbols], "exchange string, symbol string, year int, since_ms long, end_ms long"
    )


def test_a_page_that_leads_nowhere_ends_the_run(spark):
    stuck = lambda exchange, symbol, timeframe, since, limit: [[float(since - 5 * MIN), 1.0, 1.0, 1.0, 1.0, 1.0]]
    assert fetch_pages(_runs(spark, ["A/B"]), stuck).count() == 1
