"""Queries without reference SQL, checked against exact or brute-force answers."""

import bisect
import json
import os

import pytest

from quantlake.plans import candles, ticks
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_root, request):
    return os.path.join(data_root, request.param)


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    assert hi > lo, f"{value} is not one of the values"
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n


def test_return_quantiles_within_rank_error(spark, sf):
    rets = candles.bucket_returns(spark, sf).where("ret is not null").selectExpr("coin", "year", "abs(ret) as r").toPandas()
    got = candles.approx_return_quantiles(spark, sf).toPandas()
    assert len(got) == rets.groupby(["coin", "year"]).ngroups
    for row in got.itertuples():
        values = sorted(rets[(rets.coin == row.coin) & (rets.year == row.year)]["r"])
        assert row.n_returns == len(values)
        for q, v in [(0.5, row.q50), (0.9, row.q90), (0.99, row.q99)]:
            assert _rank_ok(values, v, q)


def test_spread_quantiles_within_rank_error(spark, sf):
    gaps = ticks.cross_provider_spread(spark, sf).where("close > 0").selectExpr("symbol", "gap / close as g").toPandas()
    got = ticks.approx_spread_quantiles(spark, sf).toPandas()
    assert len(got) == gaps["symbol"].nunique()
    for row in got.itertuples():
        values = sorted(gaps[gaps.symbol == row.symbol]["g"])
        assert row.n == len(values)
        assert _rank_ok(values, row.p50, 0.5) and _rank_ok(values, row.p95, 0.95)


def test_preview_is_the_earliest_twenty(spark, sf):
    got = [r.timestamp for r in candles.preview_candles(spark, sf).collect()]
    expected = duck(sf).sql(
        """SELECT timezone('UTC', timestamp) AS ts FROM candle_csv
           WHERE file_path LIKE 'landing/candles/BTC/%\\_2021.csv' ESCAPE '\\'
           ORDER BY timestamp NULLS LAST LIMIT 20"""
    ).fetchall()
    assert got == [r[0] for r in expected]
    assert got == sorted(got)


def test_encoded_payloads_hold_the_message_values(spark, sf):
    payloads = {(r.topic, r.partition, r.offset): json.loads(r.payload) for r in ticks.encode_ticks(spark, sf).collect()}
    raw = {(r.topic, r.partition, r.offset): json.loads(bytes(r.value)) for r in ticks.records(spark, sf).collect() if (r.topic, r.partition, r.offset) in payloads}
    assert len(payloads) == ticks.sma_signal(spark, sf).count()
    for key, p in payloads.items():
        m = raw[key]
        assert set(p) == {"symbol", "close", "datetime", "percentage"}
        assert p["symbol"] == m["symbol"] and p["close"] == m["close"]
        assert p["datetime"] == (m.get("datetime") if isinstance(m.get("datetime"), str) else None)
        pct = m.get("percentage")
        assert p["percentage"] == (pct if isinstance(pct, (int, float)) and not isinstance(pct, bool) else None)


def test_signal_lines_print_message_numbers(spark, sf):
    lines = {(r.topic, r.partition, r.offset): r.line for r in ticks.signal_report_lines(spark, sf).collect()}
    sig = {(r.topic, r.partition, r.offset): r for r in ticks.sma_signal(spark, sf).collect()}
    raw = {(r.topic, r.partition, r.offset): json.loads(bytes(r.value)) for r in ticks.records(spark, sf).collect() if (r.topic, r.partition, r.offset) in lines}
    assert len(lines) == len(sig)
    for key, line in lines.items():
        m, s = raw[key], sig[key]
        dt = m.get("datetime") if isinstance(m.get("datetime"), str) else None
        pct = m.get("percentage")
        pct = pct if isinstance(pct, (int, float)) and not isinstance(pct, bool) else None
        assert line == f"{s.provider} - {s.symbol} - {dt} - {pct}% - {m['close']} - Signal: {s.signal}"
