"""Hand-built cases with known answers."""

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantlake.operators import anomalies, correlation, daily, feed, signals, spread, summary
from quantlake.sources.landing import lake_rows
from tests.builders import landed_candles, records, subscriptions

AAA = "landing/candles/AAA/AAAUSDT_2020.csv"
BBB = "landing/candles/BBB/BBBUSDT_2020.csv"
CCC = "landing/candles/CCC/CCCUSDT_2020.csv"


@pytest.fixture()
def candles(spark):
    rows = [
        (AAA, "2020-01-01 00:00", 10.0), (AAA, "2020-01-01 12:00", 14.0),
        (AAA, "2020-01-02 00:00", 20.0), (AAA, "2020-01-02 12:00", 22.0),
        (AAA, "2020-01-04 00:00", 5.0), (AAA, "2020-01-04 12:00", 15.0),
        (BBB, "2020-01-01 00:00", 24.0), (BBB, "2020-01-02 00:00", 42.0),
        (BBB, "2020-01-03 00:00", 99.0), (BBB, "2020-01-04 00:00", 20.0),
    ] + [(CCC, f"2020-01-0{d} 00:00", 1.0) for d in (1, 2, 4)]
    # odd rows: a time-less row, an unfinished download and a NULL close
    rows += [(AAA, None, 99.0), ("landing/candles/AAA/AAAUSDT_2020.csv.part", "2020-01-05 00:00", 1000.0)]
    rows += [(BBB, "2020-01-05 00:00", None)]
    return lake_rows(landed_candles(spark, rows))


def test_daily_stats_and_summary(candles):
    d = daily.daily_max_change(daily.daily_price_stats(candles)).where(F.col("coin") == "AAA").orderBy("date").toPandas()
    assert d["max_price"].tolist() == [14, 22, 15]
    assert d["min_price"].tolist() == [10, 20, 5]
    assert d["volatility"].tolist() == [2, 1, 5]
    assert pd.isna(d["daily_change"][0]) and d["daily_change"].tolist()[1:] == [8, 7]
    s = summary.yearly_summary(candles).where(F.col("coin") == "AAA").first()
    assert (str(s.max_price_date), s.max_price) == ("2020-01-02", 22)
    assert (str(s.min_price_date), s.min_price) == ("2020-01-04", 5)
    assert (str(s.max_change_date), s.max_change) == ("2020-01-02", 8)
    assert (str(s.max_volatility_date), s.max_volatility) == ("2020-01-04", 5)


def test_all_null_day_never_wins(candles):
    s = summary.yearly_summary(candles).where(F.col("coin") == "BBB").first()
    assert s.min_price == 20 and str(s.min_price_date) == "2020-01-04"


@pytest.mark.parametrize("pct,expected", [(50, 2), (60, 1), (75, 0)])
def test_anomaly_thresholds_are_strict(candles, pct, expected):
    counts = anomalies.count_anomalies(candles, "1d", pct).where(F.col("coin") == "AAA").first()
    assert counts.anomalies == expected


def test_threshold_never_raises_count(candles):
    grid = anomalies.anomaly_count_grid(candles).toPandas()
    for _, g in grid.groupby(["coin", "year", "timeframe"]):
        ordered = g.sort_values("anomaly_percent")["anomalies"].tolist()
        assert ordered == sorted(ordered, reverse=True)


def test_unknown_timeframe_means_one_day(candles):
    a = anomalies.count_anomalies(candles, "weekly", 50).orderBy("coin").collect()
    b = anomalies.count_anomalies(candles, "1d", 50).orderBy("coin").collect()
    assert a == b


def test_correlation_cases(candles):
    c = {(r.coin_a, r.coin_b): r for r in correlation.correlation_all_years(candles).collect()}
    assert c[("AAA", "BBB")].n_days == 3 and math.isclose(c[("AAA", "BBB")].correlation, 1.0)
    assert c[("AAA", "CCC")].correlation is None and c[("BBB", "CCC")].correlation is None


def _tick(sym, close, **extra):
    return {"symbol": sym, "close": close, "datetime": "now", "percentage": 1.0, **extra}


def _signals(spark, closes, **kw):
    rows = [("p_XY", i, i, _tick("X/Y", c)) for i, c in enumerate(closes)]
    grid = feed.subscription_grid(subscriptions(spark, [("p", ["X/Y"], True)]))
    t = feed.subscribed_ticks(records(spark, rows), grid)
    return signals.sma_signal(signals.rolling_sma(t, **kw)).orderBy("offset").toPandas()


def test_ramp_ends_at_104_5(spark):
    out = _signals(spark, list(range(205)))
    assert out["sma"].iloc[-1] == 104.5 and out["signal"].iloc[-1] == "B"
    assert out["n_window"].iloc[-1] == 200 and out["n_window"].iloc[0] == 1


def test_very_large_closes_count_in_full(spark):
    out = _signals(spark, [1.5, 1500000000000.5, 1500000000000.5, 2.5, 1e25, 3.5, 4.5], window=2)
    assert out["sma"].tolist() == [1.5, 750000000001.0, 1500000000000.5, 750000000001.5, 5e24, 5e24, 4.0]
    assert out["signal"].tolist() == ["S", "B", "S", "S", "B", "S", "B"]


def test_a_huge_early_price_stays_in_the_ema(spark):
    rows = [("p_XY", i, i, _tick("X/Y", 1e30 if i == 0 else 5.0)) for i in range(6000)]
    t = feed.subscribed_ticks(records(spark, rows), feed.subscription_grid(subscriptions(spark, [("p", ["X/Y"], True)])))
    last = signals.rolling_ema(t).where("offset = 5999").first().ema
    assert math.isclose(last, 5 + (199 / 201) ** 5999 * 1e30, rel_tol=1e-9)


def test_flat_prices_never_buy(spark):
    out = _signals(spark, [0.1] * 300)
    assert (out["signal"] == "S").all()


def test_chunk_and_block_boundaries_match_brute_force(spark):
    closes = [round(100 + 10 * math.sin(i / 7.0) + (i % 13) * 0.01, 4) for i in range(1500)]
    out = _signals(spark, closes, window=200, chunk_seconds=37, block_ticks=256)
    s = pd.Series(closes)
    expected = s.rolling(200, min_periods=1).mean()
    assert ((out["sma"] - expected).abs() <= 1e-9 * expected.abs()).all()


def test_rejected_and_accepted_messages(spark):
    rows = [
        ("p_XY", 1, 1, '{"symbol": "X/Y", "close": 5'),                    # broken JSON (made up)
        ("p_XY", 2, 2, {"symbol": "X/Y"}),                                  # no close
        ("p_XY", 3, 3, {"symbol": "X/Y", "close": None}),                   # NULL close
        ("p_XY", 4, 4, {"symbol": "Z/Y", "close": 1.0}),                    # unsubscribed symbol
        ("p_XY", 5, 5, {"symbol": "X/Y", "close": "1.0"}),                  # close as text
        ("p_XY", 6, 6, {"symbol": "X/Y", "close": 7, "extra": [1, 2]}),     # integer close, extra field
        ("p_XY", 7, 7, {"symbol": "X/Y", "close": 8.5, "percentage": None, "datetime": "now"}),
        ("p_XY", 8, 8, None),
        ("q_XY", 9, 9, {"symbol": "X/Y", "close": 1.0}),                    # unsubscribed topic
    ]
    grid = feed.subscription_grid(subscriptions(spark, [("p", ["X/Y", "X/Y"], True), ("q", ["X/Y"], False)]))
    recs = records(spark, rows)
    good = feed.subscribed_ticks(recs, grid).orderBy("offset").toPandas()
    assert good["offset"].tolist() == [6, 7]
    assert good["close"].tolist() == [7.0, 8.5] and pd.isna(good["percentage"][1])
    reasons = {r.offset: r.reason for r in feed.quarantine_bad_ticks(recs, grid).collect()}
    assert reasons == {1: "bad_json", 2: "no_close", 3: "no_close", 4: "unsubscribed", 5: "no_close", 8: "null_value", 9: "unsubscribed"}


def test_spread_sequence(spark):
    ticks_in = [("a", 1, 100.0), ("b", 2, 101.0), ("a", 3, 104.0), ("a", 4, 102.0), ("b", 5, 99.0)]
    rows = [(f"{p}_XY", i, i, _tick("X/Y", c)) for p, i, c in ticks_in]
    grid = feed.subscription_grid(subscriptions(spark, [("a", ["X/Y"], True), ("b", ["X/Y"], True)]))
    t = feed.subscribed_ticks(records(spark, rows), grid)
    gaps = {r.offset: r.gap for r in spread.cross_provider_spread(t, grid).collect()}
    assert gaps == {2: 1.0, 3: 3.0, 4: 1.0, 5: 3.0}
    sig = signals.sma_signal(signals.rolling_sma(t)).orderBy("offset").toPandas()
    assert sig["signal"].tolist() == ["S", "S", "B", "S", "S"]


@pytest.mark.parametrize("span,n", [(200, 700), (10, 4000)])
def test_ema_matches_sequential_recurrence(spark, span, n):
    closes = [100 + ((i * 37) % 101) / 10 for i in range(n)]
    rows = [("p_XY", i, i, _tick("X/Y", c)) for i, c in enumerate(closes)]
    grid = feed.subscription_grid(subscriptions(spark, [("p", ["X/Y"], True)]))
    t = feed.subscribed_ticks(records(spark, rows), grid)
    got = signals.rolling_ema(t, span=span, chunk_seconds=45).orderBy("offset").toPandas()
    assert len(got) == len(closes)
    ema, expected = None, []
    for x in closes:
        ema = x if ema is None else ema + (2 / (span + 1)) * (x - ema)
        expected.append(ema)
    assert max(abs(a - b) / b for a, b in zip(got["ema"], expected)) < 1e-12


def test_report_lines_render_shortest_text(spark, data_root):
    import os

    from quantlake.plans import candles, ticks

    data_dir = os.path.join(data_root, "sf0.01")
    spread_rows = ticks.cross_provider_spread(spark, data_dir).select("topic", "partition", "offset", "other_provider", "symbol", "gap")
    lines = ticks.spread_report_lines(spark, data_dir).join(spread_rows, ["topic", "partition", "offset", "other_provider"])
    for r in lines.limit(200).collect():
        assert r.line == f"Difference for {r.symbol}: {r.gap}"
    summary = {(r.coin, r.year, r.line_no): r.line for r in candles.summary_report_lines(spark, data_dir).collect()}
    for r in candles.yearly_summary(spark, data_dir).collect():
        if r.max_price is not None:
            text = summary[(r.coin, r.year, 1)]
            assert text.startswith(f"Maximum Price in the Year: {r.max_price_date} with $")
            value = text.rsplit("$", 1)[1]
            assert float(value) == r.max_price and "e" not in value.lower() and "." in value


def test_kafka_starting_offsets_from_positions(spark):
    positions = spark.createDataFrame(
        [("a_XY", 0, 5), ("a_XY", 1, 7), ("b_XY", 0, 0)], "topic string, partition int, start_offset long"
    )
    assert json.loads(feed.kafka_starting_offsets(positions)) == {"a_XY": {"0": 5, "1": 7}, "b_XY": {"0": 0}}


def test_timeframe_aliases_and_fallback_warning(caplog):
    from quantlake.functions.time import timeframe_seconds

    assert [timeframe_seconds(n) for n in ["5min", "15min", "30min", "5m", "3h"]] == [300, 900, 1800, 300, 10800]
    with caplog.at_level("WARNING"):
        assert timeframe_seconds("2w") == 86400
    assert "unknown timeframe" in caplog.text


@pytest.mark.parametrize("range_chunks", [None, 5])
def test_burst_sharing_one_timestamp(spark, range_chunks):
    """Many ticks of one market with the same record time (made-up burst)."""
    closes = [100 + (i * 7919) % 97 / 10 for i in range(900)]
    rows = [("p_XY", i, 0 if 100 <= i < 800 else i, _tick("X/Y", c)) for i, c in enumerate(closes)]
    grid = feed.subscription_grid(subscriptions(spark, [("p", ["X/Y"], True)]))
    t = feed.subscribed_ticks(records(spark, rows), grid)
    got = signals.sma_signal(signals.rolling_sma(t, block_ticks=256, range_chunks=range_chunks)).toPandas()
    order = sorted(range(900), key=lambda i: (0 if 100 <= i < 800 else i, i))
    expected = pd.Series([closes[i] for i in order]).rolling(200, min_periods=1).mean()
    got = got.set_index("offset").loc[order]
    assert (abs(got["sma"].to_numpy() - expected.to_numpy()) <= 1e-9 * expected.to_numpy()).all()
    ema = signals.rolling_ema(t, span=10, range_chunks=range_chunks).toPandas().set_index("offset").loc[order]
    e, want = None, []
    for i in order:
        e = closes[i] if e is None else e + (2 / 11) * (closes[i] - e)
        want.append(e)
    assert max(abs(a - b) / b for a, b in zip(ema["ema"], want)) < 1e-12



def test_range_chunks_equal_time_chunks(spark, data_root):
    import os

    from quantlake.plans import ticks

    t = ticks.ticks(spark, os.path.join(data_root, "sf0.01"))
    keys = ["topic", "partition", "offset"]
    a = signals.sma_signal(signals.rolling_sma(t)).select(*keys, "n_window", "signal", "sma").orderBy(*keys).collect()
    b = signals.sma_signal(signals.rolling_sma(t, range_chunks=6)).select(*keys, "n_window", "signal", "sma").orderBy(*keys).collect()
    assert a == b
