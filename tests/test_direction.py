"""The price-direction model on made-up prices and on the sample tables."""

import datetime as dt

import pytest

from quantlake.operators.direction import price_bars, price_directions, with_features
from quantlake.plans.direction import price_direction_model

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def bars(spark, closes):
    rows = [(market, START + dt.timedelta(hours=i), float(c)) for market, values in closes.items() for i, c in enumerate(values)]
    return with_features(price_bars(spark.createDataFrame(rows, "market string, ts timestamp, close double")))


def test_features_never_see_the_future(spark):
    closes = [100 + (i * 37) % 11 for i in range(60)]
    features = lambda values: [tuple(r) for r in bars(spark, {"AB": values}).drop("rises", "known_from").orderBy("bar").collect()]
    assert features(closes)[:40] == features(closes[:40])


def test_learns_a_pattern_and_reports_its_worth(spark):
    zigzag = [100 + i % 2 for i in range(200)]
    got = {r.market: r for r in price_directions(bars(spark, {"AB": zigzag, "CD": zigzag[1:], "EF": [5]})).collect()}
    assert [got[m].recommendation for m in ("AB", "CD")] == ["down", "down"] and got["AB"].rise_probability < 0.1
    assert got["AB"].accuracy == 1.0 and got["AB"].base_rate < 0.6 and got["AB"].later_bars > 30
    assert got["EF"].later_bars == 0 and got["EF"].accuracy is None


def test_nothing_to_learn_from(spark):
    with pytest.raises(ValueError, match="two bars"):
        price_directions(bars(spark, {"AB": [1]}))


def test_no_prices_give_no_rows(spark):
    found, none = price_directions(bars(spark, {"AB": [1, 2, 1, 2, 1, 3, 2, 1]})), price_directions(bars(spark, {"AB": [0]}))
    assert none.collect() == [] and none.dtypes == found.dtypes


def test_every_market_gets_a_probability(spark, sf001):
    got = price_direction_model(spark, sf001).toPandas()
    assert got["market"].is_unique and "BTCUSDT" in set(got["market"]) and got["rise_probability"].between(0, 1).all()
