"""Correlations in blocks of coins, against a direct computation for each pair (made-up prices)."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from quantlake.operators.correlation import correlation_from_daily

SCHEMA = "coin string, year int, date date, daily_close double"


def _series(coins: int, days: int):
    """Random walks with gaps; every tenth coin has one price only, and some have no close."""
    rng, rows = random.Random(5), []
    for c in range(coins):
        price = rng.choice([1e-6, 1.0, 4e4])
        for d in range(days):
            price *= 1 if c % 10 == 0 else rng.uniform(0.9, 1.12)
            if rng.random() < 0.7:
                close = None if c % 17 == 3 or rng.random() < 0.1 else price
                rows.append((f"C{c}", 2021, dt.date(2021, 1, 1) + dt.timedelta(d), close))
    return rows


@pytest.mark.parametrize("block_coins", [3, 256])
def test_every_pair_equals_the_direct_correlation(spark, block_coins):
    rows = _series(30, 12) + [("A", 2020, dt.date(2020, 1, 1), 1.0), ("É", 2020, dt.date(2020, 1, 2), 1.0), (None, 2020, dt.date(2020, 1, 2), 1.0)]
    known: dict = {}
    for coin, year, date, close in rows:
        if close is not None and coin is not None:
            known.setdefault(year, {}).setdefault(coin, {})[date] = close
    found = {(r.year, r.coin_a, r.coin_b): r for r in correlation_from_daily(spark.createDataFrame(rows, SCHEMA), block_coins).collect()}
    assert sorted(found) == sorted((y, *pair) for y, series in known.items() for pair in combinations(sorted(series), 2))
    for (year, a, b), row in found.items():
        days = sorted(known[year][a].keys() & known[year][b].keys())
        x, y = ([known[year][c][d] for d in days] for c in (a, b))
        assert row.n_days == len(days)
        if len(set(x)) < 2 or len(set(y)) < 2:
            assert row.correlation is None
        else:
            assert row.correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)


def test_no_table_and_one_coin_give_no_pairs(spark):
    for rows in ([], [("A", 2020, dt.date(2020, 1, 1), 1.0)]):
        assert correlation_from_daily(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_days_are_not_joined_by_pairs(spark):
    daily = spark.createDataFrame(_series(4, 3), SCHEMA)
    plan = correlation_from_daily(daily)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "date#" not in next(line for line in plan.splitlines() if "Join" in line)
