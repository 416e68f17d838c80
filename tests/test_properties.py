"""Properties over generated candles (values are made up): results do not depend on how
the input is partitioned, and raising the threshold never raises an anomaly count."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quantlake.operators import anomalies, summary
from quantlake.sources.landing import lake_rows
from tests.builders import landed_candles

START = dt.datetime(2020, 1, 1)

candle = st.tuples(
    st.sampled_from(["landing/candles/AAA/AAAUSDT_2020.csv", "landing/candles/BBB/BBBUSDT_2020.csv", "landing/candles/BBB/BBBUSDT_2021.csv"]),
    st.integers(min_value=0, max_value=60 * 24 * 20),
    st.one_of(st.none(), st.floats(min_value=0, max_value=1000, allow_nan=False).map(lambda x: round(x, 3))),
)


def _frame(spark, rows):
    data = [(p, (START + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M"), c) for p, m, c in rows]
    return lake_rows(landed_candles(spark, data))


def _sorted(df):
    """Rows in a fixed order; floats to 9 significant digits, since merge order may move
    a computed deviation by an ulp."""
    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v

    rows = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: [(v is None, str(v)) for v in r])


@settings(max_examples=6, deadline=None)
@given(rows=st.lists(candle, min_size=1, max_size=60), parts=st.integers(min_value=1, max_value=7))
def test_partitioning_does_not_change_results(spark, rows, parts):
    df = _frame(spark, rows)
    spread = df.repartition(parts, F.rand(7))
    assert _sorted(summary.yearly_summary(df)) == _sorted(summary.yearly_summary(spread))
    assert _sorted(anomalies.count_anomalies(df, "1h", 1.0)) == _sorted(anomalies.count_anomalies(spread, "1h", 1.0))


@settings(max_examples=4, deadline=None)
@given(rows=st.lists(candle, min_size=2, max_size=60), low=st.floats(0, 50), extra=st.floats(0, 50))
def test_higher_threshold_never_counts_more(spark, rows, low, extra):
    df = _frame(spark, rows)
    a = {(r.coin, r.year): r.anomalies for r in anomalies.count_anomalies(df, "15m", low).collect()}
    b = {(r.coin, r.year): r.anomalies for r in anomalies.count_anomalies(df, "15m", low + extra).collect()}
    assert a.keys() == b.keys() and all(b[k] <= a[k] for k in a)
