"""Ingest of landed CSV files into the partitioned lake (files are made up for the tests)."""

import os

from pyspark.sql import functions as F

from quantlake.plans import lake
from quantlake.sources.lake import ingest_landed_candles, scan_lake, try_scan_coin_year

HEADER = "timestamp,open,high,low,close,volume\n"


def _write(root, rel, rows):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(HEADER + "".join(r + "\n" for r in rows))


def _landing(root):
    _write(root, "candles/AAA/AAAUSDT_2020.csv", ["2020-05-01 00:00:00,1,2,0.5,1.5,10", "2020-05-01 00:00:00,1,2,0.5,1.5,10",
                                                   "2021-01-01 00:01:00,1,1,1,1,0", ",1,1,1,,3"])
    _write(root, "candles/AAA/AAABUSD_2020.csv", ["2020-05-01 00:00:00,1.1,2.1,0.6,1.6,11"])
    _write(root, "candles/AAA/AAAUSDT_2021.csv.part", ["2021-05-01 00:00:00,9,9,9,9,9"])
    _write(root, "candles/BBB/BBBUSDT_2021.csv", ["2021-02-01 00:00:00,3,4,2,3.5,1", "not-a-time,x,1,1,1,1"])
    _write(root, "candles/CCC/CCCUSDT_2019.csv", ["2019-02-01 00:00:00,3,4,2,3.5,1"])


def _rows(df):
    rows = [tuple(r) for r in df.select("coin", "year", "timestamp", "close").collect()]
    return sorted(rows, key=lambda r: [(v is None, v if v is not None else 0) for v in r])


def test_ingest_keeps_every_row_and_is_idempotent(spark, workdir):
    landing = os.path.join(workdir, "landing")
    _landing(landing)
    out = os.path.join(workdir, "lake")
    first = _rows(lake.ingest_all_coins(spark, landing, out, coins=["AAA", "BBB", "ZZZ"]))
    again = _rows(lake.ingest_all_coins(spark, landing, out, coins=["AAA", "BBB", "ZZZ"]))
    assert first == again
    counts = {}
    for coin, year, *_ in first:
        counts[(coin, year)] = counts.get((coin, year), 0) + 1
    assert counts == {("AAA", 2020): 5, ("BBB", 2021): 2}
    assert sorted(f for f in os.listdir(out) if not f.startswith(("_", "."))) == ["coin=AAA", "coin=BBB"]


def _snapshot(folder):
    return {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}


def test_reingest_rewrites_only_its_partition(spark, workdir):
    landing = os.path.join(workdir, "landing")
    _landing(landing)
    out = os.path.join(workdir, "lake")
    ingest_landed_candles(spark, landing, out)
    full = _rows(scan_lake(spark, out))
    other = os.path.join(out, "coin=BBB", "year=2021")
    target = os.path.join(out, "coin=CCC", "year=2019")
    other_before, target_before = _snapshot(other), _snapshot(target)
    ingest_landed_candles(spark, landing, out, coin="CCC", year=2019)
    assert _snapshot(other) == other_before
    assert _snapshot(target) != target_before
    assert _rows(scan_lake(spark, out)) == full and len(full) == 8
    assert _rows(lake.reingest_coin_year(spark, landing, os.path.join(workdir, "lake2"), coin="CCC", year=2019)) == full


def test_scan_prunes_and_missing_partition_is_empty(spark, workdir):
    landing = os.path.join(workdir, "landing")
    _landing(landing)
    out = os.path.join(workdir, "lake")
    lake.ingest_all_coins(spark, landing, out, coins=["AAA", "BBB", "CCC"])
    df = scan_lake(spark, out, ["AAA"], [2020])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "coin" in plan and "year" in plan
    assert df.count() == 5
    assert try_scan_coin_year(spark, out, "AAA", 2018).count() == 0
    assert try_scan_coin_year(spark, os.path.join(workdir, "no-lake"), "AAA", 2020).count() == 0


def test_analyses_run_on_the_partitioned_lake(spark, data_root, workdir):
    """The same summary from the Parquet lake as from the landed rows."""
    from quantlake.operators import summary
    from quantlake.plans import candles

    data_dir = os.path.join(data_root, "sf0.01")
    out = os.path.join(workdir, "lake")
    lake.build_lake(spark, data_dir, out)
    from_lake = summary.yearly_summary(scan_lake(spark, out, ["BTC", "ETH"], [2021, 2022]))
    from_rows = candles.yearly_summary(spark, data_dir).where(F.col("coin").isin("BTC", "ETH") & F.col("year").isin(2021, 2022))
    assert sorted(map(tuple, from_lake.collect())) == sorted(map(tuple, from_rows.collect()))


def test_inferred_and_fixed_schemas_read_the_same(spark, workdir):
    from quantlake.sources.landing import read_landed_csv

    landing = os.path.join(workdir, "landing")
    _write(landing, "candles/AAA/AAAUSDT_2020.csv", ["2020-05-01 00:00:00,1,2,0.5,1.5,10", "2020-05-01 00:01:00,1,2,0.5,1.75,11"])
    fixed = sorted(map(tuple, read_landed_csv(spark, landing).collect()))
    inferred = sorted(map(tuple, read_landed_csv(spark, landing, infer_types=True).collect()))
    assert fixed == inferred and len(fixed) == 2
