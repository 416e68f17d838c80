"""Jobs on the Parquet candle lake: ingest landed CSV files, re-ingest one coin-year,
scan a coin-year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators.repair import repair_candles
from quantlake.plans.backfill import backfill_candles
from quantlake.plans.candles import DEFAULT_COINS
from quantlake.session import scratch_path, use_utc
from quantlake.sources.lake import ingest_landed_candles, scan_lake, try_scan_coin_year, write_lake
from quantlake.sources.landing import lake_rows
from quantlake.sources.snapshots import read_partitions, replace_partitions
from quantlake.sources.tables import read_table

def ingest_all_coins(spark: SparkSession, landing_root: str, lake_root: str, coins: list[str] = DEFAULT_COINS) -> DataFrame:
    """Ingest every landed CSV file of the listed coins, then read the lake back."""
    use_utc(spark)
    ingest_landed_candles(spark, landing_root, lake_root, coins=coins)
    return scan_lake(spark, lake_root)


def reingest_coin_year(spark: SparkSession, landing_root: str, lake_root: str, coin: str = "BTC", year: int = 2021) -> DataFrame:
    """Full ingest of all coins, then a second ingest of one coin-year that replaces only
    that partition; returns the whole lake afterwards."""
    use_utc(spark)
    ingest_landed_candles(spark, landing_root, lake_root)
    ingest_landed_candles(spark, landing_root, lake_root, coin=coin, year=year)
    return scan_lake(spark, lake_root)


def build_lake(spark: SparkSession, data_dir: str, lake_root: str) -> None:
    """Write the lake from the landed candle rows of ``data_dir``. They lie in no order, so rows
    of a coin and year are brought together first, in few files and not one from every task."""
    write_lake(lake_rows(read_table(spark, data_dir, "candle_csv")).hint("rebalance", "coin", "year"), lake_root)


def scan_coin_year(
    spark: SparkSession,
    data_dir: str,
    requests: tuple[tuple[str, int], ...] = (("SOL", 2020), ("SOL", 2018)),
    lake_root: str | None = None,
) -> DataFrame:
    """Build the lake, then read each requested coin-year; an absent partition gives no
    rows rather than an error. Rows are tagged with the requested coin and year."""
    lake_root = lake_root or scratch_path(spark, "candle-lake")
    build_lake(spark, data_dir, lake_root)
    parts = [
        try_scan_coin_year(spark, lake_root, coin, year).withColumn("coin", F.lit(coin)).withColumn("year", F.lit(year))
        for coin, year in requests
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repair_candle_lake(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Fill a lake with one sound candle per market and minute, from landed files and, where they
    have gaps, the exchange backfill. Analyses may read it meanwhile: each coin-year changes at once."""
    root = lake_root or scratch_path(spark, "repaired-lake")
    rows = repair_candles(read_table(spark, data_dir, "candle_csv"), backfill_candles(spark, data_dir))
    replace_partitions(rows, root, ["coin", "year"])
    return read_partitions(spark, root, rows.schema, ["coin", "year"])
