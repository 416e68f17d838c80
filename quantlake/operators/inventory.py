"""Inventories and audits of landed candle files and of the lake, and row-level keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions.time import time_keys, utc_date
from quantlake.operators.anomalies import with_bucket
from quantlake.sources.landing import CANDLE_COLUMNS, coin_of_path, is_ingestible, year_label_of_path


def _outside_year(year, ts):
    """Row whose non-null time is not in the UTC calendar year of the label."""
    return ts.isNotNull() & year.isNotNull() & (F.year(utc_date(ts)) != year)


def discover_candle_files(landed: DataFrame) -> DataFrame:
    """Landed files an ingest would read, with coin, year label and row count."""
    return (
        landed.where(is_ingestible(F.col("file_path")))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "file_path",
            coin_of_path(F.col("file_path")).alias("coin"),
            year_label_of_path(F.col("file_path")).alias("year"),
            "rows",
        )
    )


def candle_file_audit(landed: DataFrame) -> DataFrame:
    """Per landed file (ingestible or not): defects to know before trusting its data.

    Repeated rows and repeated minutes are counted with a two-level aggregation keyed
    by file and row (or minute), so no file's rows are ever gathered in one place.
    """
    path = F.col("file_path")
    year = year_label_of_path(path)
    ts = F.col("timestamp")
    tagged = landed.select(
        "file_path",
        *CANDLE_COLUMNS,
        F.when(year.isNotNull() & _outside_year(year, ts), 1).otherwise(0).alias("outside"),
    )
    per_row = tagged.groupBy("file_path", *CANDLE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.sum("outside").alias("outside")
    )
    per_minute = per_row.groupBy("file_path", "timestamp").agg(
        F.sum("copies").alias("copies"),
        F.sum(F.when(F.greatest(*[F.col(c).isNull() for c in CANDLE_COLUMNS]), F.col("copies")).otherwise(0)).alias("null_cells"),
        F.sum(
            F.when(F.coalesce(F.greatest(*[F.col(c) == 0 for c in ["open", "high", "low", "close"]]), F.lit(False)), F.col("copies")).otherwise(0)
        ).alias("zero_price"),
        F.sum(F.when(F.coalesce(F.col("high") < F.col("low"), F.lit(False)), F.col("copies")).otherwise(0)).alias("high_below_low"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("outside").alias("outside"),
    )
    per_file = per_minute.groupBy("file_path").agg(
        F.sum("copies").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("null_cells").alias("null_cells"),
        F.sum("zero_price").alias("zero_price"),
        F.sum("high_below_low").alias("high_below_low"),
        F.sum(F.when(F.col("timestamp").isNotNull(), F.col("copies")).otherwise(0)).alias("timed_rows"),
        F.count("timestamp").alias("distinct_minutes"),
        F.sum("outside").alias("outside_year"),
    )
    return per_file.select(
        "file_path",
        is_ingestible(path).alias("ingestible"),
        year.alias("year"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("null_cells").cast("long").alias("null_cells"),
        F.col("zero_price").cast("long").alias("zero_price"),
        F.col("high_below_low").cast("long").alias("high_below_low"),
        (F.col("timed_rows") - F.col("distinct_minutes")).cast("long").alias("repeated_minutes"),
        F.col("outside_year").cast("long").alias("outside_year"),
    )


def lake_inventory(landed: DataFrame) -> DataFrame:
    """Per (coin, year) partition: files, rows, time coverage, rows outside the label's
    year and rows without a close."""
    rows = landed.where(is_ingestible(F.col("file_path"))).select(
        "file_path",
        coin_of_path(F.col("file_path")).alias("coin"),
        year_label_of_path(F.col("file_path")).alias("year"),
        "timestamp",
        "close",
    )
    return rows.groupBy("coin", "year").agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(_outside_year(F.col("year"), F.col("timestamp"))).alias("outside_year"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
    )


def with_time_keys(candles: DataFrame) -> DataFrame:
    """Every lake row with epoch seconds, day text, second text and UTC date."""
    keys = time_keys(F.col("timestamp"))
    return candles.select("coin", "year", "timestamp", "close", *[c.alias(n) for n, c in keys.items()])


def timeframe_bucket(candles: DataFrame, timeframe: str) -> DataFrame:
    """Every timed lake row with the bucket width used and its bucket start."""
    return with_bucket(candles, timeframe).select("coin", "year", "timestamp", "close", "width_seconds", "bucket_start")


def preview_candles(candles: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` candles in time order (rows without a time last).

    A top-n: each task keeps only its n earliest rows before the final merge.
    """
    return candles.orderBy(F.col("timestamp").asc_nulls_last()).limit(n).select(*CANDLE_COLUMNS)
