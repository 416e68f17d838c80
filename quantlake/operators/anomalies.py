"""Return anomalies of resampled close prices.

A bucket's "close" is the mean of its minute closes. Its return is measured against
the previous bucket present of the same coin and year label, however far back; the
first bucket and a zero previous close give NULL, which is never an anomaly. The
threshold is a percentage: ``anomaly_percent / 100``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.stats import relative_change, stable_mean
from quantlake.functions.time import TIMEFRAME_SECONDS, bucket_start, epoch_bucket_seconds, timeframe_seconds
from quantlake.operators.daily import SERIES_KEYS

GRID_PERCENTS = [0.5, 1.0, 2.0, 5.0, 10.0]
# Quantiles of |return| that help choose a threshold.
RETURN_QUANTILES = [0.5, 0.9, 0.99]


def with_bucket(candles: DataFrame, timeframe: str) -> DataFrame:
    """Lake rows with a non-null time, tagged with their bucket of ``timeframe``."""
    width = timeframe_seconds(timeframe)
    return candles.where(F.col("timestamp").isNotNull()).select(
        *candles.columns,
        F.lit(width).cast("long").alias("width_seconds"),
        bucket_start(F.col("timestamp"), width).alias("bucket_start"),
    )


def resample_mean_close(candles: DataFrame, timeframe: str, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Mean of the non-null closes and number of rows per key and epoch-aligned bucket."""
    width = timeframe_seconds(timeframe)
    return (
        candles.where(F.col("timestamp").isNotNull())
        .groupBy(*keys, bucket_start(F.col("timestamp"), width).alias("bucket_start"))
        .agg(stable_mean(F.col("close")).alias("close"), F.count(F.lit(1)).alias("rows"))
    )


def returns_of(buckets: DataFrame, keys: list[str] = SERIES_KEYS, extra_keys: list[str] = ()) -> DataFrame:
    """Add ``prev_close`` and ``ret`` against the previous bucket of the same series.

    The window is partitioned by the series, which holds at most one row per bucket
    (about 105,000 five-minute buckets a year), so no partition grows with the data.
    """
    w = Window.partitionBy(*keys, *extra_keys).orderBy("bucket_start")
    return buckets.withColumn("prev_close", F.lag("close").over(w)).withColumn(
        "ret", relative_change(F.col("close"), F.col("prev_close"))
    )


def bucket_returns(candles: DataFrame, timeframe: str, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Per key and bucket: mean close, previous bucket's close and the return."""
    return returns_of(resample_mean_close(candles, timeframe, keys), keys).select(
        *keys, "bucket_start", "close", "prev_close", "ret"
    )


def is_anomaly(ret, anomaly_percent: float):
    """Strictly beyond the threshold in either direction; NULL returns never count."""
    return F.coalesce(F.abs(ret) > F.lit(anomaly_percent / 100.0), F.lit(False))


def return_anomalies(returns: DataFrame, anomaly_percent: float) -> DataFrame:
    """The buckets whose return exceeds the percent threshold."""
    return returns.where(is_anomaly(F.col("ret"), anomaly_percent))


def count_anomalies(candles: DataFrame, timeframe: str, anomaly_percent: float, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Number of anomalous buckets per series; series without anomalies report 0.

    Every series present in the input gets a row, including one whose rows all lack a
    time: those rows form a trailing NULL bucket that never carries a return.
    """
    width = timeframe_seconds(timeframe)
    buckets = candles.groupBy(
        *keys, F.when(F.col("timestamp").isNotNull(), bucket_start(F.col("timestamp"), width)).alias("bucket_start")
    ).agg(stable_mean(F.col("close")).alias("close"))
    w = Window.partitionBy(*keys).orderBy(F.col("bucket_start").asc_nulls_last())
    ret = F.when(F.col("bucket_start").isNotNull(), relative_change(F.col("close"), F.lag("close").over(w)))
    return (
        buckets.withColumn("ret", ret)
        .groupBy(*keys)
        .agg(F.count_if(is_anomaly(F.col("ret"), anomaly_percent)).alias("anomalies"))
    )


def anomaly_count_grid(
    candles: DataFrame,
    timeframes: list[str] | None = None,
    percents: list[float] | None = None,
    keys: list[str] = SERIES_KEYS,
) -> DataFrame:
    """Anomaly counts for every series, timeframe and threshold in one job.

    Minute rows are reduced once to the finest bucket (sum and count of closes, plus
    whether the bucket's closes are all equal); every coarser timeframe is an exact
    multiple of it, so the wider buckets are rolled up from that small table instead
    of rescanning the minutes. All thresholds are counted in the same pass.
    """
    timeframes = list(timeframes or TIMEFRAME_SECONDS)
    percents = list(percents or GRID_PERCENTS)
    widths = {tf: timeframe_seconds(tf) for tf in timeframes}
    base = min(widths.values())
    if any(w % base for w in widths.values()):
        raise ValueError("every timeframe must be a multiple of the finest one")
    fine = candles.groupBy(
        *keys,
        F.when(F.col("timestamp").isNotNull(), epoch_bucket_seconds(F.col("timestamp"), base)).alias("b"),
    ).agg(
        F.sum("close").alias("s"),
        F.count("close").alias("n"),
        F.max("close").alias("hi"),
        F.min("close").alias("lo"),
    )
    tf_map = F.create_map(*[x for tf, w in widths.items() for x in (F.lit(tf), F.lit(w).cast("long"))])
    exploded = fine.select(*keys, "b", "s", "n", "hi", "lo", F.explode(tf_map).alias("timeframe", "width"))
    coarse = exploded.groupBy(
        *keys, "timeframe", F.when(F.col("b").isNotNull(), F.col("b") - F.pmod(F.col("b"), F.col("width"))).alias("bucket")
    ).agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.max("hi").alias("hi"), F.min("lo").alias("lo"))
    close = F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("s") / F.col("n"))
    w = Window.partitionBy(*keys, "timeframe").orderBy(F.col("bucket").asc_nulls_last())
    with_ret = coarse.withColumn("close", close).withColumn(
        "ret", F.when(F.col("bucket").isNotNull(), relative_change(F.col("close"), F.lag("close").over(w)))
    )
    counts = with_ret.groupBy(*keys, "timeframe").agg(
        *[F.count_if(is_anomaly(F.col("ret"), p)).alias(f"c{i}") for i, p in enumerate(percents)]
    )
    stacked = F.inline(
        F.array(*[F.struct(F.lit(float(p)).alias("anomaly_percent"), F.col(f"c{i}").alias("anomalies")) for i, p in enumerate(percents)])
    )
    return counts.select(*keys, "timeframe", stacked)


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10000, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Exact count and approximate quantiles of |return| per series.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side, so memory
    does not grow with the number of buckets; rank error is about n / accuracy.
    """
    q = F.percentile_approx(F.abs(F.col("ret")), RETURN_QUANTILES, accuracy)
    return (
        returns.where(F.col("ret").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_returns"), q.alias("q"))
        .select(*keys, "n_returns", *[F.col("q")[i].alias(f"q{int(round(p * 100))}") for i, p in enumerate(RETURN_QUANTILES)])
    )
