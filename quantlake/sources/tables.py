"""Access to a folder of Parquet tables, one ``{name}.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake.session import use_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (a UTC session is assumed from here on)."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_schema(spark: SparkSession, data_dir: str, name: str):
    """Schema of a stored table, for streaming readers that need it up front."""
    return read_table(spark, data_dir, name).schema


def spread_if_undersplit(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores before CPU-heavy row work (JSON decoding) when it
    has fewer splits than the session's parallelism, e.g. one large row group. A large
    input already has more splits than cores and is left as it is (no shuffle)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
