"""Staging tables: an intermediate result written once to the shared folder and read
back, so several later passes reuse it instead of recomputing it, and its lineage is
cut (a lost executor recomputes from the staged files, not from the raw input)."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from quantlake.session import scratch_path

_STAGED: list[tuple[SparkSession, str]] = []


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh shared folder and return it read back. The
    folder is removed when the application ends."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _STAGED.append((spark, path))
    df.write.parquet(path)
    return spark.read.parquet(path)


@atexit.register
def drop_staged() -> None:
    """Remove the tables staged so far; results that still read them can't be used any more."""
    while _STAGED:
        spark, path = _STAGED.pop()
        context = spark.sparkContext
        if context._jsc is not None:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
