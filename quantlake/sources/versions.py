"""Tables that readers always find whole.

Each version of such a table is a folder of its own, written before it counts. An empty file
named after the newest finished version then says which one to read.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from quantlake.sources.files import _fs

_WRITTEN: dict[str, list[int]] = defaultdict(list)


def current_version(spark: SparkSession, folder: str) -> int | None:
    """The newest finished version, None before the first."""
    fs, marks = _fs(spark, f"{folder}/finished")
    return max((int(mark.getPath().getName()) for mark in fs.listStatus(marks)), default=None) if fs.exists(marks) else None


def finish_version(spark: SparkSession, folder: str, version: int) -> None:
    """Make ``version`` the one to read. Marks that this run has set before are taken away."""
    fs, mark = _fs(spark, f"{folder}/finished/{version:012d}")
    fs.create(mark, True).close()
    for earlier in _WRITTEN[folder]:
        if earlier < version:
            fs.delete(_fs(spark, f"{folder}/finished/{earlier:012d}")[1], False)
    _WRITTEN[folder] = [version]


def version_path(folder: str, version: int) -> str:
    return f"{folder}/version={version}"


def write_version(df: DataFrame, folder: str, version: int) -> None:
    """Write ``df`` as ``version`` of the table and switch readers to it. The one before stays
    for those that are still reading; older ones are removed if this run wrote them."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(version_path(folder, version))
    finish_version(spark, folder, version)
    kept = _WRITTEN[f"{folder}/versions"]
    if version not in kept:
        kept.append(version)
    while len(kept) > 2:
        fs, old = _fs(spark, version_path(folder, kept.pop(0)))
        fs.delete(old, True)


def read_version(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest finished version; no rows before the first."""
    version = current_version(spark, folder)
    return spark.createDataFrame([], schema) if version is None else spark.read.schema(schema).parquet(version_path(folder, version))
