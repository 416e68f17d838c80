"""A partitioned table whose partitions are replaced at once.

Each write goes to a folder of its own. A small table lists which write holds each partition, and
is itself switched as a whole. So readers see either all old or all new partitions of a write,
also when it stops half way. Earlier writes stay on disk. One job writes at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.sources.versions import current_version, read_version, write_version


def _listed(schema: T.StructType, keys: list[str]) -> str:
    return ", ".join(f"{k} {schema[k].dataType.simpleString()}" for k in keys) + ", write string"


def replace_partitions(rows: DataFrame, root: str, keys: list[str]) -> None:
    """Put ``rows`` in place of the partitions (values of ``keys``) that they belong to."""
    spark, name = rows.sparkSession, uuid.uuid4().hex[:12]
    rows.hint("rebalance", *keys).write.partitionBy(*keys).parquet(f"{root}/data/write={name}")
    new = spark.read.schema(rows.schema).parquet(f"{root}/data/write={name}").select(*keys).distinct().withColumn("write", F.lit(name))
    listed = read_version(spark, f"{root}/partitions", _listed(rows.schema, keys))
    write_version(listed.join(new, keys, "left_anti").unionByName(new).coalesce(1), f"{root}/partitions", (current_version(spark, f"{root}/partitions") or 0) + 1)


def read_partitions(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The rows of all current partitions; none before the first write."""
    listed = read_version(spark, f"{root}/partitions", _listed(schema, keys))
    writes = [r.write for r in listed.select("write").distinct().collect()]
    if not writes:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("write", T.StringType())])
    rows = spark.read.schema(stored).option("basePath", f"{root}/data").parquet(*[f"{root}/data/write={w}" for w in writes])
    return rows.join(F.broadcast(listed), [*keys, "write"], "left_semi").select(*schema.names)
