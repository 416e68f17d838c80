"""Writing one named file per key, for layouts that other tools read by file name.

Spark names its output files itself. To produce ``{root}/{relative path}`` files, rows
are clustered so each destination is written by exactly one task into its own
partition folder, and each finished part file is then renamed to its destination
with the Hadoop file system API (a metadata operation, one per destination file).
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DEST = "_dest"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can reach."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those it lies in, unless it exists."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_csv_per_key(
    df: DataFrame,
    dest_col: str,
    root: str,
    order_by: list[str] | None = None,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
) -> None:
    """Write the rows of each distinct ``dest_col`` value to ``{root}/{value}`` as one CSV
    file with a header, in place of an earlier one. ``dest_col`` is not written as a column.
    """
    spark = df.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    data = df.withColumnRenamed(dest_col, _DEST).repartition(_DEST)
    if order_by:
        data = data.sortWithinPartitions(_DEST, *order_by)
    (
        data.write.partitionBy(_DEST)
        .option("header", True)
        .option("timestampFormat", timestamp_format)
        .option("timeZone", "UTC")
        .csv(staging)
    )
    fs, staging_path = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE
    for folder in fs.listStatus(staging_path):
        name = folder.getPath().getName()
        if not folder.isDirectory() or not name.startswith(f"{_DEST}="):
            continue
        rel = unquote(name[len(_DEST) + 1 :])
        parts = [s for s in fs.listStatus(folder.getPath()) if s.getPath().getName().startswith("part-")]
        target = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{rel}")
        fs.mkdirs(target.getParent())
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for {rel}, found {len(parts)}")
        files.rename(parts[0].getPath(), target, replace)
    fs.delete(staging_path, True)


def read_csv_tree(spark: SparkSession, root: str, schema, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read every ``*.csv`` below ``root``; ``file_path`` is relative to ``root``."""
    anchor = _plain_path(root) + "/"
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampFormat", timestamp_format)
        .option("timeZone", "UTC")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(root)
        .select(F.substring_index(F.col("_metadata.file_path"), anchor, -1).alias("file_path"), *schema.names)
    )


def _plain_path(path: str) -> str:
    """The path without scheme or authority, as it appears inside a file URI."""
    path = path.rstrip("/")
    if "://" in path:
        path = "/" + path.split("://", 1)[1].split("/", 1)[1]
    elif path.startswith("file:"):
        path = path[len("file:") :]
    return path
