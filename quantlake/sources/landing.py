"""Landed candle CSV files and the lake rows derived from them.

Landing layout: ``.../{COIN}/{COIN}{QUOTE}_{YEAR}.csv``. The coin is the folder just
before the file name; the year label is the text between the file name's last ``_``
and the next ``.``. The label is not a time filter: a year's file also holds the
first minutes of the next year, and those rows keep the label. Unfinished downloads
(``.csv.part``) and other files are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CANDLE_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume"]
LAKE_COLUMNS = ["coin", "year", *CANDLE_COLUMNS]

# Fixed schema of a candle CSV file; no type inference pass over the data.
CANDLE_CSV_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in CANDLE_COLUMNS[1:]]
)
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def coin_of_path(path: Column) -> Column:
    """Folder name just before the file name."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def year_label_of_path(path: Column) -> Column:
    """Integer between the file name's last '_' and the next '.', NULL if not digits."""
    label = F.substring_index(F.substring_index(file_name(path), "_", -1), ".", 1)
    return F.when(label.rlike(r"^[0-9]+$"), label.try_cast("int"))


def is_ingestible(path: Column) -> Column:
    """Only finished CSV files are read."""
    return path.endswith(".csv")


def lake_rows(landed: DataFrame, coins: list[str] | None = None) -> DataFrame:
    """Lake rows (coin, year, candle columns) from landed rows that carry ``file_path``.

    Every row of every ingestible file is kept, repeats, NULLs and rows dated outside
    the label included. ``coins`` optionally restricts the coins, compared exactly.
    """
    rows = landed.where(is_ingestible(F.col("file_path")))
    rows = rows.select(
        coin_of_path(F.col("file_path")).alias("coin"),
        year_label_of_path(F.col("file_path")).alias("year"),
        *CANDLE_COLUMNS,
    )
    if coins is not None:
        rows = rows.where(F.col("coin").isin(list(coins)))
    return rows


def read_landed_csv(spark: SparkSession, landing_root: str, infer_types: bool = False) -> DataFrame:
    """Read every ``*.csv`` file below ``landing_root`` with the fixed schema.

    Returns the candle columns plus ``file_path`` (the file's full path). Unparseable
    cells become NULL instead of failing the read. ``infer_types`` infers the column
    types from the files instead (an extra pass over the data) and then casts them to
    the fixed types.
    """
    reader = spark.read if infer_types else spark.read.schema(CANDLE_CSV_SCHEMA)
    if infer_types:
        reader = reader.option("inferSchema", True)
    df = (
        reader.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", CSV_TIME_FORMAT)
        .option("timeZone", "UTC")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(landing_root)
    )
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in CANDLE_CSV_SCHEMA.fields],
    )
