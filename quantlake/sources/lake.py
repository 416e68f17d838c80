"""The Parquet candle lake, partitioned by ``coin`` and ``year``.

Writes replace only the (coin, year) partitions present in the written data
(dynamic partition overwrite), so re-ingesting one coin-year leaves every other
partition untouched and running an ingest twice gives the same lake. Reads filter on
the partition columns, so Spark prunes to the requested folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quantlake.sources.landing import CANDLE_CSV_SCHEMA, LAKE_COLUMNS, lake_rows, read_landed_csv

LAKE_SCHEMA = T.StructType(
    [T.StructField("coin", T.StringType()), T.StructField("year", T.IntegerType())] + CANDLE_CSV_SCHEMA.fields
)


def write_lake(rows: DataFrame, lake_root: str) -> None:
    """Write lake rows, replacing only the coin-year partitions they contain.

    No shuffle is added: a landed file holds one coin-year, so each input split
    already writes to a single partition folder, and a large coin-year is written by
    many tasks in parallel.
    """
    (
        rows.select(*LAKE_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("coin", "year")
        .parquet(lake_root)
    )


def ingest_landed_candles(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    coins: list[str] | None = None,
    coin: str | None = None,
    year: int | None = None,
) -> None:
    """Ingest landed candle CSV files into the lake in one job.

    ``coins`` limits the coins (a listed coin without files is not an error);
    ``coin`` and ``year`` re-ingest a single coin-year. Files of the same coin and year
    (for example two quote currencies) all contribute.
    """
    rows = lake_rows(read_landed_csv(spark, landing_root), coins)
    if coin is not None:
        rows = rows.where(F.col("coin") == coin)
    if year is not None:
        rows = rows.where(F.col("year") == year)
    write_lake(rows, lake_root)


def scan_lake(
    spark: SparkSession,
    lake_root: str,
    coins: list[str] | None = None,
    years: list[int] | None = None,
) -> DataFrame:
    """Read the lake with the fixed schema, pruned to the given coins and years."""
    df = spark.read.schema(LAKE_SCHEMA).option("basePath", lake_root).parquet(lake_root)
    if coins is not None:
        df = df.where(F.col("coin").isin(list(coins)))
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    return df.select(*LAKE_COLUMNS)


def try_scan_coin_year(spark: SparkSession, lake_root: str, coin: str, year: int) -> DataFrame:
    """One coin-year of the lake; an absent partition or lake gives an empty result.

    Other read errors are raised.
    """
    try:
        df = scan_lake(spark, lake_root, [coin], [year])
        df.schema  # resolve the relation now so a missing path is caught here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], LAKE_SCHEMA)
        raise
