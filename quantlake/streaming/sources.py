"""Streaming readers and a helper to run a query over everything available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quantlake.session import use_utc
from quantlake.sources.files import is_folder

# Default bounds on one micro-batch, so that a catch-up over a long backlog comes in slices and
# a failure repeats only one of them. Results don't depend on them.
MAX_FILES_PER_TRIGGER = 64
MAX_OFFSETS_PER_TRIGGER = 5_000_000

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def record_file_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Broker records landed as Parquet files with Kafka's columns, read as a stream.

    ``max_files_per_trigger`` bounds each micro-batch."""
    use_utc(spark)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def record_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Broker records read from Kafka, from the earliest offset on first start, or from
    a consumer group's positions (``quantlake.operators.feed.kafka_starting_offsets``).

    Needs the Kafka connector on the classpath; positions are kept in the query's
    checkpoint, so a restart resumes where the previous run stopped."""
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*RECORD_SCHEMA.names)


def table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the Parquet table ``{name}.parquet`` of a table folder, a file or a folder of part files."""
    use_utc(spark)
    reader, path = spark.readStream.schema(schema), f"{data_dir.rstrip('/')}/{name}.parquet"
    if not is_folder(spark, path):
        reader, path = reader.option("pathGlobFilter", f"{name}.parquet"), data_dir
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``trigger(availableNow=True)`` has consumed all
    input, and surface its failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
