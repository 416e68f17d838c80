"""History backfill from an exchange's paged one-minute candle endpoint.

A *run* fetches one market for one UTC year: it starts at January 1 (or at a saved
cursor), asks for up to ``limit`` candles from the cursor, moves the cursor to the
last candle's time plus one minute, and stops at an empty page or at the year end.
Runs are independent, so they are spread over tasks with ``mapInPandas``; each task
talks to the exchange through a caller-supplied fetcher and writes a page log with
one row per request (failed requests included), which is the input of every other
backfill job. The exchange client itself is not part of this library.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.session import ship_package

MINUTE_MS = 60_000
PAGE_LIMIT = 500

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("since_ms", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

# fetcher(exchange, symbol, timeframe, since_ms, limit) -> list of
# [epoch_ms, open, high, low, close, volume] rows; raises on a failed request.
Fetcher = Callable[[str, str, str, int, int], list]


def _run_pages(fetcher: Fetcher, max_retries: int, limit: int, timeframe: str, pause_seconds: float):
    def request(r, cursor: int) -> Iterator[tuple[str | None, list | None]]:
        """The error of each failed attempt, then the rows of the one that worked, if any did."""
        for attempt in range(max_retries + 1):
            try:
                page = fetcher(r.exchange, r.symbol, timeframe, cursor, limit)
                yield None, [[None if v is None else float(v) for v in row] for row in page]
                return
            except Exception as err:  # logged, then tried again
                yield f"{type(err).__name__}: {err}", None
                if pause_seconds:
                    time.sleep(pause_seconds * (attempt + 1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in (r for runs in batches for r in runs.itertuples(index=False)):
            cursor, following = None, int(r.since_ms)
            # Without a page that leads on, the run stops; a resume continues from its cursor.
            while following < int(r.end_ms) and (cursor is None or following > cursor):
                cursor = following
                for error, rows in request(r, cursor):
                    page = (r.exchange, r.symbol, timeframe, int(r.year), cursor, dt.datetime.now(dt.timezone.utc), error, rows)
                    yield pd.DataFrame([page], columns=PAGE_SCHEMA.names)
                    if rows:
                        following = int(rows[-1][0]) + MINUTE_MS

    return run


def fetch_pages(
    runs: DataFrame,
    fetcher: Fetcher,
    max_retries: int = 3,
    limit: int = PAGE_LIMIT,
    timeframe: str = "1m",
    pause_seconds: float = 0.0,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch every run of ``runs`` (exchange, symbol, year, since_ms, end_ms) and return
    the page log with a unique ``page_id``. Failed requests are retried at most
    ``max_retries`` times; ``tasks`` caps how many runs hit the exchange at once."""
    ship_package(runs.sparkSession)
    spread = runs.repartition(tasks or max(1, runs.rdd.getNumPartitions()), "exchange", "symbol", "year")
    pages = spread.mapInPandas(_run_pages(fetcher, max_retries, limit, timeframe, pause_seconds), PAGE_SCHEMA)
    # Made of what tells requests apart, so that ids of later fetches into the same log differ.
    return pages.withColumn("page_id", F.xxhash64("exchange", "symbol", "timeframe", "year", "since_ms", "fetched_at")).select("page_id", *PAGE_SCHEMA.names)


def fetch_into_log(runs: DataFrame, fetcher: Fetcher, log_dir: str, **options) -> DataFrame:
    """Fetch ``runs`` once and append the pages to the page log at ``log_dir``; returns
    the whole log read back. Writing first means the exchange is called once per page
    request, however often the log is read afterwards."""
    fetch_pages(runs, fetcher, **options).write.mode("append").parquet(log_dir)
    return runs.sparkSession.read.parquet(log_dir)
