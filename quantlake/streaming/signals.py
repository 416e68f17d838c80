"""The live signal consumers on a record stream, and the board of latest prices.

They give the rows of the batch jobs, whatever the micro-batches and the order of arrival
(see ``quantlake.streaming.history``).
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quantlake.operators import feed, recommend
from quantlake.operators.signals import EMA_SPAN, KEY, ORDER, SIGNAL_COLUMNS, WINDOW_TICKS, rolling_ema, rolling_sma, sma_signal
from quantlake.sources.versions import current_version, read_version, write_version
from quantlake.streaming import history

_TICK = "provider string, symbol string, topic string, partition int, offset long, ts timestamp"
SIGNAL_SCHEMA = f"{_TICK}, datetime string, percentage double, close double, sma double, signal string"
EMA_SCHEMA = f"{_TICK}, close double, ema double, signal string"
RECOMMENDATION_SCHEMA = f"{_TICK}, close double, up_probability double, recommendation string"
BOARD_SCHEMA = "provider string, symbol string, close double, datetime string, signal string, ts timestamp, topic string, partition int, offset long"


def start_sma_signals(records: DataFrame, grid: DataFrame, folder: str, checkpoint: str, window: int = WINDOW_TICKS, trigger_seconds: int | None = None) -> StreamingQuery:
    """Per tick: moving average and exact buy/sell flag, kept under ``folder``."""
    compute = lambda ticks: sma_signal(rolling_sma(ticks, window)).select(*SIGNAL_COLUMNS)
    return history.start(feed.subscribed_ticks(records, grid), compute, window, folder, checkpoint, trigger_seconds=trigger_seconds)


def start_ema_signals(records: DataFrame, grid: DataFrame, folder: str, checkpoint: str, span: int = EMA_SPAN, trigger_seconds: int | None = None) -> StreamingQuery:
    """Per tick: exponential average of the close and its buy/sell flag, kept under ``folder``.
    The average looks back on so many ticks that older ones weigh less than e^-100."""
    look_back = math.ceil(50 * (span + 1))
    compute = lambda ticks: rolling_ema(ticks, span).select(*KEY, "topic", "partition", "offset", "ts", "close", "ema", "signal")
    return history.start(feed.subscribed_ticks(records, grid), compute, look_back, folder, checkpoint, trigger_seconds=trigger_seconds)


def start_recommendations(ticks: DataFrame, model_folder: str | None, folder: str, checkpoint: str, trigger_seconds: int | None = None) -> StreamingQuery:
    """Rate each tick with the model saved in ``model_folder`` (None: no model), kept under ``folder``."""
    model = LogisticRegressionModel.load(model_folder) if model_folder else None
    return history.start(ticks, lambda t: recommend.recommend(t, model), recommend.LOOK_BACK, folder, checkpoint, trigger_seconds=trigger_seconds)


def refresh_board(spark: SparkSession, folder: str, board: str) -> None:
    """Bring the board up to date with the signals under ``folder``: of each market the latest
    tick. Only signals that the last board hasn't seen are read, and readers of ``board`` find
    the old one until the new one is complete."""
    last, seen = current_version(spark, folder), current_version(spark, board)
    if last is None or last == seen:
        return
    values = ["close", "datetime", "signal", "ts", "topic", "partition", "offset", "batch"]
    new = history.current_rows(spark, folder, f"{SIGNAL_SCHEMA}, batch long", since=-1 if seen is None else seen).select(*KEY, *values)
    known = new.unionByName(read_version(spark, board, f"{BOARD_SCHEMA}, batch long"))
    # Of a tick's rows the newest counts.
    latest = known.groupBy(*KEY).agg(F.max_by(F.struct(*values), F.struct(*ORDER, "batch")).alias("last"))
    write_version(latest.select(*KEY, *[f"last.{c}" for c in values]), board, last)


def latest_prices(spark: SparkSession, board: str) -> DataFrame:
    """The board of latest prices: close, datetime and signal of each market's last tick."""
    return read_version(spark, board, BOARD_SCHEMA)
