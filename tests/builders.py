"""Small inputs built by the tests themselves (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from quantlake.sources.landing import CANDLE_CSV_SCHEMA
from quantlake.streaming.sources import RECORD_SCHEMA

UTC = dt.timezone.utc


def landed_candles(spark: SparkSession, rows):
    """rows: (file_path, 'yyyy-mm-dd HH:MM' or None, close) -> landed candle rows."""
    data = []
    for path, when, close in rows:
        ts = None if when is None else dt.datetime.strptime(when, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)
        data.append((path, ts, close, close, close, close, 1.0))
    schema = "file_path string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CANDLE_CSV_SCHEMA.fields)
    return spark.createDataFrame(data, schema)


def records(spark: SparkSession, rows):
    """rows: (topic, offset, seconds after 2024-03-04, value dict / raw text / None)."""
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    data = []
    for topic, offset, secs, value in rows:
        if isinstance(value, dict):
            value = json.dumps(value)
        payload = None if value is None else value.encode("utf-8")
        data.append((None, payload, topic, 0, offset, base + dt.timedelta(seconds=secs)))
    return spark.createDataFrame(data, RECORD_SCHEMA)


def subscriptions(spark: SparkSession, rows):
    """rows: (provider, [symbols], enabled)."""
    stamp = dt.datetime(2024, 2, 20, tzinfo=UTC)
    return spark.createDataFrame(
        [(p, s, 5, e, stamp) for p, s, e in rows],
        "provider string, symbols array<string>, poll_seconds int, enabled boolean, updated_at timestamp",
    )
