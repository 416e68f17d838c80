"""UTC time keys and epoch-aligned buckets.

The keys are computed from epoch microseconds, so they do not depend on the session
time zone; only the text keys use ``date_format`` and therefore need a UTC session
(see ``quantlake.session.use_utc``).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MICROS_PER_DAY = 86_400_000_000

# Named bucket widths of the anomaly job, in seconds.
TIMEFRAME_SECONDS = {
    "5m": 300,
    "15m": 900,
    "30m": 1800,
    "1h": 3600,
    "3h": 10800,
    "1d": 86400,
}
# Spellings used in the job's documentation for the same three widths.
TIMEFRAME_ALIASES = {"5min": "5m", "15min": "15m", "30min": "30m"}
DEFAULT_TIMEFRAME = "1d"


def canonical_timeframe(name: str) -> str:
    """Resolve aliases; an unknown name falls back to one day, with a warning."""
    name = TIMEFRAME_ALIASES.get(name, name)
    if name not in TIMEFRAME_SECONDS:
        log.warning("unknown timeframe %r, using %s", name, DEFAULT_TIMEFRAME)
        return DEFAULT_TIMEFRAME
    return name


def timeframe_seconds(name: str) -> int:
    """Width in seconds of a named timeframe (unknown names mean one day)."""
    return TIMEFRAME_SECONDS[canonical_timeframe(name)]


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_bucket_seconds(ts: Column, width_seconds: int | Column) -> Column:
    """Epoch seconds of the start of the bucket holding ``ts``, aligned to 1970-01-01 UTC."""
    width = F.lit(width_seconds) if isinstance(width_seconds, int) else width_seconds
    secs = F.unix_seconds(ts)
    return (secs - F.pmod(secs, width)).cast("long")


def bucket_start(ts: Column, width_seconds: int | Column) -> Column:
    """Timestamp rounded down to a multiple of the width counted from the epoch."""
    return F.timestamp_seconds(epoch_bucket_seconds(ts, width_seconds))


def year_start_millis(year: Column) -> Column:
    """Epoch milliseconds of January 1 of ``year``, 00:00 UTC."""
    return F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long") * F.lit(86_400_000)


def time_keys(ts: Column) -> dict[str, Column]:
    """The four keys the batch analyses derive from a candle time (UTC session)."""
    return {
        "epoch_seconds": F.unix_seconds(ts),
        "day_text": F.date_format(utc_date(ts), "yyyy-MM-dd"),
        "second_text": F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        "date": utc_date(ts),
    }
