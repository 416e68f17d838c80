"""Live cross-provider price gaps: the rows of the batch job, whatever the micro-batches and
the order of arrival (see ``quantlake.streaming.history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quantlake.operators import feed
from quantlake.operators.spread import cross_provider_spread
from quantlake.streaming import history

SPREAD_SCHEMA = (
    "symbol string, provider string, topic string, partition int, offset long, ts timestamp, close double, "
    "other_provider string, other_close double, other_ts timestamp, gap double, pct_gap double"
)
# A tick of one provider changes the rows of all others that quote the symbol.
GROUP = ["symbol"]


def start_spread(records: DataFrame, grid: DataFrame, folder: str, checkpoint: str, trigger_seconds: int | None = None) -> StreamingQuery:
    """Per tick and other provider with a quote: the absolute close and percentage gaps."""
    ticks = feed.subscribed_ticks(records, grid)
    return history.start(ticks, lambda t: cross_provider_spread(t, grid), 1, folder, checkpoint, GROUP, trigger_seconds)
