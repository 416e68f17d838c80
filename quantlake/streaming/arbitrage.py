"""Live arbitrage opportunities: the rows of the batch job, whatever the micro-batches and the
order of arrival (see ``quantlake.streaming.history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quantlake.operators.arbitrage import arbitrage_opportunities, market_quotes
from quantlake.streaming import history

OPPORTUNITY_SCHEMA = (
    "symbol string, topic string, partition int, offset long, ts timestamp, buy_provider string, sell_provider string, "
    "ask double, bid double, quantity double, profit_pct double"
)
# A quote of one provider matters to all others that trade the symbol.
GROUP = ["symbol"]


def start_opportunities(
    records: DataFrame, grid: DataFrame, folder: str, checkpoint: str, fee: float = 0.0005, max_age_seconds: int = 60, trigger_seconds: int | None = None
) -> StreamingQuery:
    """Every moment at which buying at one provider and selling at another makes a profit."""
    compute = lambda quotes: arbitrage_opportunities(quotes, grid, fee, max_age_seconds)
    return history.start(market_quotes(records, grid), compute, 1, folder, checkpoint, GROUP, trigger_seconds)
