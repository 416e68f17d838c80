"""Tick jobs against their reference SQL at sf0.01 and on the odd-row tables."""

import os

import pytest

from quantlake.plans import ticks
from quantlake.plans import ticks_sql as sql
from tests.compare import check_against_sql

CASES = {
    "subscription_grid": (ticks.subscription_grid, sql.SUBSCRIPTION_GRID_SQL),
    "subscribe_ticks": (ticks.subscribe_ticks, sql.SUBSCRIBE_TICKS_SQL),
    "decode_ticks": (ticks.decode_ticks, sql.DECODE_TICKS_SQL),
    "rolling_sma": (ticks.rolling_sma, sql.ROLLING_SMA_SQL),
    "sma_signal": (ticks.sma_signal, sql.SMA_SIGNAL_SQL),
    "latest_price_board": (ticks.latest_price_board, sql.LATEST_PRICE_BOARD_SQL),
    "tick_topics": (ticks.tick_topics, sql.TICK_TOPICS_SQL),
    "tick_quality_report": (ticks.tick_quality_report, sql.TICK_QUALITY_REPORT_SQL),
    "quarantine_bad_ticks": (ticks.quarantine_bad_ticks, sql.QUARANTINE_BAD_TICKS_SQL),
    "resume_positions": (ticks.resume_positions, sql.RESUME_POSITIONS_SQL),
    "resume_signals_from_commits": (ticks.resume_signals_from_commits, sql.RESUME_SIGNALS_FROM_COMMITS_SQL),
    "cross_provider_spread": (ticks.cross_provider_spread, sql.CROSS_PROVIDER_SPREAD_SQL),
    "arbitrage_opportunities": (ticks.arbitrage_opportunities, sql.ARBITRAGE_OPPORTUNITIES_SQL),
    "candles_from_ticks": (ticks.candles_from_ticks, sql.CANDLES_FROM_TICKS_SQL),
    "spread_alerts": (ticks.spread_alerts, sql.SPREAD_ALERTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, query = CASES[name]
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), data_dir, query)
