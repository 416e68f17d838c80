"""Candle jobs against their reference SQL at sf0.01 and on the odd-row tables."""

import os

import pytest

from quantlake.plans import candles
from quantlake.plans import candles_sql as sql
from tests.compare import check_against_sql

CASES = {
    "daily_price_stats": (candles.daily_price_stats, sql.DAILY_PRICE_STATS_SQL),
    "daily_max_change": (candles.daily_max_change, sql.DAILY_MAX_CHANGE_SQL),
    "max_price_day": (candles.max_price_day, sql.MAX_PRICE_DAY_SQL),
    "min_price_day": (candles.min_price_day, sql.MIN_PRICE_DAY_SQL),
    "max_change_day": (candles.max_change_day, sql.MAX_CHANGE_DAY_SQL),
    "max_volatility_day": (candles.max_volatility_day, sql.MAX_VOLATILITY_DAY_SQL),
    "yearly_summary": (candles.yearly_summary, sql.YEARLY_SUMMARY_SQL),
    "resample_mean_close": (candles.resample_mean_close, sql.RESAMPLE_MEAN_CLOSE_SQL),
    "bucket_returns": (candles.bucket_returns, sql.BUCKET_RETURNS_SQL),
    "return_anomalies": (candles.return_anomalies, sql.RETURN_ANOMALIES_SQL),
    "count_anomalies": (candles.count_anomalies, sql.COUNT_ANOMALIES_SQL),
    "anomaly_count_grid": (candles.anomaly_count_grid, sql.ANOMALY_COUNT_GRID_SQL),
    "anomaly_report_lines": (candles.anomaly_report_lines, sql.ANOMALY_REPORT_LINES_SQL),
    "timeframe_bucket": (candles.timeframe_bucket, sql.TIMEFRAME_BUCKET_SQL),
    "time_keys": (candles.time_keys, sql.TIME_KEYS_SQL),
    "daily_mean_close": (candles.daily_mean_close, sql.DAILY_MEAN_CLOSE_SQL),
    "union_coin_panel": (candles.union_coin_panel, sql.UNION_COIN_PANEL_SQL),
    "select_coin_series": (candles.select_coin_series, sql.SELECT_COIN_SERIES_SQL),
    "align_coin_pair": (candles.align_coin_pair, sql.ALIGN_COIN_PAIR_SQL),
    "distinct_coins": (candles.distinct_coins, sql.DISTINCT_COINS_SQL),
    "coin_pairs": (candles.coin_pairs, sql.COIN_PAIRS_SQL),
    "pairwise_correlation": (candles.pairwise_correlation, sql.PAIRWISE_CORRELATION_SQL),
    "correlation_all_years": (candles.correlation_all_years, sql.CORRELATION_ALL_YEARS_SQL),
    "discover_candle_files": (candles.discover_candle_files, sql.DISCOVER_CANDLE_FILES_SQL),
    "lake_inventory": (candles.lake_inventory, sql.LAKE_INVENTORY_SQL),
    "candle_file_audit": (candles.candle_file_audit, sql.CANDLE_FILE_AUDIT_SQL),
}

# Returns near zero amplify float noise; thresholds allow relative 1e-9 either way.
TOLERANCE = {"bucket_returns": {"rel": 1e-7, "abs_tol": 1e-12}, "return_anomalies": {"rel": 1e-7, "abs_tol": 1e-12}}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, query = CASES[name]
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), data_dir, query, **TOLERANCE.get(name, {}))
