"""Reference SQL (DuckDB dialect) for the lake jobs, over the landed ``candle_csv`` rows."""

from quantlake.plans.backfill_sql import BACKFILL_CANDLES_SQL
from quantlake.plans.candles_sql import LAKE_CTE

_COLUMNS = "coin, year, timestamp, open, high, low, close, volume"

SCAN_COIN_YEAR_SQL = LAKE_CTE + f" SELECT {_COLUMNS} FROM lake WHERE coin = 'SOL' AND year = 2020"

# One sound candle per market and minute: landed ones first, then the one with the most volume.
REPAIR_CANDLE_LAKE_SQL = f"""
WITH filled AS ({BACKFILL_CANDLES_SQL.strip()}),
files AS (
    SELECT *, string_split(file_path, '/')[-2] AS folder, string_split(file_path, '/')[-1] AS name FROM candle_csv
), candidates AS (
    SELECT folder || '/' || regexp_extract(name[length(folder) + 1:], '^([^_]+)_[0-9]{{4}}[.]csv$', 1) AS symbol,
           timestamp, open, high, low, close, volume, 'file' AS source
    FROM files WHERE starts_with(name, folder) AND regexp_matches(name[length(folder) + 1:], '^[^_]+_[0-9]{{4}}[.]csv$')
    UNION ALL
    SELECT symbol, timestamp, open, high, low, close, volume, 'backfill' FROM filled
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, timestamp ORDER BY source DESC, volume DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC
    ) AS place
    FROM candidates
    WHERE timestamp IS NOT NULL AND least(open, high, low, close) > 0 AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND low <= least(open, close) AND high >= greatest(open, close)
)
SELECT string_split(symbol, '/')[1] AS coin, symbol, CAST(year(timestamp) AS INTEGER) AS year, timestamp, open, high, low, close, volume, source
FROM ranked WHERE place = 1
"""
