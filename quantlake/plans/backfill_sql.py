"""Reference SQL (DuckDB dialect) for the backfill jobs over ``ohlcv_pages``."""

NORMALIZE_OHLCV_SQL = """
SELECT page_id, exchange, symbol, year, make_timestamp(r[1]::BIGINT * 1000) AS timestamp,
       r[2] AS open, r[3] AS high, r[4] AS low, r[5] AS close, r[6] AS volume
FROM (SELECT *, unnest(rows) AS r FROM ohlcv_pages WHERE error IS NULL AND rows IS NOT NULL)
"""

BACKFILL_CANDLES_SQL = """
WITH r AS (
  SELECT page_id, fetched_at, exchange, symbol, year, make_timestamp(r[1]::BIGINT * 1000) AS ts,
         r[2] AS open, r[3] AS high, r[4] AS low, r[5] AS close, r[6] AS volume
  FROM (SELECT *, unnest(rows) AS r FROM ohlcv_pages WHERE error IS NULL AND rows IS NOT NULL)
), t AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, symbol, ts ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM r WHERE ts >= make_timestamp(year, 1, 1, 0, 0, 0) AND ts < make_timestamp(year + 1, 1, 1, 0, 0, 0)
)
SELECT exchange, symbol, year, ts AS timestamp, open, high, low, close, volume FROM t WHERE rn = 1
"""

BACKFILL_RANGES_SQL = """
SELECT exchange, symbol, y::INTEGER AS year, epoch_ms(make_timestamp(y, 1, 1, 0, 0, 0)) AS start_ms,
       epoch_ms(make_timestamp(y + 1, 1, 1, 0, 0, 0)) AS end_ms
FROM (SELECT DISTINCT exchange, symbol FROM ohlcv_pages), range(2019, 2024) AS t(y)
"""

BACKFILL_COVERAGE_SQL = f"""
WITH c AS ({BACKFILL_CANDLES_SQL}),
g AS (SELECT exchange, symbol, year, count(*) AS candles, min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM c GROUP BY ALL),
p AS (
  SELECT exchange, symbol, year, count(*) AS requests, count(*) FILTER (WHERE error IS NOT NULL) AS failed,
         count(*) FILTER (WHERE error IS NULL AND len(rows) = 0) AS empty_pages
  FROM ohlcv_pages GROUP BY ALL
)
SELECT p.*, coalesce(g.candles, 0) AS candles, g.first_ts, g.last_ts,
       coalesce((epoch(g.last_ts) - epoch(g.first_ts))::BIGINT // 60 + 1 - g.candles, 0) AS missing_minutes
FROM p LEFT JOIN g USING (exchange, symbol, year)
"""

BACKFILL_RESUME_CURSOR_SQL = """
WITH p AS (
  SELECT exchange, symbol, year,
         max(CASE WHEN error IS NULL AND rows IS NOT NULL THEN list_max(list_transform(rows, lambda x: x[1])) END) AS last_ms,
         bool_or(error IS NULL AND rows IS NOT NULL AND len(rows) = 0) AS empty
  FROM ohlcv_pages GROUP BY ALL
)
SELECT exchange, symbol, year, epoch_ms(make_timestamp(year + 1, 1, 1, 0, 0, 0)) AS end_ms,
       coalesce(last_ms::BIGINT + 60000, epoch_ms(make_timestamp(year, 1, 1, 0, 0, 0))) AS next_since_ms,
       coalesce(empty, false) OR coalesce(last_ms::BIGINT + 60000, epoch_ms(make_timestamp(year, 1, 1, 0, 0, 0)))
         >= epoch_ms(make_timestamp(year + 1, 1, 1, 0, 0, 0)) AS done
FROM p
"""

BACKFILL_YEARLY_SUMMARY_SQL = f"""
WITH c AS ({BACKFILL_CANDLES_SQL}),
d AS (
  SELECT exchange, symbol, year, CAST(timestamp AS DATE) AS date, max(close) AS max_price, min(close) AS min_price,
         stddev_pop(close) AS volatility
  FROM c GROUP BY ALL
),
d2 AS (
  SELECT *, abs(max_price - lag(max_price) OVER (PARTITION BY exchange, symbol, year ORDER BY date)) AS daily_change FROM d
),
keys AS (SELECT DISTINCT exchange, symbol, year FROM d2)
SELECT k.exchange, k.symbol, k.year,
  (SELECT date FROM d2 x WHERE x.exchange = k.exchange AND x.symbol = k.symbol AND x.year = k.year AND max_price IS NOT NULL ORDER BY max_price DESC, date LIMIT 1) AS max_price_date,
  (SELECT max(max_price) FROM d2 x WHERE x.exchange = k.exchange AND x.symbol = k.symbol AND x.year = k.year) AS max_price,
  (SELECT date FROM d2 x WHERE x.exchange = k.exchange AND x.symbol = k.symbol AND x.year = k.year AND min_price IS NOT NULL ORDER BY min_price ASC, date LIMIT 1) AS min_price_date,
  (SELECT min(min_price) FROM d2 x WHERE x.exchange = k.exchange AND x.symbol = k.symbol AND x.year = k.year) AS min_price,
  (SELECT date FROM d2 x WHERE x.exchange = k.exchange AND x.symbol = k.symbol AND x.year = k.year AND daily_change IS NOT NULL ORDER BY daily_change DESC, date LIMIT 1) AS max_change_date,
  (SELECT max(daily_change) FROM d2 x WHERE x.exchange = k.exchange AND x.symbol = k.symbol AND x.year = k.year) AS max_change,
  (SELECT date FROM d2 x WHERE x.exchange = k.exchange AND x.symbol = k.symbol AND x.year = k.year AND volatility IS NOT NULL ORDER BY volatility DESC, date LIMIT 1) AS max_volatility_date,
  (SELECT max(volatility) FROM d2 x WHERE x.exchange = k.exchange AND x.symbol = k.symbol AND x.year = k.year) AS max_volatility
FROM keys k
"""

EXCHANGE_GAP_HISTORY_SQL = f"""
WITH c AS (SELECT * FROM ({BACKFILL_CANDLES_SQL}) WHERE close > 0), g AS (
  SELECT a.symbol, year(a.timestamp)::INT AS year, a.exchange AS exchange_a, b.exchange AS exchange_b, abs(a.close - b.close) / least(a.close, b.close) * 100 AS gap
  FROM c a JOIN c b ON a.symbol = b.symbol AND a.timestamp = b.timestamp AND a.exchange < b.exchange
)
SELECT symbol, year, exchange_a, exchange_b, count(*) AS minutes, avg(gap) AS mean_gap_pct, max(gap) AS max_gap_pct, count(*) FILTER (gap > 0.1) AS minutes_over FROM g GROUP BY ALL
"""

SIGNAL_BACKTEST_SQL = f"""
WITH c AS (SELECT exchange, symbol, timestamp, close, close::VARCHAR::DECIMAL(30, 18) AS d FROM ({BACKFILL_CANDLES_SQL}) WHERE close > 0), s AS (
  SELECT *, d * count(*) OVER w > sum(d) OVER w AS above FROM c WINDOW w AS (PARTITION BY exchange, symbol ORDER BY timestamp ROWS 199 PRECEDING)
), steps AS (
  SELECT exchange, symbol, year(timestamp)::INT AS year, close / lag(close) OVER w AS ratio, lag(above) OVER w AS held, lag(above, 2, false) OVER w AS held_before
  FROM s WINDOW w AS (PARTITION BY exchange, symbol ORDER BY timestamp)
)
SELECT exchange, symbol, year, count(*) AS steps, count(*) FILTER (held AND NOT held_before) AS buys, product(ratio) AS hold_growth, product(CASE WHEN held THEN ratio ELSE 1 END) AS signal_growth
FROM steps WHERE ratio IS NOT NULL GROUP BY ALL
"""
