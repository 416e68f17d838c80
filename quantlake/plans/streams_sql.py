"""Reference SQL (DuckDB dialect) for the ticker-feed jobs over ``ticker_polls``."""

from quantlake.plans.ticks_sql import ARBITRAGE_OPPORTUNITIES_SQL

_NUMBER = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"

INGEST_TICK_FEED_SQL = f"""
WITH d AS (SELECT DISTINCT path, line FROM ticker_polls),
j AS (SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM d)
SELECT regexp_extract(path, 'landing/tickers/([^/]+)/', 1) AS provider,
       json_extract_string(j, '$.symbol') AS symbol,
       regexp_extract(path, 'landing/tickers/([^/]+)/', 1) || '_' || replace(json_extract_string(j, '$.symbol'), '/', '') AS topic,
       CASE WHEN json_type(j, '$.timestamp') IN {_NUMBER} THEN make_timestamp(json_extract(j, '$.timestamp')::BIGINT * 1000) END AS exchange_ts,
       CASE WHEN json_type(j, '$.datetime') = 'VARCHAR' THEN json_extract_string(j, '$.datetime') END AS datetime,
       json_extract(j, '$.close')::DOUBLE AS close,
       CASE WHEN json_type(j, '$.percentage') IN {_NUMBER} THEN json_extract(j, '$.percentage')::DOUBLE END AS percentage,
       line
FROM j WHERE json_type(j, '$.symbol') = 'VARCHAR' AND json_type(j, '$.close') IN {_NUMBER}
"""

PUBLISH_TICKS_SQL = f"SELECT topic, encode(symbol) AS key, encode(line) AS value FROM ({INGEST_TICK_FEED_SQL})"

ARBITRAGE_ALERTS_SQL = f"""
WITH o AS (SELECT * FROM ({ARBITRAGE_OPPORTUNITIES_SQL})), first AS (
  SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 60 SECOND, true)::INT AS begins FROM o WINDOW w AS (PARTITION BY symbol, buy_provider, sell_provider ORDER BY ts)
), spells AS (
  SELECT *, sum(begins) OVER (PARTITION BY symbol, buy_provider, sell_provider ORDER BY ts) AS spell FROM first
)
SELECT symbol, buy_provider, sell_provider, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS opportunities, max(profit_pct) AS best_profit_pct
FROM spells GROUP BY symbol, buy_provider, sell_provider, spell
"""
