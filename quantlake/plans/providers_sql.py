"""Reference SQL (DuckDB dialect) for the jobs that compare providers."""

from quantlake.plans.streams_sql import ARBITRAGE_ALERTS_SQL
from quantlake.plans.ticks_sql import MARKET_QUOTES_CTE, TICKS_CTE

PROVIDER_LEAD_LAG_SQL = TICKS_CTE + """
, closes AS (
  SELECT symbol, provider, epoch_us(ts) // 60000000 + 1 AS minute, arg_max(close, (ts, "partition", "offset")) AS price FROM ticks GROUP BY ALL
), spans AS (
  SELECT symbol, provider, min(minute) AS first, max(max(minute)) OVER (PARTITION BY symbol) AS last FROM closes GROUP BY symbol, provider
), minutes AS (
  SELECT symbol, provider, unnest(range(first, last + 1)) AS minute FROM spans
), prices AS (
  SELECT m.*, c.price FROM minutes m ASOF JOIN closes c ON m.symbol = c.symbol AND m.provider = c.provider AND m.minute >= c.minute
), moves AS (
  SELECT p.symbol, p.provider, p.minute, p.price / q.price - 1 AS move
  FROM prices p JOIN prices q ON q.symbol = p.symbol AND q.provider = p.provider AND q.minute = p.minute - 1 WHERE q.price <> 0
), pairs AS (
  SELECT a.symbol, a.provider AS a, b.provider AS b, unnest(range(-5, 6)) AS lag FROM spans a JOIN spans b ON a.symbol = b.symbol AND a.provider < b.provider
), shared AS (
  SELECT p.*, x.move AS x, y.move AS y FROM pairs p JOIN moves x ON x.symbol = p.symbol AND x.provider = p.a
  JOIN moves y ON y.symbol = p.symbol AND y.provider = p.b AND y.minute = x.minute + p.lag
)
SELECT symbol, a AS provider_a, b AS provider_b, lag::INT AS lag, count(x) AS minutes, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN shared USING (symbol, a, b, lag) GROUP BY symbol, a, b, lag
"""

ARBITRAGE_BACKTEST_SQL = MARKET_QUOTES_CTE + f"""
, alerts AS (
  SELECT *, start_ts + INTERVAL 5 SECOND AS moment FROM ({ARBITRAGE_ALERTS_SQL})
), attempts AS (
  SELECT symbol, buy_provider, sell_provider,
    (SELECT arg_max({{'price': ask, 'volume': askVolume}}, (ts, "partition", "offset")) FROM quotes q WHERE q.symbol = a.symbol AND provider = buy_provider AND ts <= moment) AS buy,
    (SELECT arg_max({{'price': bid, 'volume': bidVolume}}, (ts, "partition", "offset")) FROM quotes q WHERE q.symbol = a.symbol AND provider = sell_provider AND ts <= moment) AS sell
  FROM alerts a
), trades AS (
  SELECT *, coalesce(buy.price > 0 AND buy.volume > 0 AND sell.price > 0 AND sell.volume > 0, false) AS done,
         least(buy.volume, sell.volume) * buy.price * 1.0005 AS cost, least(buy.volume, sell.volume) * sell.price * 0.9995 - cost AS profit
  FROM attempts
)
SELECT symbol, buy_provider, sell_provider, count(*) AS alerts, count(*) FILTER (done) AS trades, count(*) FILTER (done AND profit < 0) AS losses,
       coalesce(sum(cost) FILTER (done), 0) AS turnover, coalesce(sum(profit) FILTER (done), 0) AS profit
FROM trades GROUP BY ALL
"""
