"""Reference SQL (DuckDB dialect) for the tick jobs, over views named after the
landed tables. Used by the tests to check the Spark plans."""

_NUMBER = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"

# Subscription grid, decoded records and usable subscribed ticks.
TICKS_CTE = f"""
WITH grid AS (
  SELECT DISTINCT provider, sym AS symbol, provider || '_' || replace(sym, '/', '') AS topic
  FROM (SELECT provider, unnest(symbols) AS sym FROM subscriptions WHERE enabled) WHERE sym IS NOT NULL
), parsed AS (
  SELECT r.*, CASE WHEN json_valid(try(decode(r.value))) AND json_type(try(decode(r.value))) = 'OBJECT'
                   THEN try(decode(r.value)) END AS j
  FROM tick_messages r
), decoded AS (
  SELECT topic, "partition", "offset", "timestamp", value, j,
         json_type(j, '$.symbol') = 'VARCHAR' AS sym_ok,
         json_type(j, '$.close') IN {_NUMBER} AS close_ok,
         json_extract_string(j, '$.symbol') AS symbol,
         json_extract(j, '$.close')::DOUBLE AS close,
         json_extract(j, '$.close')::VARCHAR::DECIMAL(30, 18) AS close_dec,
         CASE WHEN json_type(j, '$.percentage') IN {_NUMBER} THEN json_extract(j, '$.percentage')::DOUBLE END AS percentage,
         CASE WHEN json_type(j, '$.datetime') = 'VARCHAR' THEN json_extract_string(j, '$.datetime') END AS datetime
  FROM parsed
), ticks AS (
  SELECT g.provider, d.symbol, d.topic, d."partition", d."offset", d."timestamp" AS ts, d.datetime, d.percentage, d.close, d.close_dec
  FROM decoded d
  JOIN (SELECT DISTINCT provider, topic FROM grid) gt ON gt.topic = d.topic
  JOIN grid g ON g.provider = gt.provider AND g.symbol = d.symbol
  WHERE d.sym_ok AND d.close_ok
)"""

SUBSCRIPTION_GRID_SQL = TICKS_CTE + " SELECT provider, symbol, topic FROM grid"

SUBSCRIBE_TICKS_SQL = TICKS_CTE + """
SELECT gt.provider, r.topic, r."partition", r."offset", r."timestamp", r.key, r.value
FROM tick_messages r JOIN (SELECT DISTINCT provider, topic FROM grid) gt USING (topic)
"""

DECODE_TICKS_SQL = TICKS_CTE + """
SELECT topic, "partition", "offset", "timestamp" AS ts, split_part(topic, '_', 1) AS provider, symbol, close, percentage, datetime
FROM decoded WHERE sym_ok AND close_ok
"""

_SMA = """
  SELECT *, count(*) OVER w AS n_window, avg(close) OVER w AS sma, sum(close_dec) OVER w AS wsum
  FROM ticks
  WINDOW w AS (PARTITION BY provider, symbol ORDER BY ts, "partition", "offset", topic ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
"""

ROLLING_SMA_SQL = TICKS_CTE + f"""
SELECT provider, symbol, topic, "partition", "offset", ts, close, n_window::INTEGER AS n_window, sma FROM ({_SMA})
"""

SMA_SIGNAL_SQL = TICKS_CTE + f"""
SELECT provider, symbol, topic, "partition", "offset", ts, datetime, percentage, close, sma,
       CASE WHEN close_dec * n_window > wsum THEN 'B' ELSE 'S' END AS signal
FROM ({_SMA})
"""

LATEST_PRICE_BOARD_SQL = f"""
WITH s AS ({SMA_SIGNAL_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY provider, symbol ORDER BY ts DESC, "partition" DESC, "offset" DESC, topic DESC) AS rn FROM s
)
SELECT provider, symbol, close, datetime, signal, ts, topic, "partition", "offset" FROM r WHERE rn = 1
"""

TICK_TOPICS_SQL = TICKS_CTE + """
SELECT r.topic, split_part(r.topic, '_', 1) AS provider, regexp_extract(r.topic, '^[^_]*_(.*)$', 1) AS market,
       count(*) AS records, count(DISTINCT "partition") AS partitions, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       bool_or(g.topic IS NOT NULL) AS subscribed
FROM tick_messages r LEFT JOIN (SELECT DISTINCT topic FROM grid) g ON g.topic = r.topic
GROUP BY r.topic
"""

TICK_QUALITY_REPORT_SQL = TICKS_CTE + """
SELECT topic, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND j IS NULL) AS bad_json,
       count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(sym_ok, false)) AS no_symbol,
       count(*) FILTER (WHERE j IS NOT NULL AND coalesce(sym_ok, false) AND NOT (coalesce(close_ok, false) AND close IS NOT NULL)) AS no_close,
       count(value) - count(DISTINCT value) AS repeated_values,
       count(*) FILTER (WHERE j IS NOT NULL AND coalesce(sym_ok, false) AND coalesce(close_ok, false)
                        AND replace(symbol, '/', '') <> regexp_extract(topic, '^[^_]*_(.*)$', 1)) AS symbol_mismatch
FROM decoded GROUP BY topic
"""

QUARANTINE_BAD_TICKS_SQL = TICKS_CTE + """
, reasons AS (
  SELECT d.topic, d."partition", d."offset", d."timestamp",
         CASE WHEN d.value IS NULL THEN 'null_value'
              WHEN d.j IS NULL THEN 'bad_json'
              WHEN NOT coalesce(d.sym_ok, false) THEN 'no_symbol'
              WHEN NOT coalesce(d.close_ok, false) OR d.close IS NULL THEN 'no_close'
              WHEN d.topic NOT IN (SELECT topic FROM grid)
                   OR NOT EXISTS (SELECT 1 FROM grid g WHERE g.provider = split_part(d.topic, '_', 1) AND g.symbol = d.symbol)
                THEN 'unsubscribed' END AS reason
  FROM decoded d
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

RESUME_POSITIONS_SQL = TICKS_CTE + """
, gt AS (SELECT DISTINCT provider, topic, provider || '-group' AS group_id FROM grid),
latest AS (
  SELECT c.group_id, c.topic, c."partition", arg_max(c.committed_offset, (c.committed_at, c.committed_offset)) AS committed
  FROM consumer_commits c JOIN gt ON gt.group_id = c.group_id AND gt.topic = c.topic
  GROUP BY ALL
), tp AS (
  SELECT gt.group_id, r.topic, r."partition", min(r."offset") AS first_offset
  FROM tick_messages r JOIN gt USING (topic) GROUP BY ALL
)
SELECT tp.group_id, tp.topic, tp."partition", coalesce(l.committed, tp.first_offset) AS start_offset,
       l.committed IS NOT NULL AS from_commit,
       (SELECT count(*) FROM tick_messages r WHERE r.topic = tp.topic AND r."partition" = tp."partition"
          AND r."offset" >= coalesce(l.committed, tp.first_offset)) AS pending
FROM tp LEFT JOIN latest l ON l.group_id = tp.group_id AND l.topic = tp.topic AND l."partition" = tp."partition"
"""

RESUME_SIGNALS_FROM_COMMITS_SQL = f"""
WITH p AS ({RESUME_POSITIONS_SQL}), s AS ({SMA_SIGNAL_SQL})
SELECT s.provider, s.symbol, s.topic, s."partition", s."offset", s.ts, s.close, s.sma, s.signal
FROM s JOIN p ON p.topic = s.topic AND p."partition" = s."partition" WHERE s."offset" >= p.start_offset
"""

# Brute-force backward as-of join: every earlier tick of another provider, keep the latest.
CROSS_PROVIDER_SPREAD_SQL = TICKS_CTE + """
SELECT p.symbol, p.provider, p.topic, p."partition", p."offset", p.ts, p.close, q.provider AS other_provider,
       arg_max(q.close, (q.ts, q.provider, q."partition", q."offset", q.topic)) AS other_close,
       arg_max(q.ts, (q.ts, q.provider, q."partition", q."offset", q.topic)) AS other_ts,
       abs(p.close - arg_max(q.close, (q.ts, q.provider, q."partition", q."offset", q.topic))) AS gap,
       abs(p.percentage - arg_max_null(q.percentage, (q.ts, q.provider, q."partition", q."offset", q.topic))) AS pct_gap
FROM ticks p JOIN ticks q
  ON q.symbol = p.symbol AND q.provider <> p.provider AND (q.ts < p.ts OR (q.ts = p.ts AND q.provider < p.provider))
GROUP BY p.symbol, p.provider, p.topic, p."partition", p."offset", p.ts, p.close, p.percentage, q.provider
"""

SPREAD_ALERTS_SQL = f"""
SELECT symbol, provider, topic, "partition", "offset", ts, other_provider, gap / close * 100 AS gap_pct,
       (epoch_us(ts) - epoch_us(other_ts)) / 1e6 AS age_seconds
FROM ({CROSS_PROVIDER_SPREAD_SQL})
WHERE close > 0 AND gap / close * 100 >= 0.1 AND (epoch_us(ts) - epoch_us(other_ts)) / 1e6 <= 60
"""

_QUOTE_NUMBERS = ", ".join(
    f"CASE WHEN json_type(j, '$.{name}') IN {_NUMBER} THEN json_extract(j, '$.{name}')::DOUBLE END AS {name}" for name in ("ask", "bid", "askVolume", "bidVolume")
)
MARKET_QUOTES_CTE = TICKS_CTE + f"""
, quotes AS (
  SELECT g.provider, g.symbol, d.topic, d."partition", d."offset", d."timestamp" AS ts, {_QUOTE_NUMBERS}
  FROM decoded d JOIN grid g ON g.topic = d.topic AND g.symbol = d.symbol WHERE d.sym_ok
)"""

ARBITRAGE_OPPORTUNITIES_SQL = MARKET_QUOTES_CTE + """
, pairs AS (
  SELECT p.*, q.provider AS other, q.ts AS q_ts, q.ask AS q_ask, q.bid AS q_bid, q.askVolume AS q_av, q.bidVolume AS q_bv
  FROM quotes p JOIN quotes q ON q.symbol = p.symbol AND q.provider <> p.provider AND (q.ts < p.ts OR (q.ts = p.ts AND q.provider < p.provider)) AND q.ts >= p.ts - INTERVAL 60 SECOND
  QUALIFY row_number() OVER (PARTITION BY p.topic, p."partition", p."offset", q.provider ORDER BY q.ts DESC, q."partition" DESC, q."offset" DESC) = 1
), trades AS (
  SELECT symbol, topic, "partition", "offset", ts, provider AS buy_provider, other AS sell_provider, ask, q_bid AS bid, askVolume AS a, q_bv AS b FROM pairs
  UNION ALL
  SELECT symbol, topic, "partition", "offset", ts, other, provider, q_ask, bid, q_av, bidVolume FROM pairs
)
SELECT symbol, topic, "partition", "offset", ts, buy_provider, sell_provider, ask, bid,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) END AS quantity, 100 * (bid * 0.9995 / (ask * 1.0005) - 1) AS profit_pct
FROM trades WHERE ask > 0 AND 100 * (bid * 0.9995 / (ask * 1.0005) - 1) > 0
"""

CANDLES_FROM_TICKS_SQL = TICKS_CTE + """
SELECT provider, symbol, date_trunc('minute', ts) AS timestamp, arg_min(close, (ts, "partition", "offset")) AS open, max(close) AS high, min(close) AS low,
       arg_max(close, (ts, "partition", "offset")) AS close, count(*) AS ticks
FROM ticks WHERE topic = provider || '_' || replace(symbol, '/', '') GROUP BY ALL
"""
