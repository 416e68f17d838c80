"""Reference SQL (DuckDB dialect) for the candle jobs, over views named after the
landed tables. Each statement restates a job's result declaratively and is used by
the tests to check the Spark plans."""

# Lake rows of every ingestible landed file, with coin and year label from the path.
LAKE_CTE = """
WITH landed AS (
  SELECT *, str_split(file_path, '/')[-1] AS fname FROM candle_csv
), lake AS (
  SELECT str_split(file_path, '/')[-2] AS coin,
         CASE WHEN regexp_matches(str_split(str_split(fname, '_')[-1], '.')[1], '^[0-9]+$')
              THEN TRY_CAST(str_split(str_split(fname, '_')[-1], '.')[1] AS INTEGER) END AS year,
         timestamp, open, high, low, close, volume,
         CAST(timezone('UTC', timestamp) AS DATE) AS date
  FROM landed WHERE file_path LIKE '%.csv'
)"""

DAILY_PRICE_STATS_SQL = LAKE_CTE + """
SELECT coin, year, date, max(close) AS max_price, min(close) AS min_price,
       stddev_pop(close) AS volatility
FROM lake WHERE timestamp IS NOT NULL GROUP BY coin, year, date
"""

DAILY_MAX_CHANGE_SQL = """
WITH d AS (""" + DAILY_PRICE_STATS_SQL + """)
SELECT coin, year, date, max_price,
       lag(max_price) OVER (PARTITION BY coin, year ORDER BY date) AS prev_max_price,
       abs(max_price - lag(max_price) OVER (PARTITION BY coin, year ORDER BY date)) AS daily_change
FROM d
"""


def _extreme_sql(source: str, measure: str, out: str, largest: bool) -> str:
    order = "DESC" if largest else "ASC"
    return f"""
WITH d AS ({source}), r AS (
  SELECT coin, year, date, {measure} AS v,
         row_number() OVER (PARTITION BY coin, year ORDER BY {measure} {order}, date) AS rn
  FROM d WHERE {measure} IS NOT NULL
)
SELECT coin, year, date, v AS {out} FROM r WHERE rn = 1
"""


MAX_PRICE_DAY_SQL = _extreme_sql(DAILY_PRICE_STATS_SQL, "max_price", "max_price", True)
MIN_PRICE_DAY_SQL = _extreme_sql(DAILY_PRICE_STATS_SQL, "min_price", "min_price", False)
MAX_CHANGE_DAY_SQL = _extreme_sql(DAILY_MAX_CHANGE_SQL, "daily_change", "daily_change", True)
MAX_VOLATILITY_DAY_SQL = _extreme_sql(DAILY_PRICE_STATS_SQL, "volatility", "volatility", True)

YEARLY_SUMMARY_SQL = f"""
WITH keys AS (SELECT DISTINCT coin, year FROM ({DAILY_PRICE_STATS_SQL})),
a AS ({MAX_PRICE_DAY_SQL}), b AS ({MIN_PRICE_DAY_SQL}),
c AS ({MAX_CHANGE_DAY_SQL}), v AS ({MAX_VOLATILITY_DAY_SQL})
SELECT k.coin, k.year, a.date AS max_price_date, a.max_price, b.date AS min_price_date, b.min_price,
       c.date AS max_change_date, c.daily_change AS max_change,
       v.date AS max_volatility_date, v.volatility AS max_volatility
FROM keys k
LEFT JOIN a ON a.coin = k.coin AND a.year IS NOT DISTINCT FROM k.year
LEFT JOIN b ON b.coin = k.coin AND b.year IS NOT DISTINCT FROM k.year
LEFT JOIN c ON c.coin = k.coin AND c.year IS NOT DISTINCT FROM k.year
LEFT JOIN v ON v.coin = k.coin AND v.year IS NOT DISTINCT FROM k.year
"""


def _buckets_sql(width: int) -> str:
    return LAKE_CTE + f"""
SELECT coin, year, to_timestamp((epoch(timestamp)::BIGINT // {width}) * {width}) AS bucket_start,
       avg(close) AS close, count(*) AS rows
FROM lake WHERE timestamp IS NOT NULL GROUP BY ALL
"""


RESAMPLE_MEAN_CLOSE_SQL = _buckets_sql(3600)


def _returns_sql(width: int) -> str:
    return f"""
WITH b AS ({_buckets_sql(width)}), l AS (
  SELECT coin, year, bucket_start, close,
         lag(close) OVER (PARTITION BY coin, year ORDER BY bucket_start) AS prev_close
  FROM b
)
SELECT coin, year, bucket_start, close, prev_close,
       (close - prev_close) / nullif(prev_close, 0) AS ret
FROM l
"""


BUCKET_RETURNS_SQL = _returns_sql(3600)

RETURN_ANOMALIES_SQL = f"SELECT * FROM ({BUCKET_RETURNS_SQL}) WHERE abs(ret) > 0.02"

COUNT_ANOMALIES_SQL = f"""
WITH r AS ({_returns_sql(86400)}),
keys AS (SELECT DISTINCT coin, year FROM ({LAKE_CTE} SELECT coin, year FROM lake))
SELECT k.coin, k.year, count(r.ret) FILTER (WHERE abs(r.ret) > 0.05) AS anomalies
FROM keys k LEFT JOIN r ON r.coin = k.coin AND r.year IS NOT DISTINCT FROM k.year
GROUP BY k.coin, k.year
"""

ANOMALY_COUNT_GRID_SQL = "\nUNION ALL\n".join(
    f"""SELECT coin, year, '{tf}' AS timeframe, {pct}::DOUBLE AS anomaly_percent,
       count(ret) FILTER (WHERE abs(ret) > {pct} / 100.0) AS anomalies
FROM ({_returns_sql(width)}) GROUP BY coin, year"""
    for tf, width in [("5m", 300), ("15m", 900), ("30m", 1800), ("1h", 3600), ("3h", 10800), ("1d", 86400)]
    for pct in [0.5, 1.0, 2.0, 5.0, 10.0]
)

TIMEFRAME_BUCKET_SQL = LAKE_CTE + """
SELECT coin, year, timestamp, close, 10800::BIGINT AS width_seconds,
       to_timestamp((epoch(timestamp)::BIGINT // 10800) * 10800) AS bucket_start
FROM lake WHERE timestamp IS NOT NULL
"""

TIME_KEYS_SQL = LAKE_CTE + """
SELECT coin, year, timestamp, close, epoch(timestamp)::BIGINT AS epoch_seconds,
       strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS day_text,
       strftime(timezone('UTC', timestamp), '%Y-%m-%d %H:%M:%S') AS second_text,
       date
FROM lake
"""

DAILY_MEAN_CLOSE_SQL = LAKE_CTE + """
SELECT coin, year, date,
       CASE WHEN max(close) = min(close) THEN max(close) ELSE avg(close) END AS daily_close, count(*) AS rows
FROM lake WHERE timestamp IS NOT NULL GROUP BY coin, year, date
"""

_DEFAULT_COINS = "('BNB', 'BTC', 'DOGE', 'ETH', 'SOL', 'USDC', 'XRP')"

UNION_COIN_PANEL_SQL = f"""
SELECT coin, date, daily_close FROM ({DAILY_MEAN_CLOSE_SQL})
WHERE year = 2022 AND coin IN {_DEFAULT_COINS}
"""

SELECT_COIN_SERIES_SQL = f"SELECT date, daily_close AS ETH_close FROM ({UNION_COIN_PANEL_SQL}) WHERE coin = 'ETH'"

ALIGN_COIN_PAIR_SQL = f"""
WITH d AS ({DAILY_MEAN_CLOSE_SQL})
SELECT a.date, a.daily_close AS BTC_close, b.daily_close AS ETH_close
FROM d a JOIN d b ON a.date = b.date
WHERE a.year = 2022 AND b.year = 2022 AND a.coin = 'BTC' AND b.coin = 'ETH'
"""

DISTINCT_COINS_SQL = LAKE_CTE + """
SELECT DISTINCT year, coin FROM lake WHERE timestamp IS NOT NULL AND close IS NOT NULL
"""

COIN_PAIRS_SQL = f"""
WITH c AS ({DISTINCT_COINS_SQL})
SELECT a.year, a.coin AS coin_a, b.coin AS coin_b FROM c a JOIN c b ON a.year = b.year AND a.coin < b.coin
"""


def _correlation_sql(where: str) -> str:
    return f"""
WITH d AS (SELECT * FROM ({DAILY_MEAN_CLOSE_SQL}) WHERE {where}),
c AS (SELECT DISTINCT year, coin FROM ({DISTINCT_COINS_SQL}) WHERE {where}),
p AS (SELECT a.year, a.coin AS coin_a, b.coin AS coin_b FROM c a JOIN c b ON a.year = b.year AND a.coin < b.coin),
j AS (
  SELECT a.year, a.coin AS coin_a, b.coin AS coin_b, a.daily_close AS x, b.daily_close AS y
  FROM d a JOIN d b ON a.year = b.year AND a.date = b.date AND a.coin < b.coin
  WHERE a.daily_close IS NOT NULL AND b.daily_close IS NOT NULL
), m AS (
  SELECT year, coin_a, coin_b, count(*) AS n, covar_pop(x, y) AS cov, stddev_pop(x) AS sa, stddev_pop(y) AS sb
  FROM j GROUP BY ALL
)
SELECT p.year, p.coin_a, p.coin_b, coalesce(m.n, 0) AS n_days,
       CASE WHEN m.n >= 2 AND m.sa > 0 AND m.sb > 0
            THEN greatest(-1.0, least(1.0, m.cov / (m.sa * m.sb))) END AS correlation
FROM p LEFT JOIN m USING (year, coin_a, coin_b)
"""


CORRELATION_ALL_YEARS_SQL = _correlation_sql("TRUE")
PAIRWISE_CORRELATION_SQL = (
    f"SELECT coin_a, coin_b, n_days, correlation FROM ({_correlation_sql(f'year = 2022 AND coin IN {_DEFAULT_COINS}')})"
)

DISCOVER_CANDLE_FILES_SQL = LAKE_CTE.replace(", lake AS", ", unused AS") + """
SELECT file_path, str_split(file_path, '/')[-2] AS coin,
       TRY_CAST(str_split(str_split(fname, '_')[-1], '.')[1] AS INTEGER) AS year, count(*) AS rows
FROM landed WHERE file_path LIKE '%.csv' GROUP BY file_path, fname
"""

LAKE_INVENTORY_SQL = LAKE_CTE.replace("timestamp, open", "file_path, timestamp, open") + """
SELECT coin, year, count(DISTINCT file_path) AS files, count(*) AS rows,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND year(date) <> year) AS outside_year,
       count(*) FILTER (WHERE close IS NULL) AS null_close
FROM lake GROUP BY coin, year
"""

CANDLE_FILE_AUDIT_SQL = """
WITH f AS (
  SELECT *, CASE WHEN regexp_matches(str_split(str_split(str_split(file_path, '/')[-1], '_')[-1], '.')[1], '^[0-9]+$')
                 THEN TRY_CAST(str_split(str_split(str_split(file_path, '/')[-1], '_')[-1], '.')[1] AS INTEGER) END AS year
  FROM candle_csv
), d AS (
  SELECT file_path, count(*) AS n FROM (SELECT DISTINCT file_path, timestamp, open, high, low, close, volume FROM candle_csv) GROUP BY file_path
)
SELECT f.file_path, f.file_path LIKE '%.csv' AS ingestible, any_value(year) AS year, count(*) AS rows,
       count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE timestamp IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS null_cells,
       count(*) FILTER (WHERE open = 0 OR high = 0 OR low = 0 OR close = 0) AS zero_price,
       count(*) FILTER (WHERE high < low) AS high_below_low,
       count(timestamp) - count(DISTINCT timestamp) AS repeated_minutes,
       count(*) FILTER (WHERE year IS NOT NULL AND timestamp IS NOT NULL AND year(timezone('UTC', timestamp)) <> year) AS outside_year
FROM f JOIN d USING (file_path) GROUP BY f.file_path
"""

ANOMALY_REPORT_LINES_SQL = f"""
SELECT coin, year, 'Number of anomalies detected: ' || anomalies AS line FROM ({COUNT_ANOMALIES_SQL})
"""
