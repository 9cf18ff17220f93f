-- What the bar store and the VWAP table hold after the landed bars are ingested and VWAP is refreshed.
WITH v AS (
  SELECT l.* FROM landed_bars l JOIN instruments i ON i.symbol = l.symbol
  WHERE l.timeframe IN ('1m', '5m', '15m', '1H', '1D')),
t AS (
  SELECT date AS timestamp, symbol, timeframe,
         CASE WHEN isnan(open) THEN NULL ELSE CAST(open AS DECIMAL(18,5)) END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE CAST(high AS DECIMAL(18,5)) END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE CAST(low AS DECIMAL(18,5)) END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE CAST(close AS DECIMAL(18,5)) END AS close,
         CAST(trunc(volume) AS BIGINT) AS volume, landed_at, request_id FROM v),
w AS (
  SELECT timestamp, symbol, timeframe, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, symbol, timeframe ORDER BY landed_at DESC, request_id DESC, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) AS rn FROM t)
  WHERE rn = 1),
s AS (
  SELECT * FROM stored_bars b
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.timestamp = b.timestamp AND w.symbol = b.symbol AND w.timeframe = b.timeframe)
  UNION ALL SELECT * FROM w),
ohlc AS (SELECT * FROM s
UNION ALL
SELECT time_bucket(INTERVAL 3 HOUR, timestamp, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS timestamp, symbol, '3H' AS timeframe,
       arg_min_null(open, timestamp) AS open, MAX(high) AS high, MIN(low) AS low,
       arg_max_null(close, timestamp) AS close, SUM(volume) AS volume
FROM s WHERE timeframe = '1H' GROUP BY ALL),
pairs AS (SELECT symbol AS idx, volume_symbol AS src FROM instruments WHERE kind = 'index' AND volume_symbol IS NOT NULL),
before_bars AS (
  SELECT pairs.idx AS symbol, timestamp, CAST(timezone('Europe/Berlin', timestamp) AS DATE) AS session_date,
         CAST((high + low + close) * 100000 AS HUGEINT) AS p, CAST(volume AS HUGEINT) AS v
  FROM stored_bars JOIN pairs ON stored_bars.symbol = pairs.src
  WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', timestamp)) >= 9),
before_sums AS (
  SELECT *, SUM(p * v) OVER w AS a, SUM(p * p * v) OVER w AS bb, SUM(CASE WHEN p IS NOT NULL THEN v END) OVER w AS vv
  FROM before_bars WINDOW w AS (PARTITION BY symbol, session_date ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
before AS (
  SELECT timestamp, symbol, CASE WHEN p IS NOT NULL THEN CAST(floor(CAST(a AS DOUBLE) / (3.0 * CAST(vv AS DOUBLE)) + 0.5) / 100000 AS DECIMAL(18,5)) END AS vwap
  FROM before_sums),
after_bars AS (
  SELECT pairs.idx AS symbol, timestamp, CAST(timezone('Europe/Berlin', timestamp) AS DATE) AS session_date,
         CAST((high + low + close) * 100000 AS HUGEINT) AS p, CAST(volume AS HUGEINT) AS v
  FROM ohlc JOIN pairs ON ohlc.symbol = pairs.src
  WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', timestamp)) >= 9),
after_sums AS (
  SELECT *, SUM(p * v) OVER w AS a, SUM(p * p * v) OVER w AS bb, SUM(CASE WHEN p IS NOT NULL THEN v END) OVER w AS vv
  FROM after_bars WINDOW w AS (PARTITION BY symbol, session_date ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
after AS (
  SELECT timestamp, symbol, CASE WHEN p IS NOT NULL THEN CAST(floor(CAST(a AS DOUBLE) / (3.0 * CAST(vv AS DOUBLE)) + 0.5) / 100000 AS DECIMAL(18,5)) END AS vwap
  FROM after_sums),
vwap AS (
  SELECT * FROM after UNION ALL
  SELECT * FROM before b WHERE NOT EXISTS (SELECT 1 FROM after a WHERE a.timestamp = b.timestamp AND a.symbol = b.symbol)),
everything AS (
  SELECT 'ohlc' AS table_name, symbol, timeframe, timestamp, close AS value FROM ohlc UNION ALL
  SELECT 'vwap', symbol, '1m', timestamp, vwap FROM vwap)
SELECT table_name, symbol, timeframe, MIN(timestamp) AS earliest, MAX(timestamp) AS latest, COUNT(*) AS row_count, arg_max_null(value, timestamp) AS last_value
FROM everything GROUP BY ALL
