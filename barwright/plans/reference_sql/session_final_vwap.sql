-- Closing VWAP and bands of each session, from exact totals over its priced bars.
WITH b AS (
  SELECT symbol, timestamp, volume, CAST(timezone('Europe/Berlin', timestamp) AS DATE) AS session_date,
         CAST((high + low + close) * 100000 AS HUGEINT) AS p, CAST(volume AS HUGEINT) AS v
  FROM stored_bars WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', timestamp)) >= 9
    AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL),
s AS (
  SELECT symbol, session_date, MAX(timestamp) AS last_ts, COUNT(*) AS bars, SUM(volume) AS volume,
         SUM(p * v) AS a, SUM(p * p * v) AS bb, SUM(v) AS vv
  FROM b GROUP BY symbol, session_date),
m AS (SELECT *, CAST(a AS DOUBLE) / (3.0 * CAST(vv AS DOUBLE)) AS mu,
             sqrt(CAST(bb * vv - a * a AS DOUBLE)) / (3.0 * CAST(vv AS DOUBLE)) AS sd FROM s)
SELECT symbol, session_date, last_ts,
       CAST(floor(mu + 0.5) / 100000 AS DECIMAL(18,5)) AS vwap,
       CAST(floor(mu + sd + 0.5) / 100000 AS DECIMAL(18,5)) AS upper_1,
       CAST(floor(mu - sd + 0.5) / 100000 AS DECIMAL(18,5)) AS lower_1,
       CAST(floor(mu + 2 * sd + 0.5) / 100000 AS DECIMAL(18,5)) AS upper_2,
       CAST(floor(mu - 2 * sd + 0.5) / 100000 AS DECIMAL(18,5)) AS lower_2,
       bars, volume
FROM m
