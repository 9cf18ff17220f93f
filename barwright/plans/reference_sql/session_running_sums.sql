-- Exact running sums per session, given as doubles.
WITH b AS (
  SELECT symbol, timestamp, CAST(timezone('Europe/Berlin', timestamp) AS DATE) AS session_date,
         CAST((high + low + close) * 100000 AS HUGEINT) AS p, CAST(volume AS HUGEINT) AS v
  FROM stored_bars WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', timestamp)) >= 9),
s AS (
  SELECT *, SUM(p * v) OVER w AS a, SUM(p * p * v) OVER w AS bb, SUM(CASE WHEN p IS NOT NULL THEN v END) OVER w AS vv
  FROM b WINDOW w AS (PARTITION BY symbol, session_date ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT symbol, timestamp, session_date,
       CASE WHEN p IS NOT NULL THEN CAST(a AS DOUBLE) / 3e5 END AS cum_tp_vol,
       CASE WHEN p IS NOT NULL THEN CAST(bb AS DOUBLE) / 9e10 END AS cum_tp2_vol,
       CASE WHEN p IS NOT NULL THEN CAST(vv AS DOUBLE) END AS cum_vol
FROM s
