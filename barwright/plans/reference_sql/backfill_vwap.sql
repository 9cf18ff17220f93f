-- VWAP of every index from its volume future's minute bars, stored under the index symbol.
WITH pairs AS (SELECT symbol AS idx, volume_symbol AS src FROM instruments WHERE kind = 'index' AND volume_symbol IS NOT NULL),
b AS (
  SELECT pairs.idx AS symbol, timestamp, CAST(timezone('Europe/Berlin', timestamp) AS DATE) AS session_date,
         CAST((high + low + close) * 100000 AS HUGEINT) AS p, CAST(volume AS HUGEINT) AS v
  FROM stored_bars JOIN pairs ON stored_bars.symbol = pairs.src
  WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', timestamp)) >= 9),
s AS (
  SELECT *, SUM(p * v) OVER w AS a, SUM(p * p * v) OVER w AS bb, SUM(CASE WHEN p IS NOT NULL THEN v END) OVER w AS vv
  FROM b WINDOW w AS (PARTITION BY symbol, session_date ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (
  SELECT *, CAST(a AS DOUBLE) / (3.0 * CAST(vv AS DOUBLE)) AS mu,
         sqrt(CAST(bb * vv - a * a AS DOUBLE)) / (3.0 * CAST(vv AS DOUBLE)) AS sd FROM s)
SELECT timestamp, symbol, session_date,
       CASE WHEN p IS NOT NULL THEN CAST(floor(mu + 0.5) / 100000 AS DECIMAL(18,5)) END AS vwap,
       CASE WHEN p IS NOT NULL THEN CAST(floor(mu + sd + 0.5) / 100000 AS DECIMAL(18,5)) END AS upper_1,
       CASE WHEN p IS NOT NULL THEN CAST(floor(mu - sd + 0.5) / 100000 AS DECIMAL(18,5)) END AS lower_1,
       CASE WHEN p IS NOT NULL THEN CAST(floor(mu + 2 * sd + 0.5) / 100000 AS DECIMAL(18,5)) END AS upper_2,
       CASE WHEN p IS NOT NULL THEN CAST(floor(mu - 2 * sd + 0.5) / 100000 AS DECIMAL(18,5)) END AS lower_2
FROM m
