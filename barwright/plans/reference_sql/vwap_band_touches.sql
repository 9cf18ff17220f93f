-- Each bar against the bands of its own minute, compared with the session's previous priced bar.
WITH vw AS (WITH b AS (
  SELECT symbol, timestamp, CAST(timezone('Europe/Berlin', timestamp) AS DATE) AS session_date,
         CAST((high + low + close) * 100000 AS HUGEINT) AS p, CAST(volume AS HUGEINT) AS v
  FROM stored_bars WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', timestamp)) >= 9),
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
FROM m),
c AS (
  SELECT vw.*, s.close FROM vw JOIN stored_bars s ON s.timeframe = '1m' AND s.symbol = vw.symbol AND s.timestamp = vw.timestamp
  WHERE vwap IS NOT NULL),
t AS (
  SELECT *, 'upper_1' AS band, close > upper_1 AS beyond FROM c UNION ALL SELECT *, 'lower_1', close < lower_1 FROM c
  UNION ALL SELECT *, 'upper_2', close > upper_2 FROM c UNION ALL SELECT *, 'lower_2', close < lower_2 FROM c),
l AS (SELECT *, lag(beyond) OVER (PARTITION BY symbol, session_date, band ORDER BY timestamp) AS was FROM t)
SELECT symbol, timestamp, session_date, band, CASE WHEN beyond THEN 'out' ELSE 'in' END AS move, close FROM l WHERE beyond <> was
