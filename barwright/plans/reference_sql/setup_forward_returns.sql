-- Percent move from each setup's last bar to the tenth bar after it (3H from 1H).
WITH three AS (
  SELECT time_bucket(INTERVAL 3 HOUR, timestamp, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS timestamp, symbol, '3H' AS timeframe,
         arg_max_null(close, timestamp) AS close
  FROM stored_bars WHERE timeframe = '1H' GROUP BY ALL),
b AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY timestamp) AS n FROM (
    SELECT timestamp, symbol, timeframe, CAST(close AS DOUBLE) AS close FROM stored_bars WHERE timeframe <> '3H' UNION ALL SELECT timestamp, symbol, timeframe, CAST(close AS DOUBLE) FROM three)
  WHERE close IS NOT NULL),
e AS (
  SELECT s.setup_id, s.symbol, s.timeframe, lower(trim(s.direction)) AS side, s.outcome, MAX(b.n) AS n, MAX(b.timestamp) AS entry_ts, arg_max(b.close, b.timestamp) AS entry
  FROM labelled_setups s JOIN b ON b.symbol = s.symbol AND b.timeframe = s.timeframe
  WHERE s.end_ts >= s.start_ts AND b.timestamp BETWEEN s.start_ts AND s.end_ts GROUP BY ALL),
r AS (
  SELECT e.*, b.timestamp AS exit_ts, (b.close / nullif(e.entry, 0) - 1) * 100 AS forward_return
  FROM e LEFT JOIN b ON b.symbol = e.symbol AND b.timeframe = e.timeframe AND b.n = e.n + 10)
SELECT setup_id, entry_ts, exit_ts, forward_return,
       CASE side WHEN 'long' THEN forward_return WHEN 'short' THEN -forward_return END AS favourable_return, outcome
FROM r
