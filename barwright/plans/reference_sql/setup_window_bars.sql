-- Bars inside each labelled setup's window (3H from 1H).
WITH three AS (
  SELECT time_bucket(INTERVAL 3 HOUR, timestamp, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS timestamp, symbol, '3H' AS timeframe,
         arg_min_null(open, timestamp) AS open, MAX(high) AS high, MIN(low) AS low,
         arg_max_null(close, timestamp) AS close, SUM(volume) AS volume
  FROM stored_bars WHERE timeframe = '1H' GROUP BY ALL),
b AS (SELECT * FROM stored_bars WHERE timeframe <> '3H' UNION ALL SELECT * FROM three)
SELECT s.setup_id, b.timestamp, b.symbol, b.timeframe, b.open, b.high, b.low, b.close, b.volume
FROM labelled_setups s JOIN b ON b.symbol = s.symbol AND b.timeframe = s.timeframe
WHERE s.end_ts IS NOT NULL AND s.end_ts >= s.start_ts AND b.timestamp BETWEEN s.start_ts AND s.end_ts
