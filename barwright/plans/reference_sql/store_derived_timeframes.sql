-- Store with the coarser timeframes of all futures derived from their minutes, 3H from the derived hours.
WITH f AS (SELECT * FROM stored_bars WHERE symbol IN (SELECT symbol FROM instruments WHERE kind = 'future')),
d5m AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, timestamp, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS timestamp, symbol, '5m' AS timeframe,
         arg_min_null(open, timestamp) AS open, MAX(high) AS high, MIN(low) AS low,
         arg_max_null(close, timestamp) AS close, SUM(volume) AS volume
  FROM f WHERE timeframe = '1m' GROUP BY ALL),
d15m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timestamp, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS timestamp, symbol, '15m' AS timeframe,
         arg_min_null(open, timestamp) AS open, MAX(high) AS high, MIN(low) AS low,
         arg_max_null(close, timestamp) AS close, SUM(volume) AS volume
  FROM f WHERE timeframe = '1m' GROUP BY ALL),
d1H AS (
  SELECT time_bucket(INTERVAL 1 HOUR, timestamp, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS timestamp, symbol, '1H' AS timeframe,
         arg_min_null(open, timestamp) AS open, MAX(high) AS high, MIN(low) AS low,
         arg_max_null(close, timestamp) AS close, SUM(volume) AS volume
  FROM f WHERE timeframe = '1m' GROUP BY ALL),
d3H AS (
  SELECT time_bucket(INTERVAL 3 HOUR, timestamp, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS timestamp, symbol, '3H' AS timeframe,
         arg_min_null(open, timestamp) AS open, MAX(high) AS high, MIN(low) AS low,
         arg_max_null(close, timestamp) AS close, SUM(volume) AS volume
  FROM (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM d1H WHERE d1H.timestamp = f.timestamp AND d1H.symbol = f.symbol AND f.timeframe = '1H') UNION ALL SELECT * FROM d1H) WHERE timeframe = '1H' GROUP BY ALL),
d AS (SELECT * FROM d5m UNION ALL SELECT * FROM d15m UNION ALL SELECT * FROM d1H UNION ALL SELECT * FROM d3H)
SELECT * FROM stored_bars b
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.timestamp = b.timestamp AND d.symbol = b.symbol AND d.timeframe = b.timeframe)
UNION ALL SELECT * FROM d
