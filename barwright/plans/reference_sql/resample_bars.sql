-- 1H bars rolled into 3H buckets aligned to 2000-01-03 UTC.
SELECT time_bucket(INTERVAL 3 HOUR, timestamp, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS timestamp, symbol, '3H' AS timeframe,
       arg_min_null(open, timestamp) AS open, MAX(high) AS high, MIN(low) AS low,
       arg_max_null(close, timestamp) AS close, SUM(volume) AS volume
FROM stored_bars WHERE timeframe = '1H' GROUP BY ALL
