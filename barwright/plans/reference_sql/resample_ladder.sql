-- 1m bars rolled into 5m, 15m, 1H, 3H, 5H and 7D buckets aligned to 2000-01-03 UTC.
WITH t(tf, width) AS (VALUES ('5m', INTERVAL 5 MINUTE), ('15m', INTERVAL 15 MINUTE), ('1H', INTERVAL 1 HOUR),
                             ('3H', INTERVAL 3 HOUR), ('5H', INTERVAL 5 HOUR), ('7D', INTERVAL 7 DAY))
SELECT time_bucket(t.width, b.timestamp, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS timestamp, b.symbol, t.tf AS timeframe,
       arg_min_null(b.open, b.timestamp) AS open, MAX(b.high) AS high, MIN(b.low) AS low,
       arg_max_null(b.close, b.timestamp) AS close, SUM(b.volume) AS volume
FROM stored_bars b, t WHERE b.timeframe = '1m' GROUP BY ALL
