-- Latest hourly, three-hour (from hourly) and daily bar finished by the end of each 15-minute bar.
WITH three AS (
  SELECT time_bucket(INTERVAL 3 HOUR, timestamp, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS timestamp, symbol, '3H' AS context,
         arg_min_null(open, timestamp) AS open, MAX(high) AS high, MIN(low) AS low, arg_max_null(close, timestamp) AS close
  FROM stored_bars WHERE timeframe = '1H' GROUP BY ALL),
c AS (
  SELECT *, timestamp + CASE context WHEN '1H' THEN INTERVAL 1 HOUR WHEN '3H' THEN INTERVAL 3 HOUR ELSE INTERVAL 24 HOUR END AS done FROM (
    SELECT timestamp, symbol, timeframe AS context, open, high, low, close FROM stored_bars WHERE timeframe IN ('1H', '1D') UNION ALL SELECT * FROM three)),
b AS (
  SELECT timestamp, symbol, context, close, timestamp + INTERVAL 15 MINUTE AS done
  FROM stored_bars, (VALUES ('1H'), ('3H'), ('1D')) AS names(context) WHERE timeframe = '15m')
SELECT b.timestamp, b.symbol, b.context, b.close, c.timestamp AS context_ts, c.open AS context_open, c.high AS context_high, c.low AS context_low, c.close AS context_close
FROM b ASOF LEFT JOIN c ON b.symbol = c.symbol AND b.context = c.context AND b.done >= c.done
