-- First and last five bars of every series.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY timestamp) AS a,
            row_number() OVER (PARTITION BY symbol, timeframe ORDER BY timestamp DESC) AS d,
            COUNT(*) OVER (PARTITION BY symbol, timeframe) AS n
  FROM stored_bars)
SELECT symbol, timeframe, 'first' AS edge, CAST(a AS INT) AS position, timestamp, open, high, low, close, volume FROM r WHERE a <= 5
UNION ALL
SELECT symbol, timeframe, 'last', CAST(LEAST(n, 5) - d + 1 AS INT), timestamp, open, high, low, close, volume FROM r WHERE d <= 5
