-- Store after upserting the last-arrived landed 1m bars of futures.
WITH v AS (
  SELECT l.* FROM landed_bars l JOIN instruments i ON i.symbol = l.symbol AND i.kind = 'future'
  WHERE l.timeframe = '1m'),
t AS (
  SELECT date AS timestamp, symbol, timeframe,
         CASE WHEN isnan(open) THEN NULL ELSE CAST(open AS DECIMAL(18,5)) END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE CAST(high AS DECIMAL(18,5)) END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE CAST(low AS DECIMAL(18,5)) END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE CAST(close AS DECIMAL(18,5)) END AS close,
         CAST(trunc(volume) AS BIGINT) AS volume, landed_at, request_id FROM v),
w AS (
  SELECT timestamp, symbol, timeframe, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, symbol, timeframe ORDER BY landed_at DESC, request_id DESC, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) AS rn FROM t)
  WHERE rn = 1)
SELECT * FROM stored_bars b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.timestamp = b.timestamp AND w.symbol = b.symbol AND w.timeframe = b.timeframe)
UNION ALL SELECT * FROM w
