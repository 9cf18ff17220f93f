-- Stored bars the next ingest would revise.
WITH v AS (
  SELECT l.* FROM landed_bars l JOIN instruments i ON i.symbol = l.symbol
  WHERE l.timeframe IN ('1m', '5m', '15m', '1H', '1D')),
t AS (
  SELECT date AS timestamp, symbol, timeframe,
         CASE WHEN isnan(open) THEN NULL ELSE CAST(open AS DECIMAL(18,5)) END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE CAST(high AS DECIMAL(18,5)) END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE CAST(low AS DECIMAL(18,5)) END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE CAST(close AS DECIMAL(18,5)) END AS close,
         CAST(trunc(volume) AS BIGINT) AS volume, landed_at, request_id FROM v),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, symbol, timeframe ORDER BY landed_at DESC, request_id DESC, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) AS rn FROM t)
  WHERE rn = 1),
j AS (
  SELECT w.timestamp, w.symbol, w.timeframe, b.close AS old_close, w.close AS new_close, b.volume AS old_volume, w.volume AS new_volume,
         concat_ws(',', CASE WHEN b.open IS DISTINCT FROM w.open THEN 'open' END, CASE WHEN b.high IS DISTINCT FROM w.high THEN 'high' END,
                   CASE WHEN b.low IS DISTINCT FROM w.low THEN 'low' END, CASE WHEN b.close IS DISTINCT FROM w.close THEN 'close' END,
                   CASE WHEN b.volume IS DISTINCT FROM w.volume THEN 'volume' END) AS changed
  FROM w JOIN stored_bars b USING (timestamp, symbol, timeframe))
SELECT * FROM j WHERE changed <> ''
