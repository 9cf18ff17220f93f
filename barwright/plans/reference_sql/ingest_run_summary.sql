-- Per landing run: rows landed and rejected, distinct bars, and store bars it wins, inserts and revises.
WITH j AS (
  SELECT l.*, i.symbol IS NOT NULL AND l.timeframe IN ('1m', '5m', '15m', '1H', '1D') AS ok
  FROM landed_bars l LEFT JOIN instruments i ON i.symbol = l.symbol),
t AS (
  SELECT run_id, date AS timestamp, symbol, timeframe,
         CASE WHEN isnan(open) THEN NULL ELSE CAST(open AS DECIMAL(18,5)) END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE CAST(high AS DECIMAL(18,5)) END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE CAST(low AS DECIMAL(18,5)) END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE CAST(close AS DECIMAL(18,5)) END AS close,
         CAST(trunc(volume) AS BIGINT) AS volume, landed_at, request_id FROM j WHERE ok),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, symbol, timeframe ORDER BY landed_at DESC, request_id DESC, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, run_id DESC) AS rn FROM t)
  WHERE rn = 1),
f AS (
  SELECT w.run_id, b.timestamp IS NULL AS ins,
         b.timestamp IS NOT NULL AND (b.open IS DISTINCT FROM w.open OR b.high IS DISTINCT FROM w.high OR b.low IS DISTINCT FROM w.low
           OR b.close IS DISTINCT FROM w.close OR b.volume IS DISTINCT FROM w.volume) AS rev
  FROM w LEFT JOIN stored_bars b USING (timestamp, symbol, timeframe)),
won AS (SELECT run_id, COUNT(*) AS won, COUNT(*) FILTER (WHERE ins) AS inserted, COUNT(*) FILTER (WHERE rev) AS revised FROM f GROUP BY run_id),
runs AS (SELECT run_id, COUNT(*) AS landed_rows, COUNT(*) FILTER (WHERE NOT ok) AS rejected_rows,
                COUNT(DISTINCT (date, symbol, timeframe)) FILTER (WHERE ok) AS bars FROM j GROUP BY run_id)
SELECT runs.run_id, landed_rows, rejected_rows, bars, COALESCE(won, 0) AS won, COALESCE(inserted, 0) AS inserted,
       COALESCE(revised, 0) AS revised
FROM runs LEFT JOIN won USING (run_id)
