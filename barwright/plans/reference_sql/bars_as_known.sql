-- Versions of each valid landed bar: an arrival that changes a value starts one, the next one ends it.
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
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY timestamp, symbol, timeframe, landed_at ORDER BY request_id DESC, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) = 1),
c AS (
  SELECT *, row_number() OVER arrivals AS n, lag(open) OVER arrivals AS o, lag(high) OVER arrivals AS h, lag(low) OVER arrivals AS l, lag(close) OVER arrivals AS k, lag(volume) OVER arrivals AS u
  FROM w WINDOW arrivals AS (PARTITION BY timestamp, symbol, timeframe ORDER BY landed_at))
SELECT timestamp, symbol, timeframe, open, high, low, close, volume, landed_at AS known_from,
       lead(landed_at) OVER (PARTITION BY timestamp, symbol, timeframe ORDER BY landed_at) AS known_until
FROM c WHERE n = 1 OR open IS DISTINCT FROM o OR high IS DISTINCT FROM h OR low IS DISTINCT FROM l OR close IS DISTINCT FROM k OR volume IS DISTINCT FROM u
