-- Bars enriched with their instrument and, for futures, the front contract month.
WITH j AS (
  SELECT b.timestamp, b.symbol, b.timeframe, i.kind, i.underlying, i.exchange, i.currency, i.trading_class,
         CAST(timezone('UTC', b.timestamp) AS DATE) AS d
  FROM stored_bars b JOIN instruments i ON i.symbol = b.symbol),
q AS (SELECT *, CAST(ceil(month(d) / 3.0) * 3 AS INT) AS qm FROM j),
r AS (SELECT *, CASE WHEN month(d) = qm AND day(d) > 20 THEN qm + 3 ELSE qm END AS m FROM q)
SELECT timestamp, symbol, timeframe, kind, underlying, exchange, currency, trading_class,
       CASE WHEN kind = 'future' THEN
         CASE WHEN m > 12 THEN printf('%04d%02d', year(d) + 1, m - 12) ELSE printf('%04d%02d', year(d), m) END END AS contract_month
FROM r
