-- Rejected landed rows with their reason.
SELECT l.run_id, l.request_id, l.symbol, l.timeframe, l.page, l.date, l.open, l.high, l.low, l.close, l.volume,
       l.landed_at, l.source_file, CASE WHEN i.symbol IS NULL THEN 'unknown_symbol' ELSE 'unknown_timeframe' END AS reason
FROM landed_bars l LEFT JOIN instruments i ON i.symbol = l.symbol
WHERE i.symbol IS NULL OR l.timeframe NOT IN ('1m', '5m', '15m', '1H', '1D')
