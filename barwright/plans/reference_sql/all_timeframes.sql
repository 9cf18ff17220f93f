-- Bars of every timeframe in the 7 days before 2025-12-17 00:00 UTC.
SELECT timestamp, timeframe, symbol, open, high, low, close, volume
FROM stored_bars
WHERE timestamp > TIMESTAMPTZ '2025-12-17 00:00:00+00' - INTERVAL 7 DAY
