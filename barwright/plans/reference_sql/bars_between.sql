-- Bars between 2025-12-01 and 2025-12-16 (midnight UTC), both included.
SELECT timestamp, symbol, timeframe, open, high, low, close, volume
FROM stored_bars
WHERE timestamp BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-16 00:00:00+00'
