-- Bars of the last 30 days before 2026-01-03 00:00 UTC, every series.
SELECT timestamp, symbol, timeframe, open, high, low, close, volume
FROM stored_bars
WHERE timestamp > TIMESTAMPTZ '2026-01-03 00:00:00+00' - INTERVAL 30 DAY
