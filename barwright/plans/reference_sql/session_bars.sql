-- Minute bars feeding session VWAP.
SELECT symbol, timestamp, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close,
       CAST(volume AS DOUBLE) AS volume, CAST(timezone('Europe/Berlin', timestamp) AS DATE) AS session_date
FROM stored_bars
WHERE timeframe = '1m' AND volume > 0 AND hour(timezone('Europe/Berlin', timestamp)) >= 9
