-- One bar per symbol and session from its minute bars.
SELECT symbol, CAST(timezone('Europe/Berlin', timestamp) AS DATE) AS session_date,
       arg_min_null(open, timestamp) AS open, MAX(high) AS high, MIN(low) AS low,
       arg_max_null(close, timestamp) AS close, SUM(volume) AS volume, COUNT(*) AS bars
FROM stored_bars
WHERE timeframe = '1m' AND hour(timezone('Europe/Berlin', timestamp)) >= 9
GROUP BY ALL
