-- Coverage per symbol and timeframe.
SELECT symbol, timeframe, MIN(timestamp) AS earliest, MAX(timestamp) AS latest, COUNT(*) AS bar_count
FROM stored_bars GROUP BY symbol, timeframe
