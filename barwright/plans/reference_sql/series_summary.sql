-- Chart header per series.
SELECT symbol, timeframe, COUNT(*) AS bars, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts,
       MIN(low) AS lowest_low, MAX(high) AS highest_high
FROM stored_bars GROUP BY symbol, timeframe
