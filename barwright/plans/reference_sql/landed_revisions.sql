-- Landed bars whose values differ between arrivals.
SELECT symbol, timeframe, date, COUNT(DISTINCT (open, high, low, close, volume)) AS versions, COUNT(*) AS arrivals,
       MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at, COUNT(DISTINCT run_id) AS runs
FROM landed_bars GROUP BY symbol, timeframe, date
HAVING COUNT(DISTINCT (open, high, low, close, volume)) >= 2
