-- Qualifying VWAP input bars and sessions per symbol with 1m bars.
SELECT symbol,
       COUNT(*) FILTER (WHERE volume > 0 AND hour(timezone('Europe/Berlin', timestamp)) >= 9) AS input_bars,
       COUNT(DISTINCT CAST(timezone('Europe/Berlin', timestamp) AS DATE))
         FILTER (WHERE volume > 0 AND hour(timezone('Europe/Berlin', timestamp)) >= 9) AS sessions
FROM stored_bars WHERE timeframe = '1m' GROUP BY symbol
