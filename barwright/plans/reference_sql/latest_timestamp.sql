-- Newest bar of every instrument and catalog timeframe.
SELECT i.symbol, t.timeframe, MAX(b.timestamp) AS latest
FROM instruments i CROSS JOIN timeframes t
LEFT JOIN stored_bars b ON b.symbol = i.symbol AND b.timeframe = t.timeframe
GROUP BY i.symbol, t.timeframe
