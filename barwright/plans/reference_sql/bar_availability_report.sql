-- Recent-window bar counts per stored symbol and probed timeframe.
WITH s AS (SELECT DISTINCT symbol FROM stored_bars),
p AS (SELECT timeframe, probe_lookback_days FROM timeframes WHERE probe_lookback_days IS NOT NULL)
SELECT s.symbol, p.timeframe, p.probe_lookback_days AS lookback_days, COUNT(b.timestamp) AS bar_count, COUNT(b.timestamp) > 0 AS available
FROM s CROSS JOIN p LEFT JOIN stored_bars b ON b.symbol = s.symbol AND b.timeframe = p.timeframe
  AND b.timestamp > TIMESTAMPTZ '2025-12-17 00:00:00+00' - to_days(p.probe_lookback_days)
GROUP BY ALL
