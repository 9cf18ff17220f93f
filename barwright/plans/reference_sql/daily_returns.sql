-- Daily returns in percent and cumulative return over the last 30 days.
WITH d AS (
  SELECT symbol, timestamp, close,
         lag(close) OVER (PARTITION BY symbol ORDER BY timestamp) AS prev,
         first_value(close) OVER (PARTITION BY symbol ORDER BY timestamp) AS base
  FROM stored_bars WHERE timeframe = '1D' AND timestamp > TIMESTAMPTZ '2026-01-03 00:00:00+00' - INTERVAL 30 DAY)
SELECT symbol, timestamp, close,
       CAST(close - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) * 100 AS return,
       CAST(close AS DOUBLE) / NULLIF(CAST(base AS DOUBLE), 0) - 1 AS cumulative_return
FROM d WHERE CAST(close - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) IS NOT NULL
