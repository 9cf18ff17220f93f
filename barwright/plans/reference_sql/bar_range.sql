-- Range and range percentage of every stored bar.
SELECT timestamp, symbol, timeframe, high, low, high - low AS range,
       CAST(high - low AS DOUBLE) / NULLIF(CAST(low AS DOUBLE), 0) * 100 AS range_pct
FROM stored_bars
