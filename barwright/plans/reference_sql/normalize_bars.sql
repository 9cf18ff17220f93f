-- Typed store rows from raw landed rows.
SELECT date AS timestamp, symbol, timeframe,
       CASE WHEN isnan(open) THEN NULL ELSE CAST(open AS DECIMAL(18,5)) END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE CAST(high AS DECIMAL(18,5)) END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE CAST(low AS DECIMAL(18,5)) END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE CAST(close AS DECIMAL(18,5)) END AS close,
       CAST(trunc(volume) AS BIGINT) AS volume, landed_at, request_id
FROM landed_bars
