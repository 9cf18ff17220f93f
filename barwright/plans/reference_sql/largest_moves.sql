-- Ten 1H bars per symbol with the largest range percentage.
SELECT * FROM (
  SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY range_pct DESC NULLS FIRST, timestamp) AS INT) AS rank,
         timestamp, open, high, low, close, range, range_pct
  FROM (SELECT *, high - low AS range, CAST(high - low AS DOUBLE) / NULLIF(CAST(low AS DOUBLE), 0) * 100 AS range_pct
        FROM stored_bars WHERE timeframe = '1H' AND low IS DISTINCT FROM 0)
) WHERE rank <= 10
