-- Price-consistency flags of every stored bar.
SELECT timestamp, symbol, timeframe, high >= low AS valid_hl, high >= open AS valid_ho,
       high >= close AS valid_hc, low <= open AS valid_lo, low <= close AS valid_lc,
       CAST(high - low AS DOUBLE) / NULLIF(CAST(low AS DOUBLE), 0) * 100 AS range_pct
FROM stored_bars
