-- Stored bars with at least one false consistency flag.
SELECT timestamp, symbol, timeframe, open, high, low, close, high >= low AS valid_hl, high >= open AS valid_ho,
       high >= close AS valid_hc, low <= open AS valid_lo, low <= close AS valid_lc
FROM stored_bars
WHERE NOT (high >= low) OR NOT (high >= open) OR NOT (high >= close) OR NOT (low <= open) OR NOT (low <= close)
