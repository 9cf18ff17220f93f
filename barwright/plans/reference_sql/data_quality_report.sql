-- Data-quality counts per series.
SELECT symbol, timeframe, COUNT(*) AS bars,
       COUNT(*) FILTER (WHERE open IS NULL) AS null_open, COUNT(*) FILTER (WHERE high IS NULL) AS null_high,
       COUNT(*) FILTER (WHERE low IS NULL) AS null_low, COUNT(*) FILTER (WHERE close IS NULL) AS null_close,
       COUNT(*) FILTER (WHERE volume IS NULL) AS null_volume,
       COUNT(*) FILTER (WHERE NOT (high >= low) OR NOT (high >= open) OR NOT (high >= close)
                          OR NOT (low <= open) OR NOT (low <= close)) AS invalid_bars,
       COUNT(*) FILTER (WHERE low = 0) AS zero_low
FROM stored_bars GROUP BY symbol, timeframe
