-- NULL count of every column of the bar store.
SELECT COUNT(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp, COUNT(*) FILTER (WHERE symbol IS NULL) AS null_symbol,
       COUNT(*) FILTER (WHERE timeframe IS NULL) AS null_timeframe, COUNT(*) FILTER (WHERE open IS NULL) AS null_open,
       COUNT(*) FILTER (WHERE high IS NULL) AS null_high, COUNT(*) FILTER (WHERE low IS NULL) AS null_low,
       COUNT(*) FILTER (WHERE close IS NULL) AS null_close, COUNT(*) FILTER (WHERE volume IS NULL) AS null_volume
FROM stored_bars
