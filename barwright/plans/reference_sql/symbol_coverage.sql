-- Coverage per timeframe of symbol KVX.
SELECT timeframe, MIN(timestamp) AS earliest, MAX(timestamp) AS latest, COUNT(*) AS bar_count
FROM stored_bars WHERE symbol = 'KVX' GROUP BY timeframe
