-- The number of pages is found by trying 0, 1, 2, ... page durations before 2026-01-03.
WITH l AS (SELECT symbol, timeframe, max(timestamp) AS latest_stored FROM stored_bars GROUP BY ALL),
s AS (
  SELECT i.symbol, t.*, l.latest_stored,
         CAST(replace(replace(replace(page_duration, ' D', ' days'), ' W', ' weeks'), ' Y', ' years') AS INTERVAL) AS page
  FROM instruments i JOIN timeframes t ON i.kind = 'index' OR (i.kind = 'future' AND t.timeframe = '1m')
  LEFT JOIN l ON l.symbol = i.symbol AND l.timeframe = t.timeframe
  WHERE obtained IN ('paged', 'single') AND page_duration IS NOT NULL AND n_pages IS NOT NULL),
n AS (
  SELECT s.*, (SELECT min(k) FROM range(0, 5000) r(k)
               WHERE TIMESTAMP '2026-01-03 00:00:00' - page * CAST(k AS INTEGER) <= timezone('UTC', latest_stored)) AS needed FROM s)
SELECT symbol, timeframe, bar_size, page_duration, latest_stored,
       CAST(CASE WHEN latest_stored IS NULL THEN n_pages ELSE least(needed, n_pages) END AS INTEGER) AS pages,
       coalesce(needed > n_pages, false) AS hole_left
FROM n
