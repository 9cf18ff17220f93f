-- Summary of every paged download.
WITH r AS (
  SELECT run_id, symbol, timeframe, COUNT(*) AS pages_requested,
         COUNT(*) FILTER (WHERE status = 'ok' AND bars_returned > 0) AS pages_ok,
         arg_max(status, (page, request_id)) AS last_status
  FROM fetch_requests WHERE timeframe IN ('1m', '5m', '15m') GROUP BY ALL),
d AS (SELECT run_id, symbol, timeframe, date, COUNT(*) AS n, COUNT(DISTINCT page) AS pages FROM landed_bars GROUP BY ALL),
l AS (SELECT run_id, symbol, timeframe, SUM(n) AS landed_rows, MIN(date) AS earliest_bar, MAX(date) AS latest_bar,
             COUNT(*) FILTER (WHERE pages >= 2) AS boundary_repeats FROM d GROUP BY ALL)
SELECT r.run_id, r.symbol, r.timeframe, pages_requested, pages_ok,
       CASE WHEN last_status <> 'ok' THEN last_status ELSE 'complete' END AS stop_reason,
       COALESCE(landed_rows, 0)::BIGINT AS landed_rows, earliest_bar, latest_bar, COALESCE(boundary_repeats, 0) AS boundary_repeats
FROM r LEFT JOIN l USING (run_id, symbol, timeframe)
