-- Failed and empty requests per series with the latest error text.
SELECT symbol, timeframe, COUNT(*) FILTER (WHERE status = 'failed') AS failed, COUNT(*) FILTER (WHERE status = 'empty') AS empty,
       MAX(requested_at) AS last_problem_at, arg_max_null(error_text, (requested_at, request_id)) AS last_error
FROM fetch_requests WHERE status IN ('failed', 'empty') GROUP BY symbol, timeframe
