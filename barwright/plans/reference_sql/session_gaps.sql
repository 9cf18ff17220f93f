-- Every expected minute is made, those with a bar are taken away, and runs of what is left are grouped.
WITH m AS (
  SELECT symbol AS series, timestamp FROM stored_bars WHERE timeframe = '1m'
  UNION ALL SELECT symbol || ' ' || contract_month, timestamp FROM contract_bars),
p AS (
  SELECT DISTINCT series, date_trunc('minute', timezone('Europe/Berlin', timestamp)) AS t FROM m
  WHERE hour(timezone('Europe/Berlin', timestamp)) >= 9 AND series IS NOT NULL),
d AS (SELECT series, CAST(t AS DATE) AS session_date, max(t) AS last FROM p GROUP BY ALL),
e AS (SELECT series, session_date, unnest(generate_series(session_date + INTERVAL 9 HOUR, last, INTERVAL 1 MINUTE)) AS t FROM d),
a AS (SELECT e.*, row_number() OVER (PARTITION BY series, session_date ORDER BY t) AS n FROM e ANTI JOIN p USING (series, t))
SELECT series, session_date, timezone('Europe/Berlin', min(t)) AS gap_start, count(*) AS missing_minutes
FROM a GROUP BY series, session_date, t - n * INTERVAL 1 MINUTE
