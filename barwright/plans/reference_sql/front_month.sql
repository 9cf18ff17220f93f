-- Front quarterly contract month of every UTC date with bars (roll after the 20th).
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', timestamp) AS DATE) AS date FROM stored_bars),
q AS (SELECT date, CAST(ceil(month(date) / 3.0) * 3 AS INT) AS qm FROM d),
r AS (SELECT date, CASE WHEN month(date) = qm AND day(date) > 20 THEN qm + 3 ELSE qm END AS m FROM q)
SELECT date, CASE WHEN m > 12 THEN printf('%04d%02d', year(date) + 1, m - 12) ELSE printf('%04d%02d', year(date), m) END AS contract
FROM r
