-- Contracts of a future in one series, prices moved to the newest contract's level.
WITH b AS (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS d FROM contract_bars WHERE regexp_full_match(contract_month, '[0-9]{4}(03|06|09|12)')),
cuts AS (
  SELECT symbol, contract_month, MAX(d) AS cut FROM b
  WHERE d <= strptime(contract_month || '20', '%Y%m%d')::DATE GROUP BY ALL),
ranked AS (SELECT *, MAX(cut) OVER (PARTITION BY symbol ORDER BY contract_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM cuts),
spans AS (
  SELECT *, LEAD(contract_month) OVER (PARTITION BY symbol ORDER BY contract_month) AS next_month
  FROM ranked WHERE prev IS NULL OR cut > prev),
gaps AS (
  SELECT s.symbol, s.contract_month, arg_max(n.close - o.close, o.timestamp) AS gap
  FROM spans s JOIN b o ON o.symbol = s.symbol AND o.contract_month = s.contract_month AND o.d <= s.cut
  JOIN b n ON n.symbol = s.symbol AND n.contract_month = s.next_month AND n.timestamp = o.timestamp
  WHERE o.close IS NOT NULL AND n.close IS NOT NULL GROUP BY ALL),
adj AS (
  SELECT s.*, CAST(SUM(COALESCE(gap, 0)) OVER (PARTITION BY s.symbol ORDER BY s.contract_month DESC) AS DECIMAL(18,5)) AS adjustment
  FROM spans s LEFT JOIN gaps g ON g.symbol = s.symbol AND g.contract_month = s.contract_month)
SELECT b.timestamp, b.symbol, b.contract_month, CAST(open + adjustment AS DECIMAL(18,5)) AS open, CAST(high + adjustment AS DECIMAL(18,5)) AS high,
       CAST(low + adjustment AS DECIMAL(18,5)) AS low, CAST(close + adjustment AS DECIMAL(18,5)) AS close, volume, adjustment
FROM b JOIN adj ON b.symbol = adj.symbol AND b.contract_month = adj.contract_month AND d <= cut AND (prev IS NULL OR d > prev)
