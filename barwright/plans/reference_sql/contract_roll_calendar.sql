-- Contracts rolled by 2026-01-03; the front month is held through the 20th.
WITH c AS (
  SELECT *, CAST(strptime(contract_month || '01', '%Y%m%d') AS DATE) AS month FROM contract_bars
  WHERE regexp_matches(contract_month, '^[0-9]{4}(03|06|09|12)$'))
SELECT symbol, contract_month, strftime(month + INTERVAL 3 MONTH, '%Y%m') AS next_contract, month + 20 AS roll_date,
       max(timestamp) FILTER (WHERE CAST(timezone('UTC', timestamp) AS DATE) < month + 20) AS last_front_bar,
       max(timestamp) AS last_bar, arg_max_null(close, timestamp) AS last_close
FROM c WHERE month + 20 <= DATE '2026-01-03' GROUP BY symbol, contract_month, month
