WITH cur_t AS (
  SELECT * FROM raw_transactions WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
postings AS (
  SELECT transaction_id, 'credit' AS leg, account_id, amount AS delta, ts_ms FROM cur_t
   WHERE run_type = 'deposit' AND account_id IS NOT NULL
  UNION ALL SELECT transaction_id, 'debit', account_id, -amount, ts_ms FROM cur_t
   WHERE run_type IN ('withdrawal', 'transfer') AND account_id IS NOT NULL
  UNION ALL SELECT transaction_id, 'credit', related_account_id, amount, ts_ms FROM cur_t
   WHERE run_type = 'transfer' AND related_account_id IS NOT NULL),
opening AS (
  SELECT account_id, balance AS opening FROM raw_account
  WHERE op IN ('c', 'r') AND balance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms ASC, seq ASC) = 1),
months AS (
  SELECT account_id, CAST(date_trunc('month', make_timestamp(ts_ms * 1000)) AS DATE) AS month, count(*) AS postings,
         coalesce(sum(delta) FILTER (WHERE leg = 'credit'), 0) AS money_in, -coalesce(sum(delta) FILTER (WHERE leg = 'debit'), 0) AS money_out
  FROM postings GROUP BY ALL),
closing AS (
  SELECT m.*, o.opening + (SELECT sum(e.money_in - e.money_out) FROM months e WHERE e.account_id = m.account_id AND e.month <= m.month) AS closing_balance
  FROM months m JOIN opening o ON o.account_id = m.account_id)
SELECT account_id, month, closing_balance - money_in + money_out AS opening_balance, money_in, money_out, closing_balance, postings FROM closing
