WITH cur_t AS (
  SELECT * FROM raw_transactions WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
postings AS (
  SELECT transaction_id, 'credit' AS leg, account_id, amount AS delta FROM cur_t
   WHERE run_type = 'deposit' AND account_id IS NOT NULL
  UNION ALL SELECT transaction_id, 'debit', account_id, -amount FROM cur_t
   WHERE run_type IN ('withdrawal', 'transfer') AND account_id IS NOT NULL
  UNION ALL SELECT transaction_id, 'credit', related_account_id, amount FROM cur_t
   WHERE run_type = 'transfer' AND related_account_id IS NOT NULL),
opening AS (
  SELECT account_id, balance AS opening FROM raw_account
  WHERE op IN ('c', 'r') AND balance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms ASC, seq ASC) = 1),
rb AS (
  SELECT p.transaction_id, p.leg, p.account_id, p.delta,
         CAST(o.opening + sum(coalesce(p.delta, 0)) OVER (PARTITION BY p.account_id ORDER BY p.transaction_id,
              CASE WHEN p.leg = 'debit' THEN 0 ELSE 1 END ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS DECIMAL(38,2)) AS balance_after
  FROM postings p JOIN opening o ON o.account_id = p.account_id)
SELECT transaction_id, account_id, delta, balance_after FROM rb WHERE delta < 0 AND balance_after < 0
