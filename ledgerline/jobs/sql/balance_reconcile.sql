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
stored AS (SELECT account_id, balance FROM raw_account WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
tot AS (SELECT account_id, sum(delta) AS s FROM postings GROUP BY ALL),
r AS (SELECT o.account_id, o.opening, CAST(coalesce(t.s, 0) AS DECIMAL(38,2)) AS postings_total,
        CAST(o.opening + coalesce(t.s, 0) AS DECIMAL(38,2)) AS expected, st.balance AS stored
      FROM opening o JOIN stored st ON st.account_id = o.account_id LEFT JOIN tot t ON t.account_id = o.account_id)
SELECT *, CAST(stored - expected AS DECIMAL(38,2)) AS difference FROM r WHERE stored IS NULL OR stored <> expected
