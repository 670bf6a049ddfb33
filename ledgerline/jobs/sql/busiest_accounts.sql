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
g AS (SELECT account_id, count(*) AS postings, CAST(sum(abs(delta)) AS DECIMAL(38,2)) AS turnover FROM postings GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, account_id ASC) AS INTEGER) AS rank, account_id, postings, turnover
FROM g ORDER BY rank LIMIT 20
