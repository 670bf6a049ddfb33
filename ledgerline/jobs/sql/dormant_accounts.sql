WITH cur_t AS (
  SELECT * FROM raw_transactions WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
legs AS (
  SELECT account_id, ts_ms FROM cur_t WHERE run_type IN ('deposit', 'withdrawal', 'transfer') AND account_id IS NOT NULL
  UNION ALL SELECT related_account_id, ts_ms FROM cur_t WHERE run_type = 'transfer' AND related_account_id IS NOT NULL),
last AS (SELECT account_id, max(ts_ms) AS last_ms FROM legs GROUP BY account_id),
stg AS (
  SELECT account_id, customer_id, balance FROM raw_account WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1)
SELECT CAST(s.account_id AS VARCHAR) AS account_id, CAST(s.customer_id AS VARCHAR) AS customer_id, s.balance,
       make_timestamp(l.last_ms * 1000) AS last_posting_at
FROM stg s LEFT JOIN last l ON l.account_id = s.account_id
WHERE l.last_ms IS NULL OR l.last_ms < (SELECT max(ts_ms) FROM raw_transactions) - CAST(30 AS BIGINT) * 86400000
