WITH stg_account AS (
  SELECT CAST(account_id AS VARCHAR) AS account_id, CAST(customer_id AS VARCHAR) AS customer_id, account_type,
         balance, currency, created_at, op, ts_ms, make_timestamp(ts_ms * 1000) AS event_time
  FROM raw_account WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
stg_transactions AS (
  SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, CAST(account_id AS VARCHAR) AS account_id,
         run_type AS transaction_type, amount, CAST(related_account_id AS VARCHAR) AS related_account_id,
         status, created_at, op, ts_ms, make_timestamp(ts_ms * 1000) AS event_time
  FROM raw_transactions WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1)
SELECT transaction_id, transaction_type, account_id, related_account_id,
  CASE WHEN transaction_type = 'transfer' AND related_account_id IS NULL THEN 'missing_target'
       WHEN transaction_type = 'transfer' AND related_account_id = account_id THEN 'self_transfer'
       WHEN transaction_type = 'transfer' AND related_account_id NOT IN (SELECT account_id FROM stg_account) THEN 'unknown_target'
       WHEN transaction_type IS DISTINCT FROM 'transfer' AND related_account_id IS NOT NULL THEN 'unexpected_target' END AS violation
FROM stg_transactions WHERE violation IS NOT NULL
