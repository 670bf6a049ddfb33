WITH stg_customers AS (
  SELECT customer_id, first_name, last_name, email, created_at, op, ts_ms,
         make_timestamp(ts_ms * 1000) AS event_time
  FROM raw_customers WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
stg_account AS (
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
SELECT 'account' AS table_name, account_id AS key_id, customer_id AS parent_id FROM stg_account
 WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stg_customers)
UNION ALL
SELECT 'transactions', transaction_id, account_id FROM stg_transactions
 WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM stg_account)
