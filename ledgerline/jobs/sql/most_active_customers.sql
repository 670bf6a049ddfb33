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
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
fct AS (
  SELECT t.transaction_id, t.account_id, a.customer_id, t.transaction_type, t.amount, t.related_account_id,
         t.status, t.event_time
  FROM stg_transactions t LEFT JOIN stg_account a ON a.account_id = t.account_id),
star AS (
  SELECT f.transaction_id, f.account_id, f.customer_id, f.transaction_type, f.amount, f.event_time,
         c.first_name || ' ' || c.last_name AS full_name, a.account_type, a.currency
  FROM fct f LEFT JOIN stg_customers c ON c.customer_id = f.customer_id
             LEFT JOIN stg_account a ON a.account_id = f.account_id)
SELECT full_name, count(*) AS transactions FROM star GROUP BY ALL
