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
rules AS (
  SELECT 'customers' AS table_name, customer_id AS key_id, unnest([
    CASE WHEN first_name IS NULL THEN 'first_name_null' END, CASE WHEN last_name IS NULL THEN 'last_name_null' END,
    CASE WHEN email IS NULL THEN 'email_null' END, CASE WHEN length(first_name) > 100 THEN 'first_name_length' END,
    CASE WHEN length(last_name) > 100 THEN 'last_name_length' END, CASE WHEN length(email) > 100 THEN 'email_length' END]) AS rule
  FROM stg_customers
  UNION ALL
  SELECT 'account', account_id, unnest([
    CASE WHEN customer_id IS NULL THEN 'customer_id_null' END, CASE WHEN account_type IS NULL THEN 'account_type_null' END,
    CASE WHEN balance IS NULL THEN 'balance_null' END, CASE WHEN currency IS NULL THEN 'currency_null' END,
    CASE WHEN length(account_type) > 50 THEN 'account_type_length' END, CASE WHEN length(currency) > 3 THEN 'currency_length' END,
    CASE WHEN balance < 0 THEN 'balance_negative' END])
  FROM stg_account
  UNION ALL
  SELECT 'transactions', transaction_id, unnest([
    CASE WHEN account_id IS NULL THEN 'account_id_null' END, CASE WHEN transaction_type IS NULL THEN 'run_type_null' END,
    CASE WHEN amount IS NULL THEN 'amount_null' END, CASE WHEN status IS NULL THEN 'status_null' END,
    CASE WHEN length(transaction_type) > 50 THEN 'run_type_length' END, CASE WHEN length(status) > 20 THEN 'status_length' END,
    CASE WHEN amount <= 0 THEN 'amount_not_positive' END])
  FROM stg_transactions)
SELECT * FROM rules WHERE rule IS NOT NULL
