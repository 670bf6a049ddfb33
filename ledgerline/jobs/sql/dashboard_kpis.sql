WITH last_run AS (SELECT epoch_ms(max(run_at)) AS ms FROM refresh_runs WHERE state = 'success'),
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
  FROM stg_transactions t LEFT JOIN stg_account a ON a.account_id = t.account_id)
SELECT CAST((SELECT sum(amount) FROM fct) AS DECIMAL(38,2)) AS total_volume,
       (SELECT count(DISTINCT customer_id) FROM raw_customers WHERE op IS DISTINCT FROM 'd' AND ts_ms <= (SELECT ms FROM last_run)) AS total_customers,
       (SELECT count(*) FROM fct) AS total_transactions,
       (SELECT count(DISTINCT account_id) FROM raw_account WHERE op IS DISTINCT FROM 'd' AND ts_ms <= (SELECT ms FROM last_run)) AS total_accounts
