WITH stg_customers AS (
  SELECT customer_id, first_name, last_name, email, created_at, op, ts_ms,
         make_timestamp(ts_ms * 1000) AS event_time
  FROM raw_customers WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
stg_account AS (
  SELECT CAST(account_id AS VARCHAR) AS account_id, CAST(customer_id AS VARCHAR) AS customer_id, account_type,
         balance, currency, created_at, op, ts_ms, make_timestamp(ts_ms * 1000) AS event_time
  FROM raw_account WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1)
SELECT a.customer_id, a.currency, count(*) AS accounts, CAST(sum(a.balance) AS DECIMAL(38,2)) AS total_balance
FROM stg_account a JOIN stg_customers c ON c.customer_id = a.customer_id GROUP BY ALL
