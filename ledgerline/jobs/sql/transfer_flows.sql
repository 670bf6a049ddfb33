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
SELECT s.customer_id AS from_customer, r.customer_id AS to_customer, count(*) AS transfers,
       CAST(sum(t.amount) AS DECIMAL(38,2)) AS volume
FROM stg_transactions t LEFT JOIN stg_account s ON s.account_id = t.account_id
     LEFT JOIN stg_account r ON r.account_id = t.related_account_id
WHERE t.transaction_type = 'transfer' AND t.account_id IS NOT NULL AND t.related_account_id IS NOT NULL GROUP BY ALL
