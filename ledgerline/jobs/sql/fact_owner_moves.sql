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
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
fct AS (
  SELECT t.transaction_id, t.account_id, a.customer_id, t.transaction_type, t.amount, t.related_account_id,
         t.status, t.event_time
  FROM stg_transactions t LEFT JOIN stg_account a ON a.account_id = t.account_id),
owner_at AS (
  SELECT CAST(t.transaction_id AS VARCHAR) AS transaction_id,
         (SELECT CAST(arg_max_null(a.customer_id, (a.ts_ms, a.seq)) AS VARCHAR) FROM raw_account a
           WHERE a.account_id = t.account_id AND a.op IS DISTINCT FROM 'd' AND a.ts_ms <= t.ts_ms) AS owner_at_event
  FROM raw_transactions t WHERE t.op IS DISTINCT FROM 'd' AND t.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY t.ts_ms DESC NULLS LAST, t.seq DESC NULLS LAST) = 1)
SELECT f.transaction_id, f.account_id, o.owner_at_event, f.customer_id AS current_owner
FROM fct f JOIN owner_at o ON o.transaction_id = f.transaction_id
WHERE f.account_id IS NOT NULL AND o.owner_at_event IS DISTINCT FROM f.customer_id
