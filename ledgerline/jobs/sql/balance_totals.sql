WITH stg_account AS (
  SELECT CAST(account_id AS VARCHAR) AS account_id, CAST(customer_id AS VARCHAR) AS customer_id, account_type,
         balance, currency, created_at, op, ts_ms, make_timestamp(ts_ms * 1000) AS event_time
  FROM raw_account WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1)
SELECT account_type, currency, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(38,2)) AS total_balance FROM stg_account GROUP BY ALL
