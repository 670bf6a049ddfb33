WITH latest AS (
  SELECT * FROM raw_account
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1)
SELECT CAST(account_id AS VARCHAR) AS account_id, CAST(customer_id AS VARCHAR) AS customer_id, account_type, balance,
       currency, created_at, op, ts_ms, make_timestamp(ts_ms * 1000) AS event_time
FROM latest WHERE op IS DISTINCT FROM 'd'
