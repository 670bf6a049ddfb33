WITH runs AS (SELECT run_id, run_at, row_number() OVER (ORDER BY run_at, run_id) AS run_seq,
                lag(run_at) OVER (ORDER BY run_at, run_id) AS prev_at
         FROM refresh_runs WHERE state = 'success'),
bucketed AS (
  SELECT r.*, u.run_seq, u.run_at FROM raw_customers r JOIN runs u
    ON make_timestamp(r.ts_ms * 1000) <= u.run_at AND (u.prev_at IS NULL OR make_timestamp(r.ts_ms * 1000) > u.prev_at)
  WHERE r.op IS DISTINCT FROM 'd'),
state AS (
  SELECT * FROM bucketed
  QUALIFY row_number() OVER (PARTITION BY customer_id, run_seq ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
shaped AS (SELECT customer_id AS customer_id, first_name, last_name, email, created_at, ts_ms, run_seq, run_at FROM state),
opens AS (
  SELECT *, (lag(run_seq) OVER w IS NULL OR first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w OR email IS DISTINCT FROM lag(email) OVER w) AS opens FROM shaped
  WINDOW w AS (PARTITION BY customer_id ORDER BY run_seq)),
hc AS (
  SELECT customer_id, first_name, last_name, email, created_at, ts_ms, run_at AS valid_from, lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_seq) AS valid_to
  FROM opens WHERE opens),

bucketed_a AS (
  SELECT r.*, u.run_seq, u.run_at FROM raw_account r JOIN runs u
    ON make_timestamp(r.ts_ms * 1000) <= u.run_at AND (u.prev_at IS NULL OR make_timestamp(r.ts_ms * 1000) > u.prev_at)
  WHERE r.op IS DISTINCT FROM 'd'),
state_a AS (
  SELECT * FROM bucketed_a
  QUALIFY row_number() OVER (PARTITION BY account_id, run_seq ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
shaped_a AS (SELECT CAST(account_id AS VARCHAR) AS account_id, CAST(customer_id AS VARCHAR) AS customer_id, account_type, balance, currency, ts_ms, run_seq, run_at FROM state_a),
opens_a AS (
  SELECT *, (lag(run_seq) OVER w IS NULL OR customer_id IS DISTINCT FROM lag(customer_id) OVER w OR account_type IS DISTINCT FROM lag(account_type) OVER w OR currency IS DISTINCT FROM lag(currency) OVER w) AS opens FROM shaped_a
  WINDOW w AS (PARTITION BY account_id ORDER BY run_seq)),
ha AS (
  SELECT account_id, customer_id, account_type, balance, currency, ts_ms, run_at AS valid_from, lead(run_at) OVER (PARTITION BY account_id ORDER BY run_seq) AS valid_to
  FROM opens_a WHERE opens),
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
SELECT 'fct_transactions' AS model, transaction_id AS key_id, count(*) AS occurrences FROM fct GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'dim_customers', customer_id, count(*) FROM hc GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'dim_account', account_id, count(*) FROM ha GROUP BY ALL HAVING count(*) > 1
