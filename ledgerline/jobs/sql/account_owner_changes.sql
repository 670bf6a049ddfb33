WITH runs AS (SELECT run_id, run_at, row_number() OVER (ORDER BY run_at, run_id) AS run_seq,
                lag(run_at) OVER (ORDER BY run_at, run_id) AS prev_at
         FROM refresh_runs WHERE state = 'success'),
bucketed AS (
  SELECT r.*, u.run_seq, u.run_at FROM raw_account r JOIN runs u
    ON make_timestamp(r.ts_ms * 1000) <= u.run_at AND (u.prev_at IS NULL OR make_timestamp(r.ts_ms * 1000) > u.prev_at)
  WHERE r.op IS DISTINCT FROM 'd'),
state AS (
  SELECT * FROM bucketed
  QUALIFY row_number() OVER (PARTITION BY account_id, run_seq ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
shaped AS (SELECT CAST(account_id AS VARCHAR) AS account_id, CAST(customer_id AS VARCHAR) AS customer_id, account_type, balance, currency, ts_ms, run_seq, run_at FROM state),
opens AS (
  SELECT *, (lag(run_seq) OVER w IS NULL OR customer_id IS DISTINCT FROM lag(customer_id) OVER w OR account_type IS DISTINCT FROM lag(account_type) OVER w OR currency IS DISTINCT FROM lag(currency) OVER w) AS opens FROM shaped
  WINDOW w AS (PARTITION BY account_id ORDER BY run_seq)),
history AS (
  SELECT account_id, customer_id, account_type, balance, currency, ts_ms, run_at AS valid_from, lead(run_at) OVER (PARTITION BY account_id ORDER BY run_seq) AS valid_to
  FROM opens WHERE opens),
pairs AS (SELECT account_id, lag(customer_id) OVER w AS old_customer_id, customer_id AS new_customer_id,
                 valid_from AS changed_at, lag(valid_from) OVER w AS prev_from
          FROM history WINDOW w AS (PARTITION BY account_id ORDER BY valid_from))
SELECT account_id, old_customer_id, new_customer_id, changed_at FROM pairs
WHERE prev_from IS NOT NULL AND old_customer_id IS DISTINCT FROM new_customer_id
