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
history AS (
  SELECT customer_id, first_name, last_name, email, created_at, ts_ms, run_at AS valid_from, lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_seq) AS valid_to
  FROM opens WHERE opens),
pairs AS (
  SELECT customer_id, valid_from, lag(valid_from) OVER w AS prev_from,
         first_name, lag(first_name) OVER w AS old_first_name,
         last_name, lag(last_name) OVER w AS old_last_name,
         email, lag(email) OVER w AS old_email
  FROM history WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, 'first_name' AS column_name, old_first_name AS old_value, first_name AS new_value, valid_from AS changed_at
FROM pairs WHERE prev_from IS NOT NULL AND old_first_name IS DISTINCT FROM first_name
UNION ALL
SELECT customer_id, 'last_name', old_last_name, last_name, valid_from FROM pairs
WHERE prev_from IS NOT NULL AND old_last_name IS DISTINCT FROM last_name
UNION ALL
SELECT customer_id, 'email', old_email, email, valid_from FROM pairs
WHERE prev_from IS NOT NULL AND old_email IS DISTINCT FROM email
