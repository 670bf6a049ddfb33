WITH stg_customers AS (
  SELECT customer_id, first_name, last_name, email, created_at, op, ts_ms,
         make_timestamp(ts_ms * 1000) AS event_time
  FROM raw_customers WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1)
SELECT first_name || ' ' || last_name AS full_name, count(DISTINCT customer_id) AS customers FROM stg_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT customer_id) >= 2
