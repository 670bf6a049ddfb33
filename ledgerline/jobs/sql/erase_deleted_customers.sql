WITH latest AS (
  SELECT customer_id, op FROM raw_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
gone AS (SELECT customer_id FROM latest WHERE op = 'd')
SELECT * REPLACE (
  CASE WHEN customer_id NOT IN (FROM gone) THEN first_name END AS first_name,
  CASE WHEN customer_id NOT IN (FROM gone) THEN last_name END AS last_name,
  CASE WHEN customer_id NOT IN (FROM gone) THEN email END AS email)
FROM raw_customers
