WITH seen_t AS (SELECT * FROM raw_transactions WHERE make_timestamp(ts_ms * 1000) <= TIMESTAMPTZ '2026-05-22 02:00:00+00' AND op IS DISTINCT FROM 'd'),
seen_c AS (SELECT * FROM raw_customers WHERE make_timestamp(ts_ms * 1000) <= TIMESTAMPTZ '2026-05-22 02:00:00+00' AND op IS DISTINCT FROM 'd'),
seen_a AS (SELECT * FROM raw_account WHERE make_timestamp(ts_ms * 1000) <= TIMESTAMPTZ '2026-05-22 02:00:00+00' AND op IS DISTINCT FROM 'd'),
fct AS (SELECT DISTINCT transaction_id AS k FROM seen_t),
dimc AS (SELECT DISTINCT customer_id AS k FROM seen_c),
dima AS (SELECT DISTINCT account_id AS k FROM seen_a),
report AS (
  SELECT 1 AS o, 'fct_transactions' AS model, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
         coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys
  FROM (SELECT k, count(*) AS n FROM fct GROUP BY k)
  UNION ALL
  SELECT 2, 'dim_customers', count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE k IS NULL), 0)
  FROM (SELECT k, count(*) AS n FROM dimc GROUP BY k)
  UNION ALL
  SELECT 3, 'dim_account', count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE k IS NULL), 0)
  FROM (SELECT k, count(*) AS n FROM dima GROUP BY k))
SELECT model, duplicate_keys, CAST(null_keys AS BIGINT) AS null_keys, duplicate_keys = 0 AND null_keys = 0 AS passed
FROM report ORDER BY o
