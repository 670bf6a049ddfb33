SELECT 'customers' AS table_name, count(DISTINCT customer_id) AS keys, CAST(NULL AS BIGINT) AS owners FROM raw_customers
UNION ALL
SELECT 'account' AS table_name, count(DISTINCT account_id) AS keys, count(DISTINCT customer_id) AS owners FROM raw_account
UNION ALL
SELECT 'transactions' AS table_name, count(DISTINCT transaction_id) AS keys, CAST(NULL AS BIGINT) AS owners FROM raw_transactions
