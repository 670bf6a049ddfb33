SELECT 'customers' AS table_name, count(*) AS rows, count(*) FILTER (WHERE op = 'u') AS updates, count(*) FILTER (WHERE op = 'd') AS deletes FROM raw_customers
UNION ALL
SELECT 'account' AS table_name, count(*) AS rows, count(*) FILTER (WHERE op = 'u') AS updates, count(*) FILTER (WHERE op = 'd') AS deletes FROM raw_account
UNION ALL
SELECT 'transactions' AS table_name, count(*) AS rows, count(*) FILTER (WHERE op = 'u') AS updates, count(*) FILTER (WHERE op = 'd') AS deletes FROM raw_transactions
