SELECT DISTINCT 'customers' AS table_name, op FROM raw_customers
UNION ALL
SELECT DISTINCT 'account' AS table_name, op FROM raw_account
UNION ALL
SELECT DISTINCT 'transactions' AS table_name, op FROM raw_transactions
