WITH stg_customers AS (
  SELECT customer_id, first_name, last_name FROM raw_customers WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
stg_account AS (
  SELECT CAST(account_id AS VARCHAR) AS account_id, CAST(customer_id AS VARCHAR) AS customer_id, account_type
  FROM raw_account WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
stg_transactions AS (
  SELECT CAST(account_id AS VARCHAR) AS account_id, amount FROM raw_transactions WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
star AS (
  SELECT c.first_name || ' ' || c.last_name AS full_name, a.account_type, t.amount
  FROM stg_transactions t LEFT JOIN stg_account a ON a.account_id = t.account_id
       LEFT JOIN stg_customers c ON c.customer_id = a.customer_id),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY sum(amount) DESC, full_name COLLATE "binary" ASC) AS INTEGER) AS rank, full_name
  FROM star WHERE full_name IS NOT NULL GROUP BY full_name ORDER BY rank LIMIT 10)
SELECT top.rank, s.full_name, s.account_type, CAST(sum(s.amount) AS DECIMAL(38,2)) AS volume, count(*) AS transactions
FROM star s JOIN top ON top.full_name = s.full_name GROUP BY ALL
