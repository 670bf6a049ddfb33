SELECT 'customers' AS table_name, count(*) AS changes, count(*) FILTER (WHERE n > 1) AS replayed_changes, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows FROM (SELECT seq, count(*) AS n FROM raw_customers GROUP BY seq)
UNION ALL
SELECT 'account' AS table_name, count(*) AS changes, count(*) FILTER (WHERE n > 1) AS replayed_changes, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows FROM (SELECT seq, count(*) AS n FROM raw_account GROUP BY seq)
UNION ALL
SELECT 'transactions' AS table_name, count(*) AS changes, count(*) FILTER (WHERE n > 1) AS replayed_changes, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows FROM (SELECT seq, count(*) AS n FROM raw_transactions GROUP BY seq)
