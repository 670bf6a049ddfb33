SELECT 'customers' AS table_name, CAST(trunc(d / 60000000.0) AS BIGINT) AS offset_minutes, count(*) AS rows FROM (SELECT epoch_us(event_time) - ts_ms * 1000 AS d FROM raw_customers) WHERE d IS NULL OR abs(d) >= 1000 GROUP BY ALL
UNION ALL
SELECT 'account' AS table_name, CAST(trunc(d / 60000000.0) AS BIGINT) AS offset_minutes, count(*) AS rows FROM (SELECT epoch_us(event_time) - ts_ms * 1000 AS d FROM raw_account) WHERE d IS NULL OR abs(d) >= 1000 GROUP BY ALL
UNION ALL
SELECT 'transactions' AS table_name, CAST(trunc(d / 60000000.0) AS BIGINT) AS offset_minutes, count(*) AS rows FROM (SELECT epoch_us(event_time) - ts_ms * 1000 AS d FROM raw_transactions) WHERE d IS NULL OR abs(d) >= 1000 GROUP BY ALL
