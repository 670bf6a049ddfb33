WITH r AS (SELECT *, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM raw_account WHERE op IS DISTINCT FROM 'd')
SELECT account_id, day, arg_max_null(balance, (ts_ms, seq)) AS closing_balance, count(DISTINCT seq) AS changes FROM r GROUP BY ALL
