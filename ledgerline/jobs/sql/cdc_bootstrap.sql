WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM change_messages
  WHERE topic IN ('banking.public.customers', 'banking.public.account', 'banking.public.transactions')
    AND value IS NOT NULL),
t AS (SELECT *, TRY(decode(value)) AS txt FROM m),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM t),
e AS (
  SELECT topic, "partition", "offset", split_part(topic, '.', 3) AS table_name,
    coalesce(json_extract_string(obj, '$.payload.op'), json_extract_string(obj, '$.op')) AS op,
    coalesce(CASE WHEN json_type(obj, '$.payload.ts_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(obj, '$.payload.ts_ms') AS BIGINT) END,
             CASE WHEN json_type(obj, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(obj, '$.ts_ms') AS BIGINT) END) AS ts_ms,
    coalesce(CAST(json_extract(obj, '$.payload.source.lsn') AS BIGINT), CAST(json_extract(obj, '$.source.lsn') AS BIGINT)) AS seq,
    coalesce(json_extract(obj, '$.payload.after'), json_extract(obj, '$.after')) AS after_img,
    coalesce(json_extract(obj, '$.payload.before'), json_extract(obj, '$.before')) AS before_img
  FROM j WHERE obj IS NOT NULL),
d AS (
  SELECT *, CASE WHEN json_type(after_img) = 'OBJECT' THEN after_img ELSE before_img END AS img
  FROM e WHERE op IS NOT NULL AND ts_ms IS NOT NULL),
snapshot AS (
  SELECT account_id, customer_id, account_type, balance, currency FROM raw_account WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1)
SELECT account_id, customer_id, account_type, balance, currency, 'r' AS op, CAST(1779408000000 AS BIGINT) AS ts_ms,
       'snapshot' AS origin FROM snapshot
UNION ALL
SELECT CAST(json_extract(img, '$.account_id') AS BIGINT), CAST(json_extract(img, '$.customer_id') AS BIGINT),
       json_extract_string(img, '$.account_type'), CAST(json_extract_string(img, '$.balance') AS DECIMAL(10,2)),
       json_extract_string(img, '$.currency'), op, ts_ms, 'stream'
FROM d WHERE table_name = 'account'
