WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM change_messages
  WHERE topic IN ('banking.public.customers', 'banking.public.account', 'banking.public.transactions')
    AND value IS NOT NULL),
t AS (SELECT *, TRY(decode(value)) AS txt FROM m),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM t),
f AS (
  SELECT *,
    coalesce(CASE WHEN json_type(obj, '$.payload.op') = 'VARCHAR' THEN 1 END,
             CASE WHEN json_type(obj, '$.op') = 'VARCHAR' THEN 1 END) AS has_op,
    coalesce(CASE WHEN json_type(obj, '$.payload.ts_ms') IN ('BIGINT', 'UBIGINT') THEN 1 END,
             CASE WHEN json_type(obj, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN 1 END) AS has_ts
  FROM j)
SELECT topic, "partition", "offset",
       CASE WHEN txt IS NULL THEN 'not_utf8' ELSE 'bad_json' END AS reason
FROM f WHERE txt IS NULL OR has_op IS NULL OR has_ts IS NULL
