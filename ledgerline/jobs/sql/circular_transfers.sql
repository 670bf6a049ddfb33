WITH t AS (
  SELECT transaction_id AS id, account_id AS source, related_account_id AS target, amount FROM (
    SELECT * FROM raw_transactions WHERE op IS DISTINCT FROM 'd'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1)
  WHERE run_type = 'transfer' AND account_id <> related_account_id),
loops AS (
  SELECT c.id AS closing_id, f.source AS account_id, f.id AS first_id, c.id AS second_id,
         f.amount AS first_amount, c.amount AS closing_amount
  FROM t f JOIN t c ON c.source = f.target AND c.target = f.source AND c.id > f.id
  UNION ALL
  SELECT c.id, f.source, f.id, s.id, f.amount, c.amount
  FROM t f JOIN t s ON s.source = f.target AND s.id > f.id AND s.target <> f.source
       JOIN t c ON c.source = s.target AND c.target = f.source AND c.id > s.id)
SELECT * FROM loops
QUALIFY row_number() OVER (PARTITION BY closing_id ORDER BY first_id DESC, second_id DESC) = 1
