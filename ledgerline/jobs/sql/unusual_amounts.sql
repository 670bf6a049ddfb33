WITH cur_t AS (
  SELECT * FROM raw_transactions WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
t AS (SELECT * FROM cur_t WHERE account_id IS NOT NULL AND amount IS NOT NULL),
earlier AS (
  SELECT transaction_id, account_id, run_type AS transaction_type, amount,
         count(*) OVER w AS earlier_count, sum(amount) OVER w AS earlier_total
  FROM t WINDOW w AS (PARTITION BY account_id ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT * FROM earlier WHERE earlier_count >= 5 AND amount * earlier_count > 3 * earlier_total
