WITH cur_t AS (
  SELECT * FROM raw_transactions WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
postings AS (
  SELECT transaction_id, 'credit' AS leg, account_id, amount AS delta FROM cur_t
   WHERE run_type = 'deposit' AND account_id IS NOT NULL
  UNION ALL SELECT transaction_id, 'debit', account_id, -amount FROM cur_t
   WHERE run_type IN ('withdrawal', 'transfer') AND account_id IS NOT NULL
  UNION ALL SELECT transaction_id, 'credit', related_account_id, amount FROM cur_t
   WHERE run_type = 'transfer' AND related_account_id IS NOT NULL),
opening AS (
  SELECT account_id, balance AS opening FROM raw_account
  WHERE op IN ('c', 'r') AND balance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms ASC, seq ASC) = 1),
balances AS (
  SELECT p.*, o.opening + coalesce(sum(delta) OVER (PARTITION BY p.account_id ORDER BY transaction_id, leg DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM postings p JOIN opening o ON o.account_id = p.account_id),
t AS (SELECT * FROM cur_t WHERE account_id IS NOT NULL),
pairs AS (
  SELECT t.transaction_id, e.ts_ms, e.amount, e.ts_ms >= t.ts_ms - 86400000 AS recent,
         e.run_type = 'transfer' AND e.related_account_id = t.related_account_id AS same_target
  FROM t JOIN t e ON e.account_id = t.account_id AND (e.ts_ms < t.ts_ms OR e.ts_ms = t.ts_ms AND e.transaction_id < t.transaction_id)),
seen AS (
  SELECT transaction_id, count(*) FILTER (WHERE recent) AS n, sum(amount) FILTER (WHERE recent) AS total, max(ts_ms) AS last_ms,
         coalesce(bool_or(same_target), false) AS known
  FROM pairs GROUP BY ALL)
SELECT t.transaction_id, t.account_id, t.run_type AS transaction_type, t.amount, coalesce(s.n, 0) AS day_count, coalesce(s.total, 0) AS day_amount,
       t.ts_ms - s.last_ms AS since_previous_ms,
       CASE WHEN t.run_type = 'transfer' AND t.related_account_id IS NOT NULL THEN NOT coalesce(s.known, false) END AS new_target,
       (SELECT arg_max(b.before, b.leg) FROM balances b WHERE b.transaction_id = t.transaction_id AND b.account_id = t.account_id) AS balance_before
FROM t LEFT JOIN seen s ON s.transaction_id = t.transaction_id
