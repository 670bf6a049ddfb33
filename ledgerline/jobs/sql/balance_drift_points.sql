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
stored AS (SELECT account_id, balance FROM raw_account WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
tot AS (SELECT account_id, sum(delta) AS s FROM postings GROUP BY ALL),
r AS (SELECT o.account_id, o.opening, CAST(coalesce(t.s, 0) AS DECIMAL(38,2)) AS postings_total,
        CAST(o.opening + coalesce(t.s, 0) AS DECIMAL(38,2)) AS expected, st.balance AS stored
      FROM opening o JOIN stored st ON st.account_id = o.account_id LEFT JOIN tot t ON t.account_id = o.account_id),
failing AS (SELECT *, CAST(stored - expected AS DECIMAL(38,2)) AS difference FROM r WHERE stored IS NULL OR stored <> expected),
links AS (SELECT DISTINCT seq, transaction_id FROM posting_links),
kept AS (
  SELECT a.account_id, l.transaction_id, a.balance FROM raw_account a JOIN links l ON l.seq = a.seq WHERE a.op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY a.account_id, l.transaction_id ORDER BY a.ts_ms DESC NULLS LAST, a.seq DESC NULLS LAST) = 1),
posted AS (SELECT account_id, transaction_id, sum(delta) AS delta FROM postings GROUP BY ALL),
steps AS (
  SELECT coalesce(p.account_id, k.account_id) AS account_id, coalesce(p.transaction_id, k.transaction_id) AS transaction_id, p.delta, k.balance
  FROM posted p FULL JOIN kept k ON k.account_id = p.account_id AND k.transaction_id = p.transaction_id),
run AS (
  SELECT s.*, o.opening + coalesce(sum(s.delta) OVER (PARTITION BY s.account_id ORDER BY s.transaction_id), 0) AS ledger
  FROM steps s JOIN opening o ON o.account_id = s.account_id),
agreed AS (SELECT account_id, max(transaction_id) AS t FROM run WHERE ledger = balance GROUP BY ALL),
first_off AS (
  SELECT r.* FROM run r LEFT JOIN agreed g ON g.account_id = r.account_id WHERE g.t IS NULL OR r.transaction_id > g.t
  QUALIFY row_number() OVER (PARTITION BY r.account_id ORDER BY r.transaction_id) = 1)
SELECT f.account_id, o.transaction_id, o.delta, o.ledger AS ledger_balance, o.balance AS stored_balance
FROM failing f LEFT JOIN first_off o ON o.account_id = f.account_id
