WITH cur_t AS (
  SELECT * FROM raw_transactions WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
postings AS (
  SELECT transaction_id, 'credit' AS leg, account_id, amount AS delta, ts_ms FROM cur_t
   WHERE run_type = 'deposit' AND account_id IS NOT NULL
  UNION ALL SELECT transaction_id, 'debit', account_id, -amount, ts_ms FROM cur_t
   WHERE run_type IN ('withdrawal', 'transfer') AND account_id IS NOT NULL
  UNION ALL SELECT transaction_id, 'credit', related_account_id, amount, ts_ms FROM cur_t
   WHERE run_type = 'transfer' AND related_account_id IS NOT NULL),
opening AS (
  SELECT account_id, balance AS opening, ts_ms FROM raw_account
  WHERE op IN ('c', 'r') AND balance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY ts_ms ASC, seq ASC) = 1),
known AS (
  SELECT a.account_id, a.currency FROM raw_account a SEMI JOIN opening o ON o.account_id = a.account_id WHERE op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY a.account_id ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1),
changes AS (SELECT k.currency, a.* FROM raw_account a JOIN known k ON k.account_id = a.account_id WHERE a.op IS DISTINCT FROM 'd'),
booked AS (SELECT k.currency, p.*, CAST(make_timestamp(p.ts_ms * 1000) AS DATE) AS day FROM postings p JOIN known k ON k.account_id = p.account_id),
days AS (SELECT currency, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM changes UNION SELECT currency, day FROM booked),
closes AS (
  SELECT d.day, d.currency, c.account_id, arg_max(coalesce(c.balance, 0), (c.ts_ms, c.seq)) AS balance
  FROM days d JOIN changes c ON c.currency IS NOT DISTINCT FROM d.currency AND CAST(make_timestamp(c.ts_ms * 1000) AS DATE) <= d.day GROUP BY ALL),
held AS (SELECT day, currency, sum(balance) AS held FROM closes GROUP BY ALL),
proof AS (
  SELECT d.day, d.currency, coalesce(h.held, 0) AS held,
    coalesce((SELECT sum(o.opening) FROM opening o JOIN known k ON k.account_id = o.account_id
              WHERE k.currency IS NOT DISTINCT FROM d.currency AND CAST(make_timestamp(o.ts_ms * 1000) AS DATE) = d.day), 0) AS opened,
    coalesce((SELECT sum(b.delta) FROM booked b WHERE b.currency IS NOT DISTINCT FROM d.currency AND b.day = d.day), 0) AS posted
  FROM days d LEFT JOIN held h ON h.day = d.day AND h.currency IS NOT DISTINCT FROM d.currency)
SELECT *, held - lag(held, 1, 0) OVER (PARTITION BY currency ORDER BY day) - opened - posted AS unexplained FROM proof
