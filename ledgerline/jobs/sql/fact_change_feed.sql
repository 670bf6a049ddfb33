WITH runs AS (
  SELECT run_id, epoch_ms(run_at) AS ms, row_number() OVER (ORDER BY run_at, run_id) AS place FROM refresh_runs WHERE state = 'success'),
txn AS (
  SELECT r.run_id, r.place, t.* FROM runs r JOIN raw_transactions t ON t.ts_ms <= r.ms WHERE t.op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY r.run_id, t.transaction_id ORDER BY t.ts_ms DESC, t.seq DESC) = 1),
acct AS (
  SELECT r.run_id, a.account_id, a.customer_id FROM runs r JOIN raw_account a ON a.ts_ms <= r.ms WHERE a.op IS DISTINCT FROM 'd'
  QUALIFY row_number() OVER (PARTITION BY r.run_id, a.account_id ORDER BY a.ts_ms DESC, a.seq DESC) = 1),
fact AS (
  SELECT t.run_id, t.place, CAST(t.transaction_id AS VARCHAR) AS transaction_id, CAST(t.account_id AS VARCHAR) AS account_id,
         CAST(a.customer_id AS VARCHAR) AS customer_id, t.run_type AS transaction_type, t.amount,
         CAST(t.related_account_id AS VARCHAR) AS related_account_id, t.status, make_timestamp(t.ts_ms * 1000) AS event_time
  FROM txn t LEFT JOIN acct a ON a.run_id = t.run_id AND a.account_id = t.account_id),
compared AS (
  SELECT *, lag(place) OVER w AS earlier,
         lag({a: account_id, c: customer_id, t: transaction_type, m: amount, r: related_account_id, s: status, e: event_time}) OVER w AS old
  FROM fact WINDOW w AS (PARTITION BY transaction_id ORDER BY place))
SELECT run_id, CASE WHEN earlier IS NULL THEN 'insert' ELSE 'update' END AS change, transaction_id, account_id, customer_id,
       transaction_type, amount, related_account_id, status, event_time
FROM compared
WHERE earlier IS NULL OR old IS DISTINCT FROM {a: account_id, c: customer_id, t: transaction_type, m: amount, r: related_account_id, s: status, e: event_time}
