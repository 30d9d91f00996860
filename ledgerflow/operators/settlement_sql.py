"""Reference SQL (DuckDB) for settlement: a serial walk over the pending payments.

A recursive query takes one pending payment per step in ``(tx_time, tx_id)``
order and carries every account's balance (in hundredths) as a map, applying
the settlement rules literally.  It is the independent check of the
fixed-point settlement in :mod:`ledgerflow.operators.settlement`; it is
exact but serial, so it suits test-sized tables.

``SETTLED`` defines the views ``q`` (pending payments, prepared), ``walk``
(one row per step) and ``settled`` (outcomes with tiers and tags); each query
constant appends a ``SELECT``.  ``{as_of_rule}`` in ``SETTLED`` switches the
daily rule: use :func:`settled_sql`.
"""

from __future__ import annotations

from datetime import date

_SETTLED = """
WITH RECURSIVE
acc AS MATERIALIZED (SELECT row_number() OVER (ORDER BY account_id) AS idx, *
        FROM (SELECT account_id, any_value(customer_id) AS customer_id,
                     CAST(round(any_value(balance) * 100) AS BIGINT) AS bal
              FROM accounts GROUP BY account_id)),
dev AS (SELECT device_id, any_value(customer_id) AS customer_id FROM devices GROUP BY device_id),
ans AS (SELECT tx_id, any_value(auth_ok) AS auth_ok, any_value(strong_method) AS strong_method
        FROM auth_responses GROUP BY tx_id),
p AS (SELECT DISTINCT tx_id, account_id, device_id, target_id, amount, tx_time FROM payments WHERE status = 'pending'),
q AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY p.tx_time, p.tx_id) AS rn, p.*,
         CAST(round(p.amount * 100) AS BIGINT) AS c,
         CAST(p.tx_time AT TIME ZONE 'UTC' AS DATE) AS day,
         a.customer_id AS owner,
         a.idx AS src_idx,
         t.idx AS tgt_idx,
         a.account_id IS NOT NULL AS src_exists,
         t.account_id IS NOT NULL AS tgt_exists,
         CASE WHEN p.target_id IS NOT NULL THEN 'transfer' WHEN p.amount < 0 THEN 'withdrawal' ELSE 'deposit' END AS kind,
         coalesce(p.target_id IS NOT NULL AND p.device_id IS NOT NULL AND d.customer_id = a.customer_id, false) AS trusted,
         coalesce(r.auth_ok, false) AS auth_ok,
         coalesce(r.strong_method, 'Biometric') AS strong_method
  FROM p
  LEFT JOIN acc a ON a.account_id = p.account_id
  LEFT JOIN acc t ON t.account_id = p.target_id
  LEFT JOIN dev d ON d.device_id = p.device_id
  LEFT JOIN ans r ON r.tx_id = p.tx_id),
-- One step per payment.  ``bal`` lists every account's balance in hundredths, by ``acc.idx``.
-- Inner levels compute one value each, so no name can bind to a column of the step before.
walk(rn, bal, outcome, applied, credited, src_after, tgt_after) AS (
  SELECT 0, (SELECT coalesce(list(bal ORDER BY idx), []) FROM acc),
         NULL::VARCHAR, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::BIGINT
  UNION ALL
  SELECT z.rn,
         list_transform(z.old_bal, lambda v, i: CASE WHEN i = z.tgt_idx AND z.credit_ok THEN z.tgt_new
                                                     WHEN i = z.src_idx THEN z.src_new ELSE v END),
         z.res, z.src_ok, z.credit_ok,
         CASE WHEN z.tgt_idx = z.src_idx AND z.credit_ok THEN z.tgt_new ELSE z.src_new END,
         CASE WHEN z.credit_ok THEN z.tgt_new ELSE z.tgt_old END
  FROM (
    SELECT y.*, y.kind = 'transfer' AND y.res = 'success' AND coalesce(y.tgt_old + y.c >= 0, false) AS credit_ok,
           y.tgt_old + y.c AS tgt_new
    FROM (
      SELECT x.*, CASE WHEN x.tgt_idx = x.src_idx THEN x.src_new ELSE x.old_bal[x.tgt_idx] END AS tgt_old
      FROM (
        SELECT u.*, CASE WHEN u.src_ok AND (u.kind <> 'transfer' OR u.res = 'success') THEN u.src_old + u.delta
                         ELSE u.src_old END AS src_new
        FROM (
          SELECT t.*,
                 CASE WHEN t.kind = 'deposit' THEN 'success'
                      WHEN t.kind = 'withdrawal' THEN CASE WHEN t.src_ok THEN 'success' ELSE 'insufficient' END
                      WHEN NOT t.trusted THEN 'untrusted'
                      WHEN NOT t.src_ok THEN 'insufficient'
                      WHEN NOT t.auth_ok THEN 'auth_failed'
                      ELSE 'success' END AS res
          FROM (
            SELECT s.*, coalesce(s.src_old + s.delta >= 0, false) AS src_ok
            FROM (
              SELECT q.rn, q.kind, q.c, q.trusted, q.auth_ok, q.src_idx, q.tgt_idx, w.bal AS old_bal,
                     w.bal[q.src_idx] AS src_old,
                     CASE WHEN q.kind = 'transfer' THEN -q.c ELSE q.c END AS delta
              FROM walk w JOIN q ON q.rn = w.rn + 1) s) t) u) x) y) z),
stored AS (
  SELECT a.customer_id, CAST(s.tx_time AT TIME ZONE 'UTC' AS DATE) AS day, sum(abs(s.amount)) AS volume
  FROM (SELECT DISTINCT tx_id, account_id, amount, tx_time FROM payments WHERE status = 'success') s
  JOIN acc a USING (account_id) GROUP BY ALL),
steps AS (
  SELECT q.*, w.outcome, w.applied, w.credited, w.src_after, w.tgt_after,
         coalesce(st.volume, 0) + coalesce(sum(CASE WHEN w.outcome = 'success' THEN abs(q.amount) ELSE 0 END)
           OVER (PARTITION BY q.owner, q.day ORDER BY q.tx_time, q.tx_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM q JOIN walk w USING (rn)
  LEFT JOIN stored st ON st.customer_id = q.owner AND st.day = q.day),
tiered AS (
  SELECT *,
         kind = 'transfer' AND outcome IN ('success', 'auth_failed') AS reached,
         amount > 10000000 AS high,
         {as_of_rule} AND prior + amount > 20000000 AS over,
         trunc(CAST(round((prior + amount) * 100) AS DOUBLE) / 1e9) > trunc(CAST(round(prior * 100) AS DOUBLE) / 1e9) AS crosses
  FROM steps),
settled AS (
  SELECT *,
         CASE WHEN reached THEN CAST(CASE WHEN high THEN 2 WHEN over THEN 3 ELSE 1 END AS SMALLINT) END AS tier,
         CASE WHEN reached THEN CASE WHEN high THEN strong_method WHEN over AND crosses THEN 'Biometric'
                                     WHEN over THEN 'OTP' ELSE 'PIN' END END AS auth_type,
         CASE WHEN reached THEN outcome = 'success' END AS auth_success,
         CASE WHEN outcome = 'untrusted' THEN 4
              WHEN outcome = 'auth_failed' AND high THEN 2
              WHEN outcome = 'auth_failed' AND over THEN 3 END AS sev,
         CASE WHEN outcome = 'success' THEN 'success' ELSE 'failed' END AS status
  FROM tiered)
"""


def settled_sql(as_of: date | None = None) -> str:
    """The shared prefix; with ``as_of`` only that UTC date's transfers use the daily rule."""
    rule = "true" if as_of is None else f"day = DATE '{as_of.isoformat()}'"
    return _SETTLED.replace("{as_of_rule}", rule)


_OUTCOME_COLUMNS = """
SELECT tx_id, kind, outcome, status, tier, auth_type, auth_success, CAST(sev AS SMALLINT) AS tag_severity,
       CASE sev WHEN 4 THEN 'Untrusted device' WHEN 2 THEN 'High value transaction'
                WHEN 3 THEN 'Cumulative amount exceeds 20,000,000 VND' END AS tag_reason
FROM settled
"""

SETTLE_BATCH_SQL = settled_sql() + _OUTCOME_COLUMNS


def settle_as_of_sql(run_date: date) -> str:
    """Outcomes under the original daily rule, which reads only ``run_date``'s volume."""
    return settled_sql(run_date) + _OUTCOME_COLUMNS


SETTLE_DEPOSITS_SQL = settled_sql() + """
SELECT tx_id, account_id, status, applied, CAST(src_after / 100 AS DECIMAL(18,2)) AS balance_after
FROM settled WHERE kind = 'deposit'
"""

SETTLE_WITHDRAWALS_SQL = settled_sql() + """
SELECT tx_id, account_id, outcome, status, CAST(src_after / 100 AS DECIMAL(18,2)) AS balance_after
FROM settled WHERE kind = 'withdrawal'
"""

SETTLE_TRANSFERS_SQL = settled_sql() + """
SELECT tx_id, outcome, status, credited AS target_credited,
       CAST(src_after / 100 AS DECIMAL(18,2)) AS source_balance_after,
       CAST(tgt_after / 100 AS DECIMAL(18,2)) AS target_balance_after
FROM settled WHERE kind = 'transfer'
"""

CLOSING_BALANCES_SQL = settled_sql() + """
, final AS (SELECT bal FROM walk ORDER BY rn DESC LIMIT 1),
closing AS (SELECT unnest(bal) AS cents, generate_subscripts(bal, 1) AS idx FROM final)
SELECT a.account_id, CAST(a.bal / 100 AS DECIMAL(18,2)) AS opening_balance,
       CAST(c.cents / 100 AS DECIMAL(18,2)) AS closing_balance
FROM acc a JOIN closing c USING (idx)
"""

ONE_BATCH_BALANCE_CHANGES_SQL = settled_sql() + """
, final AS (SELECT bal FROM walk ORDER BY rn DESC LIMIT 1),
closing AS (SELECT unnest(bal) AS cents, generate_subscripts(bal, 1) AS idx FROM final)
SELECT CAST(0 AS BIGINT) AS batch, a.account_id, a.customer_id, CAST(c.cents / 100 AS DECIMAL(18,2)) AS balance
FROM acc a JOIN closing c USING (idx)
WHERE c.cents <> a.bal
"""

VANISHED_TRANSFER_CREDITS_SQL = settled_sql() + """
SELECT tx_id, target_id, amount, CASE WHEN NOT tgt_exists THEN 'unknown_target' ELSE 'credit_refused' END AS reason
FROM settled WHERE kind = 'transfer' AND outcome = 'success' AND NOT credited
"""

SETTLEMENT_LEDGER_SQL = settled_sql() + """
SELECT account_id, tx_id, CASE WHEN kind = 'transfer' THEN 'debit' ELSE kind END AS entry,
       CAST(CASE WHEN kind = 'transfer' THEN -amount ELSE amount END AS DECIMAL(18,2)) AS amount,
       CASE WHEN kind = 'deposit' THEN applied ELSE outcome = 'success' END AS applied,
       CAST(src_after / 100 AS DECIMAL(18,2)) AS balance_after, outcome
FROM settled WHERE src_exists AND (kind <> 'transfer' OR trusted)
UNION ALL
SELECT target_id, tx_id, 'credit', CAST(amount AS DECIMAL(18,2)), credited,
       CAST(tgt_after / 100 AS DECIMAL(18,2)), outcome
FROM settled WHERE kind = 'transfer' AND outcome = 'success' AND tgt_exists
"""

AUTH_TIER_COUNTS_SQL = settled_sql() + """
SELECT tier, auth_type, CAST(count(*) AS BIGINT) AS transfers,
       CAST(count(*) FILTER (WHERE outcome = 'auth_failed') AS BIGINT) AS failed,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum
FROM settled WHERE tier IS NOT NULL GROUP BY ALL
"""

SETTLEMENT_TOTALS_SQL = settled_sql() + """
, final AS (SELECT bal FROM walk ORDER BY rn DESC LIMIT 1),
sums AS (SELECT (SELECT sum(bal) FROM acc) AS opening, (SELECT list_sum(bal) FROM final) AS closing),
m AS (
  SELECT 'deposit_success' AS metric, count(*) FILTER (WHERE kind = 'deposit' AND outcome = 'success') AS v FROM settled
  UNION ALL SELECT 'withdrawal_success', count(*) FILTER (WHERE kind = 'withdrawal' AND outcome = 'success') FROM settled
  UNION ALL SELECT 'withdrawal_insufficient', count(*) FILTER (WHERE kind = 'withdrawal' AND outcome = 'insufficient') FROM settled
  UNION ALL SELECT 'transfer_success', count(*) FILTER (WHERE kind = 'transfer' AND outcome = 'success') FROM settled
  UNION ALL SELECT 'transfer_untrusted', count(*) FILTER (WHERE kind = 'transfer' AND outcome = 'untrusted') FROM settled
  UNION ALL SELECT 'transfer_insufficient', count(*) FILTER (WHERE kind = 'transfer' AND outcome = 'insufficient') FROM settled
  UNION ALL SELECT 'transfer_auth_failed', count(*) FILTER (WHERE kind = 'transfer' AND outcome = 'auth_failed') FROM settled
  UNION ALL SELECT 'tier1_PIN', count(*) FILTER (WHERE tier = 1 AND auth_type = 'PIN') FROM settled
  UNION ALL SELECT 'tier2_Biometric', count(*) FILTER (WHERE tier = 2 AND auth_type = 'Biometric') FROM settled
  UNION ALL SELECT 'tier2_OTP', count(*) FILTER (WHERE tier = 2 AND auth_type = 'OTP') FROM settled
  UNION ALL SELECT 'tier3_Biometric', count(*) FILTER (WHERE tier = 3 AND auth_type = 'Biometric') FROM settled
  UNION ALL SELECT 'tier3_OTP', count(*) FILTER (WHERE tier = 3 AND auth_type = 'OTP') FROM settled
  UNION ALL SELECT 'tags_severity_2', count(*) FILTER (WHERE sev = 2) FROM settled
  UNION ALL SELECT 'tags_severity_3', count(*) FILTER (WHERE sev = 3) FROM settled
  UNION ALL SELECT 'tags_severity_4', count(*) FILTER (WHERE sev = 4) FROM settled)
SELECT metric, CAST(v AS DECIMAL(38,2)) AS value FROM m
UNION ALL SELECT 'opening_balance_sum', CAST(opening / 100 AS DECIMAL(38,2)) FROM sums
UNION ALL SELECT 'closing_balance_sum', CAST(closing / 100 AS DECIMAL(38,2)) FROM sums
"""

PUBLISHED_PAYMENTS_SQL = settled_sql() + """
, pays AS (SELECT DISTINCT * FROM payments)
SELECT pays.tx_id, pays.account_id, pays.device_id, pays.target_id, pays.amount, pays.method,
       coalesce(s.status, pays.status) AS status, pays.tx_time
FROM pays LEFT JOIN settled s USING (tx_id)
"""

GUARDED_BALANCE_SQL = """
WITH RECURSIVE
acc AS MATERIALIZED (SELECT row_number() OVER (ORDER BY account_id) AS idx, *
        FROM (SELECT account_id, CAST(round(any_value(balance) * 100) AS BIGINT) AS bal FROM accounts GROUP BY account_id)),
q AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY p.tx_time, p.tx_id) AS rn, p.account_id, acc.idx, CAST(round(p.amount * 100) AS BIGINT) AS c
  FROM (SELECT DISTINCT tx_id, account_id, amount, tx_time FROM payments WHERE status = 'pending' AND target_id IS NULL) p
  JOIN acc USING (account_id)),
walk(rn, bal, ok) AS (
  SELECT 0, (SELECT coalesce(list(bal ORDER BY idx), []) FROM acc), NULL::BOOLEAN
  UNION ALL
  SELECT s.rn, CASE WHEN s.step_ok THEN list_transform(s.old_bal, lambda v, i: CASE WHEN i = s.idx THEN s.nb ELSE v END)
                    ELSE s.old_bal END, s.step_ok
  FROM (SELECT r.*, r.nb >= 0 AS step_ok
        FROM (SELECT q.rn, q.idx, w.bal AS old_bal, w.bal[q.idx] + q.c AS nb FROM walk w JOIN q ON q.rn = w.rn + 1) r) s),
final AS (SELECT bal FROM walk ORDER BY rn DESC LIMIT 1),
per AS (SELECT q.account_id, q.idx, count(*) FILTER (WHERE w.ok) AS applied, count(*) FILTER (WHERE NOT w.ok) AS skipped
        FROM q JOIN walk w USING (rn) GROUP BY q.account_id, q.idx)
SELECT per.account_id, CAST(acc.bal / 100 AS DECIMAL(18,2)) AS opening_balance,
       CAST(final.bal[per.idx] / 100 AS DECIMAL(18,2)) AS closing_balance,
       CAST(applied AS BIGINT) AS applied, CAST(skipped AS BIGINT) AS skipped
FROM per JOIN acc USING (account_id), final
"""
