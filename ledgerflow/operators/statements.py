"""What accounts and auditors are told about settled payments."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import utc_day
from ledgerflow.functions.joins import join_spread
from ledgerflow.operators.common import distinct_payments, owners
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schemas import VOLUME


def monthly_account_statements(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opening balance, money in, money out and closing balance of every account and month (UTC).

    The months run from that of the first to that of the last successful
    payment, without gaps.  The stored balance closes the last month; earlier
    ones follow backwards.  Entries are summed by account and month before
    anything is ordered, so a busy account is as short as any other.
    """
    paid = distinct_payments(payments, "account_id", "target_id", "amount", "tx_time", status="success")
    entry = lambda account, amount: F.struct(F.col(account).alias("account_id"), amount.cast(VOLUME).alias("amount"))
    amount = F.col("amount")
    both = F.array(entry("account_id", -amount), entry("target_id", amount))
    entries = F.when(F.col("target_id").isNull(), F.array(entry("account_id", amount))).otherwise(both)
    month = F.trunc(utc_day("tx_time"), "month").alias("month")
    moved = paid.select(month, F.explode(entries).alias("e")).groupBy("e.account_id", "month").agg(
        F.sum(F.greatest("e.amount", F.lit(0).cast(VOLUME))).cast(VOLUME).alias("credits"),
        F.sum(F.greatest(-F.col("e.amount"), F.lit(0).cast(VOLUME))).cast(VOLUME).alias("debits"),
    )
    span = paid.agg(F.min("tx_time").alias("first"), F.max("tx_time").alias("last")).where("first IS NOT NULL")
    first, last = (F.trunc(utc_day(c), "month") for c in ("first", "last"))
    months = span.select(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")).alias("months"))
    every = accounts.select("account_id", "balance").dropDuplicates(["account_id"]).crossJoin(F.broadcast(months))
    rows = every.select("account_id", "balance", F.explode("months").alias("month")).join(moved, ["account_id", "month"], "left")
    rows = rows.fillna(0, ["credits", "debits"])
    later = Window.partitionBy("account_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("credits") - F.col("debits")
    closing = (F.col("balance") - F.coalesce(F.sum(net).over(later), F.lit(0))).cast(VOLUME)
    rows = rows.withColumn("closing_balance", closing)
    opening = (F.col("closing_balance") - net).cast(VOLUME).alias("opening_balance")
    return rows.select("account_id", "month", opening, F.col("credits").cast(VOLUME), F.col("debits").cast(VOLUME), "closing_balance")


def reconcile_settlement(
    payments: DataFrame, accounts: DataFrame, devices: DataFrame, auth_log: DataFrame, risk_tag: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Every way in which a payment, its authentication records and its risk flags disagree.

    Counted records and flags join the payments, which gives one row of facts for
    each payment; each issue is a condition over them.  Only settled transfers, and
    payments that already show an issue, go on to the accounts and devices that
    decide on trust.
    """
    paid = distinct_payments(payments, "account_id", "device_id", "target_id", "amount", "status")
    paid = paid.withColumns({"paid": F.lit(True), "transfer": F.col("target_id").isNotNull()}).drop("target_id")
    records = auth_log.select("tx_id", "auth_id", "success_flag").distinct().withColumn("record", F.lit(True))
    flags = risk_tag.select("tx_id", "risk_id", "severity").distinct().withColumn("flag", F.lit(True))
    noted = records.unionByName(flags, allowMissingColumns=True).groupBy("tx_id").agg(
        F.count("record").alias("records"),
        F.count_if(F.col("success_flag")).alias("passed"),
        F.count_if(~F.col("success_flag")).alias("refused"),
        F.count("flag").alias("flags"),
        *(F.count_if(F.col("severity") == n).alias(f"severity_{n}") for n in (2, 4)),
    )
    counts = noted.columns[1:]
    # A join never matches missing ids, so the one payment and the one count without an id meet apart.
    missing = F.col("tx_id").isNull()
    known = paid.where(~missing).join(noted.where(~missing), "tx_id", "full").unionByName(
        paid.where(missing).join(noted.where(missing).drop("tx_id"), F.lit(True), "full")
    ).fillna(0, counts)
    success, failed = F.col("status") == "success", F.col("status") == "failed"
    settled = (success | failed) & F.col("transfer")
    trusted, recorded, flagged = F.col("trusted"), F.col("records") > 0, F.col("flags") > 0
    agreeing = F.when(success, F.col("passed")).otherwise(F.col("refused"))
    unflagged = (~trusted & (F.col("severity_4") == 0)) | (trusted & recorded & (F.col("amount") > policy.high_value) & (F.col("severity_2") == 0))
    without_trust = {
        "no_payment": F.col("paid").isNull(),
        "not_due": F.col("paid") & ~settled & (recorded | flagged),
        "failed_deposit": failed & ~F.col("transfer") & (F.col("amount") >= 0),
    }
    issues = without_trust | {
        "untrusted_success": settled & success & ~trusted,
        "untrusted_auth": settled & ~trusted & recorded,
        "missing_auth": settled & success & ~recorded,
        "repeated_auth": settled & (F.col("records") > 1),
        "wrong_auth": settled & (agreeing < F.col("records")),
        "needless_tag": settled & success & flagged,
        "missing_tag": settled & failed & unflagged,
    }
    found = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in issues.items())))
    known = known.where(reduce(or_, without_trust.values(), settled))
    known = known.withColumns({c: F.when(settled, F.col(c)) for c in ("account_id", "device_id")})
    transfers = payments.where((success | failed) & F.col("target_id").isNotNull())
    registered = devices.select("device_id", F.col("customer_id").alias("_holder")).dropDuplicates(["device_id"])
    known = join_spread(known, owners(accounts), "account_id", by="tx_id", counted=transfers).drop("account_id")
    known = join_spread(known, registered, "device_id", by="tx_id", counted=transfers)
    known = known.withColumn("trusted", F.coalesce(F.col("_holder") == F.col("customer_id"), F.lit(False)))
    return known.select("tx_id", F.explode(found).alias("issue"), "status")


# Reference SQL (DuckDB).
MONTHLY_ACCOUNT_STATEMENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments WHERE status = 'success'),
e AS (
  SELECT account_id, CAST(date_trunc('month', tx_time AT TIME ZONE 'UTC') AS DATE) AS month,
         CASE WHEN target_id IS NULL THEN amount ELSE -amount END AS v FROM p
  UNION ALL
  SELECT target_id, CAST(date_trunc('month', tx_time AT TIME ZONE 'UTC') AS DATE), amount FROM p WHERE target_id IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM e), (SELECT max(month) FROM e), INTERVAL 1 MONTH)) AS DATE) AS month),
a AS (SELECT DISTINCT account_id, balance FROM accounts)
SELECT a.account_id, m.month,
       CAST(a.balance - coalesce((SELECT sum(v) FROM e WHERE e.account_id = a.account_id AND e.month >= m.month), 0) AS DECIMAL(28,2)) AS opening_balance,
       CAST(coalesce((SELECT sum(v) FROM e WHERE e.account_id = a.account_id AND e.month = m.month AND v > 0), 0) AS DECIMAL(28,2)) AS credits,
       CAST(coalesce((SELECT -sum(v) FROM e WHERE e.account_id = a.account_id AND e.month = m.month AND v < 0), 0) AS DECIMAL(28,2)) AS debits,
       CAST(a.balance - coalesce((SELECT sum(v) FROM e WHERE e.account_id = a.account_id AND e.month > m.month), 0) AS DECIMAL(28,2)) AS closing_balance
FROM a CROSS JOIN m
"""

RECONCILE_SETTLEMENT_SQL = """
WITH l AS (SELECT DISTINCT auth_id, tx_id, success_flag FROM auth_log),
k AS (SELECT DISTINCT risk_id, tx_id, severity FROM risk_tag),
p AS (
  SELECT DISTINCT p.tx_id, p.status, p.target_id, p.amount,
         EXISTS (SELECT 1 FROM accounts a JOIN devices d USING (customer_id)
                 WHERE a.account_id = p.account_id AND d.device_id = p.device_id) AS trusted,
         p.tx_id IN (SELECT tx_id FROM l) AS auth, p.tx_id IN (SELECT tx_id FROM k) AS tag
  FROM payments p),
s AS (SELECT * FROM p WHERE status IN ('success', 'failed') AND target_id IS NOT NULL)
SELECT tx_id, 'no_payment' AS issue, NULL AS status
FROM (SELECT tx_id FROM l UNION SELECT tx_id FROM k) WHERE tx_id NOT IN (SELECT tx_id FROM p)
UNION ALL SELECT tx_id, 'not_due', status FROM p WHERE (auth OR tag) AND tx_id NOT IN (SELECT tx_id FROM s)
UNION ALL SELECT tx_id, 'failed_deposit', status FROM p WHERE status = 'failed' AND target_id IS NULL AND amount >= 0
UNION ALL SELECT tx_id, 'untrusted_success', status FROM s WHERE status = 'success' AND NOT trusted
UNION ALL SELECT tx_id, 'untrusted_auth', status FROM s WHERE auth AND NOT trusted
UNION ALL SELECT tx_id, 'missing_auth', status FROM s WHERE status = 'success' AND NOT auth
UNION ALL SELECT tx_id, 'repeated_auth', status FROM s WHERE (SELECT count(*) FROM l WHERE l.tx_id = s.tx_id) > 1
UNION ALL SELECT tx_id, 'wrong_auth', status FROM s
  WHERE EXISTS (SELECT 1 FROM l WHERE l.tx_id = s.tx_id AND l.success_flag IS DISTINCT FROM (s.status = 'success'))
UNION ALL SELECT tx_id, 'needless_tag', status FROM s WHERE status = 'success' AND tag
UNION ALL SELECT tx_id, 'missing_tag', status FROM s WHERE status = 'failed' AND (
  NOT trusted AND NOT EXISTS (SELECT 1 FROM k WHERE k.tx_id = s.tx_id AND severity = 4)
  OR trusted AND auth AND amount > 10000000 AND NOT EXISTS (SELECT 1 FROM k WHERE k.tx_id = s.tx_id AND severity = 2))
"""
