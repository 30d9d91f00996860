"""Risk reports: the risk-flag summary and the failure leaderboard.

The leaderboard ranks customers by failed authentications per
authentication type and by untrusted-device flags.  Every count is by
distinct key, so a record delivered twice counts once, and ties at the cut are
broken by the smaller ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import kind, utc_day
from ledgerflow.operators.common import distinct_payments, owners
from ledgerflow.policy import DEFAULT_POLICY, Policy

UNTRUSTED_LABEL = "UNTRUSTED DEVICES"
UNTRUSTED_SEVERITY = 4


def failed_auth_attempts(payments: DataFrame, accounts: DataFrame, auth_log: DataFrame) -> DataFrame:
    """Authentication records of failed payments, with the paying customer.

    The filter is on the payment's status, not on ``success_flag``.
    """
    failed = distinct_payments(payments, "account_id", status="failed")
    auth = auth_log.select("auth_id", "tx_id", "auth_type", "success_flag").dropDuplicates(["auth_id"])
    return (
        auth.join(failed, "tx_id")
        .join(owners(accounts), "account_id")
        .select("auth_id", "tx_id", "customer_id", "auth_type", "success_flag")
    )


def untrusted_device_attempts(risk_tag: DataFrame, payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Untrusted-device flags (severity 4) with their payment and owning customer."""
    flags = (
        risk_tag.where(F.col("severity") == UNTRUSTED_SEVERITY)
        .select("risk_id", "tx_id")
        .dropDuplicates(["risk_id"])
    )
    pays = distinct_payments(payments, "account_id", "status", "amount")
    return (
        flags.join(pays, "tx_id")
        .join(owners(accounts), "account_id")
        .select("risk_id", "tx_id", "customer_id", "status", "amount")
    )


def auth_failure_counts(attempts: DataFrame) -> DataFrame:
    """Failed payments' authentication records per authentication type and customer."""
    return attempts.groupBy("auth_type", "customer_id").agg(F.count(F.lit(1)).alias("total_failures"))


def untrusted_failure_counts(attempts: DataFrame) -> DataFrame:
    """Untrusted-device flags per customer."""
    return attempts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_failures"))


def top_auth_failures(counts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ``top_k`` customers with most failures for each authentication type.

    Spark plans the rank filter as a per-partition group limit before the
    shuffle, so each task sends at most ``top_k`` rows per type.
    """
    w = Window.partitionBy("auth_type").orderBy(F.desc("total_failures"), F.asc("customer_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= policy.top_k)
        .select(
            F.col("auth_type").alias("fail_type"),
            "customer_id",
            "total_failures",
            F.col("rank").cast("int").alias("rank"),
        )
    )


def top_untrusted_customers(counts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ``top_k`` customers with most untrusted-device flags, labelled as one report group."""
    order = [F.desc("total_failures"), F.asc("customer_id")]
    top = counts.orderBy(*order).limit(policy.top_k)
    # The window runs over at most top_k rows left by the limit.
    w = Window.partitionBy(F.lit(UNTRUSTED_LABEL)).orderBy(*order)
    return top.select(
        F.lit(UNTRUSTED_LABEL).alias("fail_type"),
        "customer_id",
        "total_failures",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def failure_leaderboard(
    payments: DataFrame,
    accounts: DataFrame,
    auth_log: DataFrame,
    risk_tag: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Top customers per failed authentication type plus the top untrusted-device customers."""
    by_type = top_auth_failures(auth_failure_counts(failed_auth_attempts(payments, accounts, auth_log)), policy)
    untrusted = top_untrusted_customers(
        untrusted_failure_counts(untrusted_device_attempts(risk_tag, payments, accounts)), policy
    )
    return leaderboard_from_tops(by_type, untrusted)


def leaderboard_from_tops(by_type: DataFrame, untrusted: DataFrame) -> DataFrame:
    cols = ["fail_type", "customer_id", "total_failures"]
    return (
        by_type.select(*cols)
        .unionByName(untrusted.select(*cols))
        .orderBy("fail_type", F.desc("total_failures"), "customer_id")
    )


def risk_summary(risk_tag: DataFrame) -> DataFrame:
    """Risk flags by reason and severity, largest group first; reasons grouped as stored."""
    return (
        risk_tag.groupBy("tag_reason", "severity")
        .agg(F.count_distinct("risk_id").alias("total_failures"))
        .orderBy(F.desc("total_failures"), "tag_reason", "severity")
    )


def customer_risk_profile(
    payments: DataFrame, accounts: DataFrame, auth_log: DataFrame, risk_tag: DataFrame
) -> DataFrame:
    """One row per paying customer: payment counts, failures, flags and successful volume.

    Flags and failed authentications are first counted per payment, so each
    join carries one row per payment and the sums need no distinct count.
    Payments are then summed by account, so that only these sums, not the
    payments, go to the accounts' owners.
    """
    pays = distinct_payments(payments, "account_id", "status", "amount")
    flags = (
        risk_tag.where(F.col("severity") == UNTRUSTED_SEVERITY)
        .groupBy("tx_id")
        .agg(F.count_distinct("risk_id").alias("flags"))
    )
    fails = (
        auth_log.where(F.col("success_flag") == F.lit(False))
        .groupBy("tx_id")
        .agg(F.count_distinct("auth_id").alias("fails"))
    )
    status = F.col("status")
    by_account = (
        pays.join(flags, "tx_id", "left")
        .join(fails, "tx_id", "left")
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(status == "failed").alias("failed"),
            F.count_if(status == "pending").alias("pending"),
            F.sum("flags").alias("untrusted_flags"),
            F.sum("fails").alias("failed_auths"),
            F.sum(F.when(status == "success", F.abs("amount"))).alias("success_volume"),
        )
    )
    counts = ("payments", "failed", "pending", "untrusted_flags", "failed_auths")
    return (
        by_account.join(owners(accounts), "account_id")
        .groupBy("customer_id")
        .agg(
            *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts),
            F.coalesce(F.sum("success_volume"), F.lit(0)).cast("decimal(28,2)").alias("success_volume"),
        )
    )


def daily_payment_report(payments: DataFrame) -> DataFrame:
    """Daily payment counts and volumes by kind and status."""
    pays = distinct_payments(payments, "target_id", "amount", "status", "tx_time")
    return (
        pays.select(utc_day("tx_time").alias("day"), kind().alias("kind"), "status", "amount")
        .groupBy("day", "kind", "status")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum(F.abs("amount")).cast("decimal(28,2)").alias("volume"),
        )
    )


def customer_failure_rate_by_day(
    payments: DataFrame, accounts: DataFrame, auth_log: DataFrame, risk_tag: DataFrame
) -> DataFrame:
    """Per customer and UTC day: settled payments, failures, the failure share and its causes.

    Finds customers locked out by the device rule or by authentication.  A
    failed payment counts once, under the first cause that applies: an
    untrusted-device flag, then a failed authentication record, otherwise
    another refusal (short funds).  Pending payments are undecided and left
    out.  Causes are gathered per payment by one aggregate over the flags and
    records, so the payments are joined once, on ``tx_id``.
    """
    pays = distinct_payments(payments.where(F.col("status") != "pending"), "account_id", "status", "tx_time").join(
        owners(accounts), "account_id"
    )
    causes = (
        risk_tag.where(F.col("severity") == UNTRUSTED_SEVERITY)
        .select("tx_id", F.lit(True).alias("untrusted"), F.lit(False).alias("auth_refused"))
        .unionByName(
            auth_log.where(F.col("success_flag") == F.lit(False)).select(
                "tx_id", F.lit(False).alias("untrusted"), F.lit(True).alias("auth_refused")
            )
        )
        .groupBy("tx_id")
        .agg(F.max("untrusted").alias("untrusted"), F.max("auth_refused").alias("auth_refused"))
    )
    failed = F.col("status") == "failed"
    untrusted = failed & F.coalesce(F.col("untrusted"), F.lit(False))
    refused = failed & ~untrusted & F.coalesce(F.col("auth_refused"), F.lit(False))
    return (
        pays.join(causes, "tx_id", "left")
        .groupBy("customer_id", utc_day("tx_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("settled"),
            F.count_if(failed).alias("failed"),
            (F.count_if(failed) / F.count(F.lit(1))).cast("double").alias("failure_rate"),
            F.count_if(untrusted).alias("untrusted_device"),
            F.count_if(refused).alias("auth_failed"),
            F.count_if(failed & ~untrusted & ~refused).alias("other_failed"),
        )
    )


# Reference SQL (DuckDB, over views named after the tables) for the reports above.

FAILED_AUTH_ATTEMPTS_SQL = """
SELECT DISTINCT a.auth_id, a.tx_id, o.customer_id, a.auth_type, a.success_flag
FROM auth_log a
JOIN (SELECT DISTINCT tx_id, account_id FROM payments WHERE status = 'failed') p ON p.tx_id = a.tx_id
JOIN (SELECT DISTINCT account_id, customer_id FROM accounts) o ON o.account_id = p.account_id
"""

UNTRUSTED_DEVICE_ATTEMPTS_SQL = """
SELECT DISTINCT r.risk_id, r.tx_id, o.customer_id, p.status, p.amount
FROM risk_tag r
JOIN (SELECT DISTINCT tx_id, account_id, status, amount FROM payments) p ON p.tx_id = r.tx_id
JOIN (SELECT DISTINCT account_id, customer_id FROM accounts) o ON o.account_id = p.account_id
WHERE r.severity = 4
"""

AUTH_FAILURE_COUNTS_SQL = f"""
SELECT auth_type, customer_id, CAST(count(*) AS BIGINT) AS total_failures
FROM ({FAILED_AUTH_ATTEMPTS_SQL}) t
GROUP BY auth_type, customer_id
"""

UNTRUSTED_FAILURE_COUNTS_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS total_failures
FROM ({UNTRUSTED_DEVICE_ATTEMPTS_SQL}) t
GROUP BY customer_id
"""

TOP_AUTH_FAILURES_SQL = f"""
SELECT auth_type AS fail_type, customer_id, total_failures, CAST(rnk AS INTEGER) AS rank
FROM (
  SELECT *, row_number() OVER (PARTITION BY auth_type ORDER BY total_failures DESC, customer_id) AS rnk
  FROM ({AUTH_FAILURE_COUNTS_SQL}) c
) t
WHERE rnk <= 5
"""

TOP_UNTRUSTED_CUSTOMERS_SQL = f"""
SELECT 'UNTRUSTED DEVICES' AS fail_type, customer_id, total_failures, CAST(rnk AS INTEGER) AS rank
FROM (
  SELECT *, row_number() OVER (ORDER BY total_failures DESC, customer_id) AS rnk
  FROM ({UNTRUSTED_FAILURE_COUNTS_SQL}) c
) t
WHERE rnk <= 5
"""

FAILURE_LEADERBOARD_SQL = f"""
SELECT fail_type, customer_id, total_failures FROM ({TOP_AUTH_FAILURES_SQL}) a
UNION ALL
SELECT fail_type, customer_id, total_failures FROM ({TOP_UNTRUSTED_CUSTOMERS_SQL}) u
ORDER BY fail_type, total_failures DESC, customer_id
"""

RISK_SUMMARY_SQL = """
SELECT tag_reason, severity, CAST(count(DISTINCT risk_id) AS BIGINT) AS total_failures
FROM risk_tag
GROUP BY tag_reason, severity
ORDER BY total_failures DESC
"""

CUSTOMER_RISK_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT tx_id, account_id, status, amount FROM payments),
o AS (SELECT DISTINCT account_id, customer_id FROM accounts),
pc AS (SELECT p.*, o.customer_id FROM p JOIN o USING (account_id)),
f AS (SELECT tx_id, count(DISTINCT risk_id) AS n FROM risk_tag WHERE severity = 4 GROUP BY tx_id),
a AS (SELECT tx_id, count(DISTINCT auth_id) AS n FROM auth_log WHERE success_flag = false GROUP BY tx_id)
SELECT customer_id,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS untrusted_flags,
       CAST(coalesce(sum(a.n), 0) AS BIGINT) AS failed_auths,
       CAST(coalesce(sum(abs(amount)) FILTER (WHERE status = 'success'), 0) AS DECIMAL(28,2)) AS success_volume
FROM pc LEFT JOIN f USING (tx_id) LEFT JOIN a USING (tx_id)
GROUP BY customer_id
"""

DAILY_PAYMENT_REPORT_SQL = """
WITH p AS (SELECT DISTINCT tx_id, target_id, amount, status, tx_time FROM payments)
SELECT CAST(tx_time AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN target_id IS NOT NULL THEN 'transfer' WHEN amount < 0 THEN 'withdrawal' ELSE 'deposit' END AS kind,
       status,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(abs(amount)) AS DECIMAL(28,2)) AS volume
FROM p
GROUP BY ALL
"""

CUSTOMER_FAILURE_RATE_BY_DAY_SQL = """
WITH pays AS (SELECT DISTINCT tx_id, account_id, status, tx_time FROM payments WHERE status <> 'pending'),
own AS (SELECT DISTINCT account_id, customer_id FROM accounts),
causes AS (
  SELECT tx_id, bool_or(u) AS u, bool_or(a) AS a
  FROM (SELECT tx_id, true AS u, false AS a FROM risk_tag WHERE severity = 4
        UNION ALL
        SELECT tx_id, false, true FROM auth_log WHERE success_flag = false) c
  GROUP BY tx_id),
t AS (
  SELECT o.customer_id, CAST(p.tx_time AT TIME ZONE 'UTC' AS DATE) AS day, p.status = 'failed' AS f,
         coalesce(c.u, false) AS u, coalesce(c.a, false) AS a
  FROM pays p JOIN own o USING (account_id) LEFT JOIN causes c USING (tx_id))
SELECT customer_id, day,
       CAST(count(*) AS BIGINT) AS settled,
       CAST(count(*) FILTER (WHERE f) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE f) AS DOUBLE) / count(*) AS failure_rate,
       CAST(count(*) FILTER (WHERE f AND u) AS BIGINT) AS untrusted_device,
       CAST(count(*) FILTER (WHERE f AND NOT u AND a) AS BIGINT) AS auth_failed,
       CAST(count(*) FILTER (WHERE f AND NOT u AND NOT a) AS BIGINT) AS other_failed
FROM t
GROUP BY customer_id, day
"""
