"""Integrity reports on the payment extract: vanished credits, repeats and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import kind, utc_day


def orphan_transfer_targets(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfers (any status) whose target account does not exist.

    Only the few transfers without an account are left to deduplicate.
    """
    transfers = payments.where(F.col("target_id").isNotNull()).select(
        "tx_id", "account_id", "target_id", "amount", "status"
    )
    known = accounts.select(F.col("account_id").alias("target_id"))
    return transfers.join(known, "target_id", "left_anti").select(*transfers.columns).dropDuplicates(["tx_id"])


def duplicate_payment_deliveries(payments: DataFrame) -> DataFrame:
    """Payments delivered more than once, with the copy count and whether the copies agree.

    Copies agree when the smallest and largest whole row of the key are equal
    (nulls equal to nulls), which a bounded aggregate can decide for any
    number of copies.  Keys are counted first, from their column alone, so whole
    rows are compared only for the few payments that repeat.
    """
    repeated = payments.groupBy("tx_id").count().where(F.col("count") > 1)
    copies = payments.join(repeated.select(F.col("tx_id").alias("_key")), F.col("tx_id").eqNullSafe(F.col("_key")), "left_semi")
    whole = F.struct(*[F.col(c) for c in payments.columns])
    g = copies.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(whole).eqNullSafe(F.max(whole)).alias("identical"),
        F.min(whole).alias("_first"),
    )
    return g.select(
        "tx_id",
        F.col("copies").cast("bigint").alias("copies"),
        "identical",
        F.when(F.col("identical"), F.col("_first.status")).alias("status"),
    )


def late_payment_backlog(payments: DataFrame) -> DataFrame:
    """Pending payments older than the newest settled payment, with days late.

    The horizon is one global maximum (a single-row aggregate, combined
    map-side) joined to every pending row by broadcast.
    """
    horizon = payments.where(F.col("status") != "pending").agg(F.max("tx_time").alias("horizon"))
    pending = (
        payments.where(F.col("status") == "pending")
        .select("tx_id", "tx_time", "target_id", "amount")
        .dropDuplicates(["tx_id"])
    )
    return (
        pending.join(F.broadcast(horizon), F.col("tx_time") < F.col("horizon"))
        .select(
            "tx_id",
            "tx_time",
            kind().alias("kind"),
            F.datediff(utc_day("horizon"), utc_day("tx_time")).cast("int").alias("days_late"),
        )
    )


ORPHAN_TRANSFER_TARGETS_SQL = """
SELECT DISTINCT tx_id, account_id, target_id, amount, status FROM payments
WHERE target_id IS NOT NULL AND target_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
"""

DUPLICATE_PAYMENT_DELIVERIES_SQL = """
WITH g AS (
  SELECT tx_id, count(*) AS copies,
         count(DISTINCT (account_id, device_id, target_id, amount, method, status, tx_time)) = 1 AS identical,
         min(status) AS status
  FROM payments GROUP BY tx_id HAVING count(*) > 1)
SELECT tx_id, CAST(copies AS BIGINT) AS copies, identical, CASE WHEN identical THEN status END AS status FROM g
"""

LATE_PAYMENT_BACKLOG_SQL = """
WITH h AS (SELECT max(tx_time) AS horizon FROM payments WHERE status <> 'pending'),
p AS (SELECT DISTINCT tx_id, tx_time, target_id, amount FROM payments WHERE status = 'pending')
SELECT tx_id, tx_time,
       CASE WHEN target_id IS NOT NULL THEN 'transfer' WHEN amount < 0 THEN 'withdrawal' ELSE 'deposit' END AS kind,
       CAST(date_diff('day', CAST(tx_time AT TIME ZONE 'UTC' AS DATE), CAST(horizon AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
FROM p, h WHERE tx_time < horizon
"""
