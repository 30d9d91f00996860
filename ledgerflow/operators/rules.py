"""Per-payment rules of settlement, as set operations over whole tables.

Device trust, high value, the customer's settled daily volume, the daily
limit, band crossing and the authentication tier.  The source system ran one
query per transfer for these; here each is one join or aggregate over every
pending transfer at once.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import band_index, kind, money, utc_day
from ledgerflow.functions.scan import sum_before
from ledgerflow.operators.common import distinct_payments, owners, pending_transfers
from ledgerflow.policy import DEFAULT_POLICY, Policy

STRONG_DEFAULT = "Biometric"


def pending_transactions(payments: DataFrame) -> DataFrame:
    """The settlement queue: distinct payments whose status is exactly ``pending``."""
    return distinct_payments(payments, "account_id", "device_id", "target_id", "amount", status="pending")


def transaction_kind(payments: DataFrame) -> DataFrame:
    """Every payment classified as transfer, withdrawal or deposit."""
    return distinct_payments(payments, "target_id", "amount").select("tx_id", kind().alias("kind"))


def high_value_transfers(payments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Transfers (any status) flagged when their amount is strictly above the threshold."""
    return (
        payments.where(F.col("target_id").isNotNull())
        .select("tx_id", "amount")
        .dropDuplicates(["tx_id"])
        .withColumn("high_value", F.col("amount") > money(policy.high_value))
    )


def account_device_pairs(accounts: DataFrame, devices: DataFrame) -> DataFrame:
    """Each account paired with each device of the same owner."""
    acc = accounts.select("account_id", "customer_id").dropDuplicates(["account_id", "customer_id"])
    dev = devices.select("device_id", "customer_id").dropDuplicates(["device_id", "customer_id"])
    return acc.join(dev, "customer_id").select("account_id", "device_id", "customer_id").dropDuplicates(
        ["account_id", "device_id"]
    )


def device_owners(devices: DataFrame) -> DataFrame:
    return devices.select("device_id", F.col("customer_id").alias("device_owner")).dropDuplicates(["device_id"])


def with_trust(transfers: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``trusted``: the device belongs to the source account's owner (``customer_id``).

    A null device, an unknown device or an unknown owner is untrusted; whether
    the device is active does not matter.
    """
    return transfers.join(device_owners(devices), "device_id", "left").withColumn(
        "trusted",
        F.coalesce(
            F.col("device_id").isNotNull() & (F.col("device_owner") == F.col("customer_id")), F.lit(False)
        ),
    ).drop("device_owner")


def device_trust(payments: DataFrame, accounts: DataFrame, devices: DataFrame) -> DataFrame:
    """Whether each pending transfer's device belongs to its source account's owner."""
    transfers = pending_transfers(payments, "account_id", "device_id").join(owners(accounts), "account_id", "left")
    return with_trust(transfers, devices).select("tx_id", "account_id", "device_id", "trusted")


def day_range(day: date) -> tuple[datetime, datetime]:
    start = datetime.combine(day, time(0), tzinfo=timezone.utc)
    return start, start + timedelta(days=1)


def customer_day_transactions(payments: DataFrame, accounts: DataFrame, day: date) -> DataFrame:
    """One UTC day's payments with their owning customer.

    The day is a range on ``tx_time`` so the filter reaches the Parquet scan.
    """
    start, end = day_range(day)
    pays = (
        payments.where((F.col("tx_time") >= F.lit(start)) & (F.col("tx_time") < F.lit(end)))
        .select("tx_id", "account_id", "status", "amount")
        .dropDuplicates(["tx_id"])
    )
    return pays.join(owners(accounts), "account_id").select(
        "customer_id", "tx_id", "status", "amount", F.lit(day).alias("day")
    )


def answers(auth_responses: DataFrame) -> DataFrame:
    """One authentication answer per payment; redelivered answers are identical."""
    return auth_responses.select("tx_id", "auth_ok", "strong_method").dropDuplicates(["tx_id"])


def with_answer(transfers: DataFrame, auth_responses: DataFrame) -> DataFrame:
    """Add ``answered``, ``auth_ok`` and ``strong_method``; no answer means failed, Biometric."""
    a = answers(auth_responses).withColumn("_answered", F.lit(True))
    return (
        transfers.join(a, "tx_id", "left")
        .withColumn("answered", F.coalesce(F.col("_answered"), F.lit(False)))
        .withColumn("auth_ok", F.coalesce(F.col("auth_ok"), F.lit(False)))
        .withColumn("strong_method", F.coalesce(F.col("strong_method"), F.lit(STRONG_DEFAULT)))
        .drop("_answered")
    )


def attach_auth_outcome(payments: DataFrame, auth_responses: DataFrame) -> DataFrame:
    """Each pending transfer's authentication answer and strong method."""
    return with_answer(pending_transfers(payments), auth_responses).select(
        "tx_id", "answered", "auth_ok", "strong_method"
    )


def daily_volume(success: DataFrame) -> DataFrame:
    """Sum of ``|amount|`` per ``(customer_id, day)`` over rows that carry both columns."""
    return success.groupBy("customer_id", "day").agg(F.sum(F.abs("amount")).cast("decimal(28,2)").alias("volume"))


def successful_payments(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct successful payments with their owner and UTC day."""
    return (
        distinct_payments(payments, "account_id", "amount", "tx_time", status="success")
        .join(owners(accounts), "account_id")
        .withColumn("day", utc_day("tx_time"))
    )


def daily_customer_volume(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each customer's successful volume per UTC day: deposits, withdrawals and outgoing transfers."""
    return daily_volume(successful_payments(payments, accounts))


def owned_pending_transfers(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct pending transfers whose source account exists, with owner and UTC day."""
    return (
        pending_transfers(payments, "account_id", "amount", "tx_time")
        .join(owners(accounts), "account_id")
        .withColumn("day", utc_day("tx_time"))
    )


def daily_limit_breach(payments: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pending transfers that would lift the owner's settled volume that day above the limit."""
    vol = daily_customer_volume(payments, accounts)
    return (
        owned_pending_transfers(payments, accounts)
        .join(vol, ["customer_id", "day"])
        .where(F.col("volume") + F.col("amount") > money(policy.daily_limit))
        .select("tx_id", "customer_id", "day", "volume", "amount")
    )


def crosses_band(prior: str = "prior", amount: str = "amount", policy: Policy = DEFAULT_POLICY):
    return band_index(F.col(prior) + F.col(amount), policy.band) > band_index(prior, policy.band)


def with_prior_volume(transfers: DataFrame, volume: DataFrame) -> DataFrame:
    """Add ``prior``: the stored successful volume of the transfer's customer and day (0 if none)."""
    return transfers.join(volume, ["customer_id", "day"], "left").withColumn(
        "prior", F.coalesce(F.col("volume"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    ).drop("volume")


def band_crossing(payments: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Whether each pending transfer lifts its owner's settled daily volume into a higher band."""
    t = with_prior_volume(owned_pending_transfers(payments, accounts), daily_customer_volume(payments, accounts))
    return t.select("tx_id", "day", "prior", "amount", crosses_band(policy=policy).alias("crosses"))


def tier_columns(policy: Policy = DEFAULT_POLICY, prior: str = "prior"):
    """``(tier, auth_type)`` expressions from ``amount``, ``prior`` and ``strong_method``."""
    high = F.col("amount") > money(policy.high_value)
    over = (F.col(prior) + F.col("amount")) > money(policy.daily_limit)
    crosses = crosses_band(prior, "amount", policy)
    tier = F.when(high, 2).when(over, 3).otherwise(1).cast("smallint")
    auth_type = (
        F.when(high, F.col("strong_method"))
        .when(over & crosses, F.lit("Biometric"))
        .when(over, F.lit("OTP"))
        .otherwise(F.lit("PIN"))
    )
    return tier, auth_type


def auth_tier(
    payments: DataFrame, accounts: DataFrame, auth_responses: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Risk tier and required authentication type of each pending transfer, from stored volume."""
    t = with_prior_volume(owned_pending_transfers(payments, accounts), daily_customer_volume(payments, accounts))
    t = with_answer(t, auth_responses)
    tier, auth_type = tier_columns(policy)
    return t.select("tx_id", tier.alias("tier"), auth_type.alias("auth_type"))


def running_daily_volume(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each successful payment, its owner's successful volume earlier that UTC day.

    Rows are ordered by ``(tx_time, tx_id)``; the sum runs over range slices
    of that order, so a customer with a large share of the day's payments
    (even at one timestamp) is spread over tasks.
    """
    s = successful_payments(payments, accounts)
    out = sum_before(
        s,
        group=["customer_id", "day"],
        order=["tx_time", "tx_id"],
        value=F.abs("amount").cast("decimal(28,2)"),
        out="prior",
    )
    return out.select("tx_id", "customer_id", "day", F.col("prior").cast("decimal(28,2)").alias("prior"))


_DAY = "CAST(tx_time AT TIME ZONE 'UTC' AS DATE)"
_OWN = "(SELECT DISTINCT account_id, customer_id FROM accounts)"

PENDING_TRANSACTIONS_SQL = """
SELECT DISTINCT tx_id, account_id, device_id, target_id, amount FROM payments WHERE status = 'pending'
"""

TRANSACTION_KIND_SQL = """
SELECT DISTINCT tx_id,
       CASE WHEN target_id IS NOT NULL THEN 'transfer' WHEN amount < 0 THEN 'withdrawal' ELSE 'deposit' END AS kind
FROM payments
"""

HIGH_VALUE_TRANSFERS_SQL = """
SELECT DISTINCT tx_id, amount, amount > 10000000 AS high_value FROM payments WHERE target_id IS NOT NULL
"""

ACCOUNT_DEVICE_PAIRS_SQL = """
SELECT DISTINCT a.account_id, d.device_id, a.customer_id
FROM accounts a JOIN devices d ON a.customer_id = d.customer_id
"""

DEVICE_TRUST_SQL = f"""
WITH t AS (SELECT DISTINCT tx_id, account_id, device_id FROM payments WHERE status = 'pending' AND target_id IS NOT NULL)
SELECT t.tx_id, t.account_id, t.device_id,
       EXISTS (SELECT 1 FROM devices d JOIN {_OWN} o ON o.customer_id = d.customer_id
               WHERE d.device_id = t.device_id AND o.account_id = t.account_id) AS trusted
FROM t
"""

# Formatted with ``day`` as an ISO date.
CUSTOMER_DAY_TRANSACTIONS_SQL = f"""
SELECT DISTINCT o.customer_id, p.tx_id, p.status, p.amount, DATE '{{day}}' AS day
FROM payments p JOIN {_OWN} o USING (account_id)
WHERE {_DAY} = DATE '{{day}}'
"""

ATTACH_AUTH_OUTCOME_SQL = """
WITH t AS (SELECT DISTINCT tx_id FROM payments WHERE status = 'pending' AND target_id IS NOT NULL),
a AS (SELECT DISTINCT tx_id, auth_ok, strong_method FROM auth_responses)
SELECT t.tx_id, a.tx_id IS NOT NULL AS answered, coalesce(a.auth_ok, false) AS auth_ok,
       coalesce(a.strong_method, 'Biometric') AS strong_method
FROM t LEFT JOIN a USING (tx_id)
"""

DAILY_CUSTOMER_VOLUME_SQL = f"""
WITH s AS (SELECT DISTINCT tx_id, account_id, amount, tx_time FROM payments WHERE status = 'success')
SELECT o.customer_id, CAST(s.tx_time AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(sum(abs(s.amount)) AS DECIMAL(28,2)) AS volume
FROM s JOIN {_OWN} o USING (account_id)
GROUP BY ALL
"""

_PENDING_OWNED = f"""
(SELECT DISTINCT p.tx_id, o.customer_id, {_DAY} AS day, p.amount
 FROM payments p JOIN {_OWN} o USING (account_id)
 WHERE p.status = 'pending' AND p.target_id IS NOT NULL)
"""

DAILY_LIMIT_BREACH_SQL = f"""
SELECT t.tx_id, t.customer_id, t.day, v.volume, t.amount
FROM {_PENDING_OWNED} t JOIN ({DAILY_CUSTOMER_VOLUME_SQL}) v USING (customer_id, day)
WHERE v.volume + t.amount > 20000000
"""

BAND_CROSSING_SQL = f"""
WITH t AS (
  SELECT t.tx_id, t.day, CAST(coalesce(v.volume, 0) AS DECIMAL(28,2)) AS prior, t.amount
  FROM {_PENDING_OWNED} t LEFT JOIN ({DAILY_CUSTOMER_VOLUME_SQL}) v USING (customer_id, day))
SELECT tx_id, day, prior, amount,
       CAST(trunc((CAST(round((prior + amount) * 100) AS HUGEINT)) / 1000000000) AS BIGINT)
         > CAST(trunc(CAST(round(prior * 100) AS HUGEINT) / 1000000000) AS BIGINT) AS crosses
FROM t
"""

AUTH_TIER_SQL = f"""
WITH b AS ({BAND_CROSSING_SQL}),
a AS (SELECT DISTINCT tx_id, strong_method FROM auth_responses)
SELECT b.tx_id,
       CAST(CASE WHEN amount > 10000000 THEN 2 WHEN prior + amount > 20000000 THEN 3 ELSE 1 END AS SMALLINT) AS tier,
       CASE WHEN amount > 10000000 THEN coalesce(a.strong_method, 'Biometric')
            WHEN prior + amount > 20000000 AND crosses THEN 'Biometric'
            WHEN prior + amount > 20000000 THEN 'OTP'
            ELSE 'PIN' END AS auth_type
FROM b LEFT JOIN a USING (tx_id)
"""

RUNNING_DAILY_VOLUME_SQL = f"""
WITH s AS (
  SELECT DISTINCT p.tx_id, o.customer_id, {_DAY} AS day, p.tx_time, abs(p.amount) AS v
  FROM payments p JOIN {_OWN} o USING (account_id) WHERE p.status = 'success')
SELECT tx_id, customer_id, day,
       CAST(coalesce(sum(v) OVER (PARTITION BY customer_id, day ORDER BY tx_time, tx_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(28,2)) AS prior
FROM s
"""

UNTRUSTED_DEVICE_ALERTS_SQL = f"""
SELECT t.tx_id, t.account_id, t.device_id, o.customer_id, t.tx_time
FROM (SELECT DISTINCT tx_id, account_id, device_id, tx_time FROM payments
      WHERE status = 'pending' AND target_id IS NOT NULL) t
LEFT JOIN {_OWN} o USING (account_id)
WHERE NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = t.device_id AND d.customer_id = o.customer_id)
"""
