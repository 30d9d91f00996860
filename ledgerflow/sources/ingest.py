"""Loading raw extracts into the stored banking tables.

Each load reads the extract with its declared schema, checks every row
against the table's constraints, writes rejected rows with their reasons to a
quarantine folder and appends accepted rows whose key is not stored yet.  A
load is therefore idempotent: loading the same extract again appends nothing,
and a load that stopped half way can simply be rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import IPV4_PATTERN, IPV6_PATTERN, valid_ip
from ledgerflow.operators.tables import append_absent, first_per_key, split_valid, with_reasons
from ledgerflow.schemas import KEYS, TABLES
from ledgerflow.session import cut_lineage
from ledgerflow.sources.tables import path_exists


@dataclass
class Load:
    """Accepted rows (one per key) and rejected rows with a ``reasons`` array."""

    accepted: DataFrame
    rejected: DataFrame


def _one_per_key(judged: DataFrame, key: str) -> Load:
    """Keep one copy per key; a key whose valid rows differ is rejected as ``duplicate_key``.

    ``judged`` has the extract's rows with their ``reasons``.  Distinct whole rows,
    with their number of copies, come from a hash aggregate that combines copies
    map-side.  They are stored once, so accepted and rejected rows are both read from
    that one copy.  Keys of several distinct valid rows are then looked for among the
    keys alone: there are few or none, so whole rows need not meet by key.
    """
    columns = [c for c in judged.columns if c != "reasons"]
    valid = F.size("reasons") == 0
    versions = cut_lineage(judged.groupBy(*judged.columns).agg(F.count(F.lit(1)).alias("_copies")))
    passed = versions.where(valid)
    differing = cut_lineage(passed.groupBy(key).count().where("count > 1").select(key))
    if differing.isEmpty():
        # The constant filter tells the optimizer to leave out the joins.
        differing = differing.where(F.lit(False))
    clashing = passed.join(differing, key, "left_semi").withColumn("reasons", F.array(F.lit("duplicate_key")))
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))).alias("_copy")
    rejected = versions.where(~valid).unionByName(clashing).select(*columns, "reasons", copies).drop("_copy")
    return Load(passed.join(differing, key, "left_anti").select(*columns), rejected)


def validate_payments(extract: DataFrame, accounts: DataFrame) -> Load:
    """Payments passing the not-null, length, range and account constraints."""
    return _one_per_key(with_reasons(extract, "payments", {"account_id": accounts.select("account_id")}), "tx_id")


def validate_holders(extract: DataFrame) -> Load:
    """Holders with no null column; a contact shared by several holders stays with the smallest id.

    The smallest holder per contact comes from an aggregate, which combines
    map-side, so a contact shared by many rows never lands in one window.  Only
    shared contacts are stored and joined.
    """
    acc, rej = split_valid(extract, "holders")
    acc = cut_lineage(first_per_key(acc, "customer_id"))
    owner = acc.groupBy("contact").agg(F.min("customer_id").alias("_keeper"), F.count(F.lit(1)).alias("_holders"))
    judged = acc.join(cut_lineage(owner.where("_holders > 1").drop("_holders")), "contact", "left")
    keeper = F.coalesce("_keeper", "customer_id")
    taken = judged.where(F.col("customer_id") != keeper).select(
        *extract.columns, F.array(F.lit("duplicate_contact")).alias("reasons")
    )
    kept = judged.where(F.col("customer_id") == keeper).select(*extract.columns)
    return Load(kept, rej.unionByName(taken))


def validate_accounts(extract: DataFrame, holders: DataFrame) -> Load:
    """Accounts with no null column, lengths within limits and a known owner."""
    return _one_per_key(with_reasons(extract, "accounts", {"customer_id": holders.select("customer_id")}), "account_id")


def validate_devices(extract: DataFrame, holders: DataFrame) -> Load:
    """Devices with no null column, a valid IPv4 or IPv6 address and a known owner."""
    judged = with_reasons(
        extract,
        "devices",
        {"customer_id": holders.select("customer_id")},
        extra={"invalid:ip_address": F.col("ip_address").isNotNull() & ~valid_ip("ip_address")},
    )
    return _one_per_key(judged, "device_id")


def validate_auth_responses(extract: DataFrame) -> Load:
    """One authentication answer per payment; redelivered answers are identical."""
    return _one_per_key(with_reasons(extract, "auth_responses"), "tx_id")


def load(spark: SparkSession, result: Load, table: str, stored_path: str, quarantine_path: str) -> DataFrame:
    """Quarantine the rejected rows and append new accepted keys to ``stored_path``.

    Returns the rows appended by this load.  Loading the same extract again
    adds nothing to either table.
    """
    rejected = result.rejected
    if path_exists(spark, quarantine_path):
        known = spark.read.parquet(quarantine_path).select(*rejected.columns)
        rejected = cut_lineage(rejected.exceptAll(known))
    rejected.withColumn("quarantined_at", F.current_timestamp()).write.mode("append").parquet(quarantine_path)
    return append_absent(spark, result.accepted, stored_path, KEYS[table], TABLES[table])


INGEST_PAYMENTS_SQL = """
SELECT DISTINCT p.* FROM payments p
WHERE p.tx_id IS NOT NULL AND p.account_id IS NOT NULL AND p.amount IS NOT NULL AND p.method IS NOT NULL
  AND p.status IS NOT NULL AND p.tx_time IS NOT NULL AND length(p.method) <= 20 AND length(p.status) <= 10
  AND p.account_id IN (SELECT account_id FROM accounts)
"""

INGEST_HOLDERS_SQL = """
WITH ok AS (
  SELECT DISTINCT * FROM holders
  WHERE customer_id IS NOT NULL AND full_name IS NOT NULL AND birth_date IS NOT NULL AND id_number IS NOT NULL
    AND contact IS NOT NULL AND created_at IS NOT NULL)
SELECT * FROM ok WHERE customer_id = (SELECT min(customer_id) FROM ok o WHERE o.contact = ok.contact)
"""

INGEST_ACCOUNTS_SQL = """
SELECT DISTINCT a.* FROM accounts a
WHERE a.account_id IS NOT NULL AND a.customer_id IS NOT NULL AND a.account_type IS NOT NULL AND a.status IS NOT NULL
  AND a.balance IS NOT NULL AND a.opened_at IS NOT NULL AND length(a.account_type) <= 20 AND length(a.status) <= 10
  AND a.customer_id IN (SELECT customer_id FROM holders)
"""

_IPV4 = IPV4_PATTERN[2:-2]
_IPV6 = IPV6_PATTERN[2:-2]

INGEST_DEVICES_SQL = f"""
SELECT DISTINCT d.* FROM devices d
WHERE d.device_id IS NOT NULL AND d.customer_id IS NOT NULL AND d.device_type IS NOT NULL AND d.ip_address IS NOT NULL
  AND d.active IS NOT NULL AND d.first_seen IS NOT NULL AND length(d.device_type) <= 30
  AND d.customer_id IN (SELECT customer_id FROM holders)
  AND (regexp_full_match(d.ip_address, '{_IPV4}') OR regexp_full_match(d.ip_address, '{_IPV6}'))
"""

INGEST_AUTH_RESPONSES_SQL = """
SELECT DISTINCT tx_id, auth_ok, strong_method, responded_at FROM auth_responses
"""
