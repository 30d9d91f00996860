"""Customers that belong together: through shared devices, or registered twice.

Both jobs link customers that share a key (a device, a citizen ID, a contact).
Each holder of a key is linked to the key's smallest holder only, so a key that
very many customers share costs one link each, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.components import connected_components
from ledgerflow.functions.expressions import valid_id_number
from ledgerflow.operators.common import owners
from ledgerflow.session import cut_lineage


def _shared(holders: DataFrame) -> DataFrame:
    """``holders`` (customer_id, key) of every key with several holders, each with the smallest as ``hub``."""
    hubs = holders.groupBy("key").agg(F.min("customer_id").alias("hub"), F.count("*").alias("_n")).where("_n > 1")
    return cut_lineage(holders.join(hubs.drop("_n"), "key"))


def _groups(shared: DataFrame, name: str, size: str) -> DataFrame:
    """(customer_id, smallest customer of the group, its size) for everyone that links reach."""
    members = connected_components(shared.select(F.col("customer_id").alias("a"), F.col("hub").alias("b")))
    sizes = members.groupBy("component").agg(F.count("*").alias(size))
    return members.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias(name), size)


def shared_device_rings(payments: DataFrame, accounts: DataFrame, devices: DataFrame) -> DataFrame:
    """Rings of customers who are connected through devices, however long the chain.

    A customer holds a device that is registered to them or that a payment from
    one of their accounts names.  Returns each customer of a ring of two or more,
    with the ring's smallest customer and size, and how many of their devices
    others hold as well.
    """
    used = payments.where("device_id IS NOT NULL").select("account_id", "device_id").distinct()
    used = used.join(owners(accounts), "account_id").select("customer_id", "device_id")
    held = devices.select("customer_id", "device_id").unionByName(used).dropna().distinct()
    shared = _shared(held.withColumnRenamed("device_id", "key"))
    own = shared.groupBy("customer_id").agg(F.count("*").alias("shared_devices"))
    return _groups(shared, "ring_id", "ring_customers").join(own, "customer_id")


def contact_key(contact: str = "contact") -> Column:
    """A contact without white space and case, with a local prefix; null if nothing is left."""
    key = F.lower(F.regexp_replace(contact, r"[\s\p{Z}]+", ""))
    key = F.regexp_replace(key, r"^\+84", "0")
    return F.when(key != "", key)


def duplicate_holders(holders: DataFrame) -> DataFrame:
    """Holders that share a valid citizen ID or a contact with another, directly or through others.

    Returns each holder of a group of two or more, with the group's smallest
    holder and size, and by which of the two keys this one matches another.
    """
    keys = F.explode(F.array(F.struct(F.lit("id").alias("kind"), F.when(valid_id_number("id_number"), F.col("id_number")).alias("value")), F.struct(F.lit("contact").alias("kind"), contact_key().alias("value"))))
    held = holders.select("customer_id", keys.alias("key")).where("key.value IS NOT NULL AND customer_id IS NOT NULL").distinct()
    shared = _shared(held)
    by = lambda kind: F.max(F.col("key.kind") == kind)
    own = shared.groupBy("customer_id").agg(by("id").alias("same_id"), by("contact").alias("same_contact"))
    return _groups(shared, "group_id", "group_size").join(own, "customer_id")


# Reference SQL (DuckDB); groups grow by one link at a time.
_WALK = """
reach(c, r) AS (
  SELECT customer_id, customer_id FROM held UNION
  SELECT h2.customer_id, r FROM reach JOIN held h1 ON h1.customer_id = c JOIN held h2 ON h2.key = h1.key),
root AS (SELECT c AS customer_id, min(r) AS root FROM reach GROUP BY c),
sized AS (SELECT *, count(*) OVER (PARTITION BY root) AS n FROM root),
many AS (SELECT key FROM held GROUP BY key HAVING count(*) > 1)
"""

SHARED_DEVICE_RINGS_SQL = f"""
WITH RECURSIVE held AS MATERIALIZED (
  SELECT customer_id, device_id AS key FROM devices WHERE customer_id IS NOT NULL AND device_id IS NOT NULL UNION
  SELECT a.customer_id, p.device_id FROM payments p JOIN accounts a USING (account_id)
  WHERE p.device_id IS NOT NULL AND a.customer_id IS NOT NULL), {_WALK}
SELECT customer_id, root AS ring_id, n AS ring_customers,
       (SELECT count(*) FROM held h WHERE h.customer_id = s.customer_id AND h.key IN (SELECT key FROM many)) AS shared_devices
FROM sized s WHERE n > 1
"""

DUPLICATE_HOLDERS_SQL = rf"""
WITH RECURSIVE held AS MATERIALIZED (
  SELECT customer_id, 'id ' || id_number AS key FROM holders WHERE regexp_full_match(id_number, '[0-9]{{12}}') UNION
  SELECT customer_id, 'contact ' || k FROM (
    SELECT customer_id, regexp_replace(lower(regexp_replace(contact, '[\s\p{{Z}}]+', '', 'g')), '^\+84', '0') AS k FROM holders)
  WHERE k <> ''), {_WALK}
SELECT customer_id, root AS group_id, n AS group_size,
       EXISTS (SELECT 1 FROM held h JOIN many USING (key) WHERE h.customer_id = s.customer_id AND key LIKE 'id %') AS same_id,
       EXISTS (SELECT 1 FROM held h JOIN many USING (key) WHERE h.customer_id = s.customer_id AND key LIKE 'contact %') AS same_contact
FROM sized s WHERE n > 1
"""
