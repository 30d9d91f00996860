"""Seeded synthesis of customers, accounts, devices and pending payments.

Every random draw is a hash of the seed, a row key and a field name, so the
output depends only on the seed and the inputs, never on partitioning or on
which executor computed a row.  Keys that must be distinct come from a
bijection of the row number, so they are distinct by construction.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.tables import fresh_ids
from ledgerflow.session import cut_lineage

# Common Vietnamese family names, middle names and given names (with diacritics).
FAMILY_NAMES = [
    "Nguyễn", "Trần", "Lê", "Phạm", "Hoàng", "Huỳnh", "Phan", "Vũ",
    "Võ", "Đặng", "Bùi", "Đỗ", "Hồ", "Ngô", "Dương", "Lý",
]
MIDDLE_NAMES = ["Văn", "Thị", "Hữu", "Đức", "Minh", "Ngọc", "Thanh", "Quang", "Gia", "Xuân"]
GIVEN_NAMES = [
    "An", "Bình", "Chi", "Dũng", "Giang", "Hà", "Hải", "Hạnh", "Hiếu", "Hoa", "Hùng", "Hương",
    "Khánh", "Lan", "Linh", "Long", "Mai", "Nam", "Nga", "Ngân", "Phong", "Phúc", "Quân", "Quỳnh",
    "Sơn", "Tâm", "Thảo", "Thắng", "Trang", "Trung", "Tú", "Tuấn", "Vy", "Yến",
]

# First octets of public unicast IPv4 space: 1 to 223, leaving out the private
# (10, 172, 192), loopback (127), link-local (169), shared (100), benchmarking
# (198) and documentation (203) blocks whole.
PUBLIC_FIRST_OCTETS = [o for o in range(1, 224) if o not in (10, 100, 127, 169, 172, 192, 198, 203)]

TWO_64 = 2**64
TWO_63 = 2**63


def draw(seed: int, key: Column, field: str) -> Column:
    """A non-negative pseudo-random bigint for (seed, key, field)."""
    return F.abs(F.xxhash64(F.lit(seed), key, F.lit(field)) % F.lit(TWO_63 - 1))


def uniform(seed: int, key: Column, field: str, n: int) -> Column:
    """A draw uniform (up to hash quality) over ``0 .. n-1``."""
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(field)), F.lit(n))


def bijective_id(seed: int, row: Column) -> Column:
    """A 64-bit key from a row number: ``(row * k + c) mod 2^64`` with ``k`` odd, as a signed bigint.

    Multiplying by an odd number modulo 2^64 is a bijection, so distinct rows
    (below 2^40) give distinct keys.
    """
    k = (0x9E3779B97F4A7C15 ^ (seed * 0x2545F4914F6CDD1D)) % (2**61) | 1
    c = (seed * 0xD1B54A32D192ED03) % TWO_64
    def d(x: int) -> Column:
        return F.lit(Decimal(x)).cast("decimal(38,0)")

    v = F.pmod(row.cast("decimal(38,0)") * d(k) + d(c), d(TWO_64))
    return F.when(v >= d(TWO_63), v - d(TWO_64)).otherwise(v).cast("bigint")


def _pick(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def gen_customers(spark: SparkSession, n: int, seed: int, now: datetime) -> DataFrame:
    """``n`` customers with Vietnamese names, phone contacts, ages 18 to 80 and 12-digit IDs."""
    if n > 10**9:
        raise ValueError("phone numbers give at most 10^9 distinct contacts")
    rows = spark.range(n).withColumnRenamed("id", "_row")
    r = F.col("_row")
    today = F.to_date(F.lit(now))
    oldest = F.date_add(F.add_months(today, -81 * 12), 1)
    youngest = F.add_months(today, -18 * 12)
    span = F.datediff(youngest, oldest) + 1
    # Phone digits: (row * 7 + c) mod 10^9 is a bijection on 0 .. 10^9 - 1 (7 is coprime to 10).
    phone = F.pmod(r * F.lit(7) + F.lit(seed % 10**9), F.lit(10**9))
    name = F.concat_ws(
        " ",
        _pick(FAMILY_NAMES, uniform(seed, r, "family", len(FAMILY_NAMES))),
        _pick(MIDDLE_NAMES, uniform(seed, r, "middle", len(MIDDLE_NAMES))),
        _pick(GIVEN_NAMES, uniform(seed, r, "given", len(GIVEN_NAMES))),
    )
    return rows.select(
        bijective_id(seed, r).alias("customer_id"),
        name.alias("full_name"),
        F.date_add(oldest, F.pmod(draw(seed, r, "birth"), span).cast("int")).alias("birth_date"),
        F.lpad(uniform(seed, r, "id_number", 10**12).cast("string"), 12, "0").alias("id_number"),
        F.concat(F.lit("0"), F.lpad(phone.cast("string"), 9, "0")).alias("contact"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )


def _expand(owners: DataFrame, seed: int, field: str, most: int) -> DataFrame:
    """Each distinct customer repeated 1 to ``most`` times, with a slot number."""
    c = F.col("customer_id")
    k = uniform(seed, c, field, most) + 1
    return (
        owners.select("customer_id")
        .where(c.isNotNull())
        .distinct()
        .select("customer_id", F.explode(F.sequence(F.lit(1), k.cast("int"))).alias("_slot"))
        .withColumn("_key", F.concat_ws(":", F.lit(field), F.col("customer_id"), F.col("_slot")))
    )


def gen_accounts(customers: DataFrame, seed: int, now: datetime) -> DataFrame:
    """One to three active savings or checking accounts per customer, balance 0 to 100,000,000 VND."""
    slots = _expand(customers, seed, "accounts", 3)
    key = F.col("_key")
    rows = slots.select(
        "_key",
        "customer_id",
        _pick(["savings", "checking"], uniform(seed, key, "type", 2)).alias("account_type"),
        F.lit("active").alias("status"),
        (uniform(seed, key, "balance", 10**10 + 1).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)").alias(
            "balance"
        ),
        F.lit(now).cast("timestamp").alias("opened_at"),
    )
    empty = rows.sparkSession.createDataFrame([], "account_id bigint")
    return fresh_ids(rows, "_key", f"account:{seed}", empty, "account_id").select(
        "account_id", "customer_id", "account_type", "status", "balance", "opened_at"
    )


def gen_devices(customers: DataFrame, seed: int, now: datetime) -> DataFrame:
    """One or two active desktop or mobile devices per customer, each with a public IPv4 address."""
    slots = _expand(customers, seed, "devices", 2)
    key = F.col("_key")
    ip = F.concat_ws(
        ".",
        _pick(PUBLIC_FIRST_OCTETS, uniform(seed, key, "ip1", len(PUBLIC_FIRST_OCTETS))).cast("string"),
        uniform(seed, key, "ip2", 256).cast("string"),
        uniform(seed, key, "ip3", 256).cast("string"),
        (uniform(seed, key, "ip4", 254) + 1).cast("string"),
    )
    rows = slots.select(
        "_key",
        "customer_id",
        _pick(["desktop", "mobile"], uniform(seed, key, "type", 2)).alias("device_type"),
        ip.alias("ip_address"),
        F.lit(True).alias("active"),
        F.lit(now).cast("timestamp").alias("first_seen"),
    )
    empty = rows.sparkSession.createDataFrame([], "device_id bigint")
    return fresh_ids(rows, "_key", f"device:{seed}", empty, "device_id").select(
        "device_id", "customer_id", "device_type", "ip_address", "active", "first_seen"
    )


def dense_index(df: DataFrame, order: Column, name: str) -> DataFrame:
    """Number the rows of ``df`` 0..n-1 in ``order`` without a single-partition window.

    Rows are range-partitioned by ``order``; each partition numbers its own
    rows and adds the row count of the partitions before it (a table with one
    row per partition).  Both come from one stored copy, since range
    boundaries are sampled anew whenever the partitioning is computed.
    """
    ranged = cut_lineage(df.withColumn("_o", order).repartitionByRange("_o").withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy("_o")) - 1)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset")
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_o", "_pid", "_local", "_offset")
    )


def gen_transactions(accounts: DataFrame, devices: DataFrame, n: int, seed: int, now: datetime) -> DataFrame:
    """``n`` pending payments over the accounts and devices of the same owners.

    About 20% deposits, 30% withdrawals and 50% transfers of 10,000 to
    15,000,000 VND.  Each payment's source is an (account, device) pair of one
    owner drawn uniformly; a transfer goes to another account and carries the
    pair's device with probability 0.8, else an id of no device.
    """
    acc = accounts.select("account_id", "customer_id").dropDuplicates(["account_id"])
    dev = devices.select("device_id", "customer_id").dropDuplicates(["device_id"])
    pairs = acc.join(dev, "customer_id").select("account_id", "device_id")
    pairs = dense_index(pairs, F.xxhash64(F.lit(seed), "account_id", "device_id"), "_pair")
    targets = dense_index(acc.select("account_id"), F.xxhash64(F.lit(seed), "account_id"), "_target")
    n_pairs = pairs.count()
    n_targets = targets.count()
    if n_pairs == 0 or n_targets < 2:
        raise ValueError("need at least one (account, device) pair and two accounts")
    spark = accounts.sparkSession
    r = F.col("_row")
    base = spark.range(n).withColumnRenamed("id", "_row").select(
        "_row",
        bijective_id(seed, r).alias("tx_id"),
        uniform(seed, r, "pair", n_pairs).alias("_pair"),
        uniform(seed, r, "target", n_targets).alias("_target"),
        uniform(seed, r, "kind", 100).alias("_kind"),
        (uniform(seed, r, "amount", 14_990_001) + 10_000).alias("_whole"),
        uniform(seed, r, "own_device", 10).alias("_own"),
        _pick(["online", "card", "cash"], uniform(seed, r, "method", 3)).alias("method"),
    )
    with_src = base.join(pairs, "_pair")
    tgt = targets.select("_target", F.col("account_id").alias("_tgt"))
    nxt = targets.select(
        ((F.col("_target") + n_targets - 1) % n_targets).alias("_target"), F.col("account_id").alias("_tgt_next")
    )
    rows = with_src.join(tgt, "_target").join(nxt, "_target")
    is_transfer = F.col("_kind") >= 50
    target = F.when(F.col("_tgt") == F.col("account_id"), F.col("_tgt_next")).otherwise(F.col("_tgt"))
    whole = F.col("_whole").cast("decimal(18,2)")
    amount = F.when(F.col("_kind") < 20, whole).when(F.col("_kind") < 50, -whole).otherwise(whole)
    rows = rows.select(
        "_row",
        "tx_id",
        "account_id",
        "device_id",
        is_transfer.alias("_transfer"),
        (F.col("_own") < 8).alias("_own_device"),
        F.when(is_transfer, target).alias("target_id"),
        amount.cast("decimal(18,2)").alias("amount"),
        "method",
    )
    foreign = rows.where(F.col("_transfer") & ~F.col("_own_device")).select(
        "_row", F.concat_ws(":", F.lit("nodevice"), F.col("_row")).alias("_key")
    )
    foreign = fresh_ids(foreign, "_key", f"nodevice:{seed}", dev.select("device_id"), "_foreign").select(
        "_row", "_foreign"
    )
    out = rows.join(foreign, "_row", "left")
    device = F.when(~F.col("_transfer"), F.lit(None).cast("bigint")).when(
        F.col("_own_device"), F.col("device_id")
    ).otherwise(F.col("_foreign"))
    return out.select(
        "tx_id",
        "account_id",
        device.alias("device_id"),
        "target_id",
        "amount",
        "method",
        F.lit("pending").alias("status"),
        F.lit(now).cast("timestamp").alias("tx_time"),
    )
