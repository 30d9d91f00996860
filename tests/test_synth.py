"""Synthesis: fan-out, ranges, proportions, integrity and repeatability."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import quality as Q
from ledgerflow.operators import synth
from ledgerflow.schemas import TABLES

NOW = datetime(2026, 12, 31, tzinfo=timezone.utc)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_customers_pass_holder_checks_and_repeat(spark):
    c = synth.gen_customers(spark, 3000, 7, NOW)
    assert c.count() == 3000
    assert c.select("customer_id").distinct().count() == 3000
    assert c.select("contact").distinct().count() == 3000
    assert c.where(~F.col("contact").rlike(r"\A0[0-9]{9}\z")).count() == 0
    assert Q.dq_id_format(c).count() == 0
    ages = c.select(F.floor(F.months_between(F.lit(NOW.date()), "birth_date") / 12).alias("age"))
    lo, hi = ages.agg(F.min("age"), F.max("age")).first()
    assert 18 <= lo and hi <= 80
    assert _rows(c) == _rows(synth.gen_customers(spark, 3000, 7, NOW))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _rows(c.repartition(5)) == _rows(synth.gen_customers(spark, 3000, 7, NOW))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_accounts_devices_and_transactions(spark):
    holders = synth.gen_customers(spark, 2000, 3, NOW)
    acc = synth.gen_accounts(holders, 3, NOW)
    dev = synth.gen_devices(holders, 3, NOW)
    per = acc.groupBy("customer_id").count().groupBy("count").count().collect()
    assert {r[0] for r in per} == {1, 2, 3}
    assert acc.select("account_id").distinct().count() == acc.count()
    assert acc.where((F.col("balance") < 0) | (F.col("balance") > Decimal("100000000"))).count() == 0
    assert dev.groupBy("customer_id").count().where("count > 2").count() == 0
    first = dev.select(F.split("ip_address", r"\.")[0].cast("int").alias("o")).distinct().collect()
    assert not {r.o for r in first} & {10, 127, 169, 172, 192, 100, 198, 203}
    tables = {"holders": holders, "accounts": acc, "devices": dev}
    fk = Q.orphan_count(acc, "customer_id", holders, "customer_id", True).first().orphans
    assert fk == 0
    tx = synth.gen_transactions(acc, dev, 20000, 3, NOW)
    assert tx.count() == 20000 and tx.select("tx_id").distinct().count() == 20000
    kinds = {r.k: r.n for r in tx.groupBy(
        F.when(F.col("target_id").isNotNull(), "t").when(F.col("amount") < 0, "w").otherwise("d").alias("k")
    ).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert abs(kinds["d"] / 20000 - 0.2) < 0.01 and abs(kinds["w"] / 20000 - 0.3) < 0.01
    transfers = tx.where(F.col("target_id").isNotNull())
    assert transfers.where(F.col("target_id") == F.col("account_id")).count() == 0
    own = transfers.join(dev.select("device_id", F.col("customer_id").alias("o")), "device_id", "left").join(
        acc.select("account_id", "customer_id"), "account_id"
    )
    share = own.where(F.col("o") == F.col("customer_id")).count() / transfers.count()
    assert abs(share - 0.8) < 0.01
    assert own.where(F.col("o").isNull() & F.col("device_id").isNotNull()).count() == transfers.count() - own.where(
        F.col("o") == F.col("customer_id")
    ).count()
    amounts = tx.agg(F.min(F.abs("amount")), F.max(F.abs("amount"))).first()
    assert amounts[0] >= 10_000 and amounts[1] <= 15_000_000
    assert tx.schema == spark.createDataFrame([], TABLES["payments"]).schema or set(tx.columns) == set(TABLES["payments"].fieldNames())
    assert _rows(tx) == _rows(synth.gen_transactions(acc, dev, 20000, 3, NOW))
    assert tables
