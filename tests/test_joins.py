"""Joins deal busy key values over several tasks and still find every match."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.functions import joins


def test_busy_and_missing_keys_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_TOGETHER", 100)
    key = F.when(F.col("id") < 4000, F.lit(7)).when(F.col("id") >= 6000, F.col("id"))
    rows = spark.range(10_000).withColumn("key", key.cast("bigint"))
    facts = spark.range(0, 8000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("fact"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for how in ("left", "inner"):
            found = joins.join_spread(rows, facts, "key", by="id", how=how)
            assert sorted(map(str, found.select("id", "key", "fact").collect())) == sorted(
                map(str, rows.join(facts, "key", how).select("id", "key", "fact").collect())
            )
        dealt = joins.join_spread(rows, facts, "key", by="id").groupBy(F.spark_partition_id()).count()
        assert dealt.agg(F.max("count")).first()[0] < 3000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
