"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators import approx as AP
from ledgerflow.operators import rules as RU
from ledgerflow.sources.tables import read_tables

from .conftest import scale_dir


@pytest.mark.parametrize("fan_in", [1, 3, 64])
def test_heavy_hitters_bounds_with_a_hot_key(spark, fan_in):
    # Made-up keys: key 7 holds a third of all rows, the rest spread thinly.
    n = 30000
    df = spark.range(n).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 997).alias("k")).repartition(12)
    exact = Counter({r.k: r.c for r in df.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()})
    k = 50
    hh = {r.key: (r["count"], r.total) for r in AP.heavy_hitters(df, "k", k, fan_in=fan_in).collect()}
    assert all(t == n for _, t in hh.values())
    total = next(iter(hh.values()))[1]
    assert total == n
    for key, (est, _) in hh.items():
        assert exact[key] - n / (k + 1) <= est <= exact[key]
    for key, c in exact.items():
        if c > n / (k + 1):
            assert key in hh


def test_approx_top_untrusted_customers(spark):
    root = scale_dir("sf0.01")
    exact = {r.customer_id: r.total_failures for r in jobs.untrusted_failure_counts(spark, root).collect()}
    n = sum(exact.values())
    est = jobs.approx_top_untrusted_customers(spark, root).collect()
    got = {r.customer_id: r.est_failures for r in est}
    assert [r.est_failures for r in est] == sorted((r.est_failures for r in est), reverse=True)
    assert len(got) <= 20
    for c, x in exact.items():
        if x > 0.01 * n:
            assert c in got
    for c, e in got.items():
        assert abs(e - exact[c]) <= 0.001 * n
        if exact[c] < 0.005 * n:
            assert e <= 0.01 * n


def test_approx_daily_active_customers(spark):
    root = scale_dir("sf0.01")
    t = read_tables(spark, root)
    est = {r.day: r.est_customers for r in jobs.approx_daily_active_customers(spark, root).collect()}
    rows = t["payments"].select("account_id", "tx_time").join(RU.owners(t["accounts"]), "account_id")
    exact = {
        r.day: r.n
        for r in rows.groupBy(RU.utc_day("tx_time").alias("day")).agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for d, x in exact.items():
        if x < 100:
            assert est[d] == x
        else:
            assert abs(est[d] - x) <= 0.05 * x
