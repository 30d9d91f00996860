"""The skew-proof running sum equals a plain window, whatever the skew."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.functions.scan import sliced, sum_before


def _plain(df):
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    return {r.id: r.before for r in df.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("before")).collect()}


@pytest.mark.parametrize("slices", [1, 5, 16])
def test_sum_before_hot_group_at_one_time(spark, slices):
    # Made-up rows: group 1 holds a third of all rows, all at the same time;
    # other groups are spread over many times; some values are negative.
    n = 6000
    df = spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).alias("g"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 97).alias("t"),
        (F.col("id") % 11 - 4).alias("v"),
    ).repartition(7)
    got = {r.id: r.before for r in sum_before(df, ["g"], ["t", "id"], F.col("v"), "before", slices).collect()}
    assert got == _plain(df)


def test_sum_before_single_row_groups(spark):
    df = spark.createDataFrame([(1, 1, 0, 5), (2, 2, 0, 7), (3, 3, 1, -2)], "id long, g long, t long, v long")
    got = {r.id: r.before for r in sum_before(df, ["g"], ["t", "id"], F.col("v"), "before", 4).collect()}
    assert got == {1: 0, 2: 0, 3: 0}


def test_slices_split_a_hot_group_at_one_time(spark):
    # Made-up rows: half of all rows share one group and one timestamp.
    n = 8000
    df = spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 40 + 2).alias("g"),
        F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 13).alias("t"),
    )
    sizes = sliced(df, ["g", "t", "id"], 16).groupBy("g", "_slice").count()
    largest = sizes.agg(F.max("count")).first()[0]
    assert largest < n / 4


def test_slices_follow_dates_timestamps_and_decimals(spark):
    # Made-up keys of every supported type; slices must follow their exact order.
    df = spark.range(3000).select(
        (F.col("id") % 3).alias("g"),
        F.date_add(F.lit("2026-10-01").cast("date"), (F.col("id") % 90).cast("int")).alias("d"),
        F.timestamp_micros(F.col("id") * 1_000_003 + 7).alias("t"),
        (F.col("id") / F.lit(100)).cast("decimal(18,2)").alias("m"),
        F.col("id"),
    )
    keys = ["g", "d", "t", "m", "id"]
    rows = sorted(sliced(df, keys, 8).collect(), key=lambda r: tuple(r[k] for k in keys))
    slices = [r["_slice"] for r in rows]
    assert slices == sorted(slices)
    assert set(slices) == set(range(8))


def test_slices_are_not_capped(spark):
    rows = sliced(spark.range(20_000), ["id"], 400)
    assert rows.select("_slice").distinct().count() > 300
