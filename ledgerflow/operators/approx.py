"""Approximate reports with stated error bounds.

* :func:`heavy_hitters` finds the most frequent keys with a mergeable
  Misra-Gries summary: each partition reduces its exact counts to at most
  ``k`` counters, and merging the summaries keeps every count an undercount
  by at most ``N / (k + 1)``.  Only ``k`` rows per partition are shuffled.
* :func:`approx_daily_active_customers` keeps a theta sketch per day,
  which is exact for small days.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import utc_day
from ledgerflow.operators.common import owners

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "key long, count long, total long"


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, keep the positives."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summaries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            counts = counts.add(pdf["key"].value_counts(), fill_value=0).astype("int64")
            counts = _reduce(counts, k)
        yield _summary_frame(counts, total)

    return summarise


def _summary_frame(counts: pd.Series, total: int) -> pd.DataFrame:
    """Counters, plus one extra row with a zero count carrying the row total."""
    return pd.DataFrame(
        {
            "key": pd.Series(list(counts.index) + [0], dtype="int64"),
            "count": pd.Series(list(counts.values) + [0], dtype="int64"),
            "total": pd.Series([0] * len(counts) + [total], dtype="int64"),
        }
    )


def _merge(k: int, final: bool):
    """Merge summaries; a final merge puts the total on every counter instead."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += int(pdf["total"].sum())
            live = pdf[pdf["count"] > 0]
            counts = counts.add(live.groupby("key")["count"].sum(), fill_value=0).astype("int64")
            counts = _reduce(counts, k)
        if not final:
            yield _summary_frame(counts, total)
            return
        yield pd.DataFrame(
            {
                "key": counts.index.astype("int64"),
                "count": counts.values.astype("int64"),
                "total": pd.Series([total] * len(counts), dtype="int64"),
            }
        )

    return merge


def heavy_hitters(keys: DataFrame, column: str, k: int, fan_in: int = 64) -> DataFrame:
    """``(key, count, total)``: Misra-Gries counts of ``column`` with ``k`` counters.

    Each ``count`` is at most the exact count and at least the exact count
    minus ``total / (k + 1)``; every key more frequent than that bound is
    present.  ``total`` is the number of rows summarised.
    """
    per_part = (
        keys.select(F.col(column).cast("bigint").alias("key"))
        .where(F.col("key").isNotNull())
        .mapInPandas(_summaries(k), SUMMARY_SCHEMA)
    )
    # Merge as a two-level tree: summaries are spread over ``fan_in`` tasks by
    # their partition, and only those ``fan_in`` merged summaries (at most
    # ``fan_in * k`` rows, whatever the data size) reach the final task.
    middle = (
        per_part.withColumn("_g", F.pmod(F.spark_partition_id(), F.lit(fan_in)))
        .repartition(fan_in, "_g")
        .drop("_g")
        .mapInPandas(_merge(k, final=False), SUMMARY_SCHEMA)
    )
    return middle.repartition(1).mapInPandas(_merge(k, final=True), SUMMARY_SCHEMA)


def approx_top_untrusted_customers(
    attempts: DataFrame, error: float = 0.001, limit: int = 20
) -> DataFrame:
    """Customers with the most untrusted-device flags, by heavy-hitter summary.

    ``attempts`` holds one row per distinct flag with its ``customer_id``.
    Estimates undercount by at most ``error`` times the number of flags.
    """
    k = int(1 / error)
    hh = heavy_hitters(attempts, "customer_id", k)
    return (
        hh.where(F.col("count") > 0)
        .orderBy(F.desc("count"), "key")
        .limit(limit)
        .select(F.col("key").alias("customer_id"), F.col("count").cast("double").alias("est_failures"))
    )


def approx_daily_active_customers(payments: DataFrame, accounts: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct paying customers per UTC day, in one pass.

    A theta sketch of ``2 ** log_entries`` entries per day is exact up to that
    many customers; beyond, its relative standard error is ``2 ** (-log_entries / 2)``.
    """
    rows = payments.select("account_id", utc_day("tx_time").alias("day")).join(owners(accounts), "account_id")
    sketch = F.theta_sketch_agg("customer_id", log_entries)
    return rows.groupBy("day").agg(F.theta_sketch_estimate(sketch).cast("double").alias("est_customers"))
