"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import utc_day


def owners(accounts: DataFrame) -> DataFrame:
    """``(account_id, customer_id)`` once per account; repeated rows are copies."""
    return accounts.select("account_id", "customer_id").dropDuplicates(["account_id"])


def distinct_payments(payments: DataFrame, *columns: str, status: str | None = None) -> DataFrame:
    """Payments once per ``tx_id``, optionally of one status, with the chosen columns.

    The status filter is applied before the deduplication so it reaches the
    Parquet scan.
    """
    df = payments if status is None else payments.where(F.col("status") == status)
    cols = list(dict.fromkeys(("tx_id",) + columns))
    return df.select(*cols).dropDuplicates(["tx_id"])


def pending_transfers(payments: DataFrame, *columns: str) -> DataFrame:
    """Distinct pending payments that carry a target account."""
    df = payments.where((F.col("status") == "pending") & F.col("target_id").isNotNull())
    cols = list(dict.fromkeys(("tx_id",) + columns))
    return df.select(*cols).dropDuplicates(["tx_id"])


def with_day(df: DataFrame, ts: str = "tx_time", name: str = "day") -> DataFrame:
    return df.withColumn(name, utc_day(ts))
