"""Exact duplicates, combined in stages that no group of copies can overload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Which document stays of each group of equal texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a
    null text counts as empty.  Texts are equal when all their characters are.
    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` of the group), ``group_size``, ``kept`` and ``text_sha256``.
    A null ``doc_id`` never stays beside another; rows that repeat a
    ``doc_id`` and its text are all marked as kept.

    Copies are first merged inside every input task, then by (digest, salt),
    then globally; each stage groups by the whole text beside its digest.  Only
    digests and ids, never texts, travel back to the single documents, with a
    second, independent digest.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), _text().alias("text"))
    rows = rows.select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts))
    salted = rows.groupBy("text_sha256", "text", salt.alias("salt")).agg(F.max("doc_id").alias("top"), F.count("*").alias("n"))
    winners = salted.groupBy("text_sha256", "text").agg(F.max("top").alias("keep_id"), F.sum("n").alias("group_size"))
    second = F.xxhash64("text").alias("second")
    keys = winners.select("text_sha256", second, "keep_id", "group_size")
    return (
        rows.select("doc_id", "text_sha256", second)
        .join(keys, ["text_sha256", "second"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest ``doc_id``.

    Keeps all columns, whatever their names.  A null text becomes an empty one,
    a null ``doc_id`` loses to any other and a repeated row leaves one.  The other
    columns travel with the text, so nothing has to be joined afterwards.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63)))
    rows = docs.select(_text().alias("text"), rank.alias("rank"), row)
    digest = F.xxhash64("text").alias("digest")
    salt = F.pmod(F.xxhash64("rank"), F.lit(salts)).alias("salt")
    best = F.max_by("row", "rank").alias("row")
    salted = rows.groupBy(digest, "text", salt).agg(best, F.max("rank").alias("rank"))
    winners = salted.groupBy("digest", "text").agg(best)
    return winners.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
