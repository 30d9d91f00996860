"""Pick the documents that look like good text, by importance resampling.

Two generative models over hashed word and word-pair counts, one of target
texts and one of all texts, give every document the log ratio of its
probabilities.  Gumbel noise turns the largest values into a sample without
replacement whose odds follow that ratio.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import WordIds, runs

BUCKETS = 1 << 16
#: Labelled target documents that the target model is fitted on, at most.
TARGET_ROWS = 50_000

_TOKEN = re.compile(r"\w+|[^\w\s]+")


def features(text: str, ids: WordIds) -> np.ndarray:
    """Buckets of a text's words, punctuation runs and neighbouring pairs of them."""
    own = ids.of(_TOKEN.findall(text))
    return (np.concatenate([runs(own, 1), runs(own, 2)]) % np.uint64(BUCKETS)).astype(np.int64)


def fit(docs: DataFrame, target: DataFrame, rows: int = TARGET_ROWS) -> np.ndarray:
    """Log ratio of target to corpus probability for every bucket.

    ``target`` holds the ``doc_id`` of labelled good documents; at most
    ``rows`` of them, chosen by hash, are used.  The corpus model counts every
    document.
    """
    chosen = target.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(rows)
    good = {r.doc_id for r in chosen.collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, totals = WordIds(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.bincount(features(text or "", ids), minlength=BUCKETS)
                totals[0] += found
                if key in good:
                    totals[1] += found
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, totals[0][seen], totals[1][seen])], names=["bucket", "raw", "good"])

    rows_in = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sums = rows_in.mapInArrow(count, "bucket bigint, raw bigint, good bigint").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
    counts = np.ones((2, BUCKETS))
    for r in sums.collect():
        counts[:, r.bucket] += r.good, r.raw
    chance = counts / counts.sum(1, keepdims=True)
    return np.log(chance[0]) - np.log(chance[1])


def weigh(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight``, the log ratio of target to corpus probability of the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in batches:
            sums = [float(ratio[features(t or "", ids)].sum()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.float64())], names=["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, log_weight double")


def nth_largest(values: DataFrame, n: int) -> int | None:
    """The n-th largest of a column ``value`` (bigint), found digit by digit from counts."""
    prefix = None
    for shift in (32, 16, 0):
        digit = F.shiftright("value", shift)
        left = values if prefix is None else values.where(F.shiftright("value", shift + 16) == prefix)
        for r in left.groupBy(digit.alias("digit")).count().orderBy(F.desc("digit")).collect():
            if n <= r["count"]:
                prefix = r.digit
                break
            n -= r["count"]
        else:
            return None
    return prefix


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 1, rows: int = TARGET_ROWS) -> DataFrame:
    """Weigh all documents and draw ``share`` of them, by their weight.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` the ``doc_id`` of known
    good documents; other columns are ignored.  Returns ``doc_id``,
    ``log_weight`` and ``kept``, one row per input row.  The draw depends only
    on the seed and the data.  A text without words has weight 0; rows that tie
    with the last one drawn are drawn too.  With a share of 0 nothing is drawn,
    else at least one row is.
    """
    weights = weigh(docs, fit(docs, target, rows))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    value = F.round((F.col("log_weight") - F.log(-F.log(chance))) * 1e6).cast("bigint")
    scored = stored(weights.withColumn("value", value), "weights")
    total = scored.count()
    least = nth_largest(scored, max(1, round(total * share))) if total and share else None
    return scored.select("doc_id", "log_weight", F.coalesce(F.col("value") >= F.lit(least).cast("bigint"), F.lit(False)).alias("kept"))
