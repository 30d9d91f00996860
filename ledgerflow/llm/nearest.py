"""Nearest neighbours by inner product, through cross-polytope hashing.

Vectors are put on the unit sphere and turned by a pseudo-random rotation: three
rounds of random signs and a fast Hadamard transform.  A vector's bucket is the
signed coordinate axis that it then lies nearest to; several rotations together
give as many buckets as the table size asks for.  Each of a few such tables stores
every vector once.  A query looks into the buckets whose axes are nearest to it,
and everything found there is ranked by its exact inner product.

How many buckets a query must look into depends on the data, so it is measured:
a bounded sample of queries is answered exactly, and the search uses the
smallest number that finds the wanted share of those answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

#: Independent hash tables, and vectors that a bucket holds on average.
TABLES = 6
BUCKET = 200
#: Queries answered exactly to choose the number of buckets, and the share of their neighbours to find.
SAMPLE = 100
RECALL = 0.95
#: Bucket combinations ranked for a query, when several axes make a bucket.
RANKED = 4096
#: Rows of a bucket that meet in one task; a larger one is joined block by block.
STORED_BLOCK, QUERY_BLOCK = 4096, 16384

FOUND = "array<struct<distance:double,vec_id:bigint>>"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` doubles; a shorter vector ends in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), width))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _hadamard(rows: np.ndarray) -> np.ndarray:
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        half *= 2
    return rows / np.sqrt(size)


@dataclass(frozen=True)
class CrossPolytopes:
    """The hash tables for ``rows`` vectors of ``width`` components and at most ``longest`` length."""

    width: int
    rows: int
    longest: float
    tables: int = TABLES

    def _axes(self) -> list[int]:
        """How many rotated coordinates each hash of a table uses; half a table's buckets for one hash."""
        size = 1 << int(self.width).bit_length()  # room for one more component
        bits = max(1, round(np.log2(max(2, self.rows / BUCKET))))
        full = size.bit_length()
        return [size] * (bits // full) + ([1 << (bits % full - 1)] if bits % full else [])

    def _on_sphere(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors whose angles order stored vectors as the inner product does.

        A shorter stored vector gets what it lacks in a component that queries leave at zero.
        """
        out = np.zeros((len(vectors), 1 << int(self.width).bit_length()))
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        out[:, : self.width] = vectors / (norms if query else self.longest)
        if not query:
            out[:, self.width] = np.sqrt(np.maximum(0, 1 - (norms[:, 0] / self.longest) ** 2))
        return out

    def _scores(self, vectors: np.ndarray, query: bool) -> Iterator[tuple[int, list[np.ndarray]]]:
        """For each table, how near each vector lies to the signed axes of each of its hashes."""
        start = self._on_sphere(vectors, query)
        for table in range(self.tables):
            hashes = []
            for k, axes in enumerate(self._axes()):
                signs = np.random.default_rng((table, k)).choice([-1.0, 1.0], (3, start.shape[1]))
                turned = start
                for own in signs:
                    turned = _hadamard(turned * own)
                hashes.append(np.concatenate([turned[:, :axes], -turned[:, :axes]], axis=1))
            yield table, hashes

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each stored vector in each table."""
        out = np.zeros((len(vectors), self.tables), np.int64)
        for table, hashes in self._scores(vectors, False):
            for near in hashes:
                out[:, table] = out[:, table] * near.shape[1] + near.argmax(axis=1)
        return out * self.tables + np.arange(self.tables)

    def probes(self, vectors: np.ndarray, many: int) -> np.ndarray:
        """The ``many`` buckets to look into for each query, nearest first, in each table."""
        out = []
        for table, hashes in self._scores(vectors, True):
            ranked = int(RANKED ** (1 / len(hashes)))
            code, gap = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
            for near in hashes:
                axis = np.argsort(-near, axis=1, kind="stable")[:, :ranked]
                score = np.take_along_axis(near, axis, 1)
                code = (code[:, :, None] * near.shape[1] + axis[:, None]).reshape(len(vectors), -1)
                gap = (gap[:, :, None] + (score[:, :1] - score)[:, None] ** 2).reshape(len(vectors), -1)
            order = np.argsort(gap, axis=1, kind="stable")[:, :many]
            out.append(np.take_along_axis(code, order, 1) * self.tables + table)
        return np.stack(out, axis=1)


def _nearest(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, id, inner product) of the nearest rows; equal products go to smaller ids.

    The product that counts is summed the same way for every pair, so that equal
    vectors tie; the faster matrix product only rules out what is farther.
    """
    rough = queries @ rows.T
    if len(ids) > count:
        margin = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
        least = np.partition(rough, len(ids) - count, axis=1)[:, len(ids) - count] - margin
        who, which = np.nonzero(rough >= least[:, None])
    else:
        who, which = (x.ravel() for x in np.indices(rough.shape))
    score = (queries[who] * rows[which]).sum(axis=1)
    order = np.lexsort((ids[which], -score, who))
    who, which, score = who[order], which[order], score[order]
    first = np.searchsorted(who, who)
    kept = np.arange(len(who)) - first < count
    return who[kept], ids[which[kept]], score[kept]


def _answers(keys: np.ndarray, who: np.ndarray, ids: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    """One row for each query: its key and what was found for it."""
    offsets = np.r_[np.searchsorted(who, np.arange(len(keys))), len(who)]
    found = pa.StructArray.from_arrays([pa.array(-score), pa.array(ids)], names=["distance", "vec_id"])
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)], names=["query", "found"])


def _merged(found: DataFrame, count: int) -> DataFrame:
    """The nearest ``count`` of everything found for each query, without repetitions."""
    every = F.sort_array(F.flatten(F.collect_list("found")))
    merged = found.groupBy("query").agg(every.alias("found"))
    once = F.filter("found", lambda x, i: (i == 0) | (x["vec_id"] != F.get("found", i - 1)["vec_id"]))
    return merged.select("query", F.slice(once, 1, count).alias("found"))


def _exact(queries: np.ndarray, width: int, count: int):
    """Answers for a few queries from each part of the stored vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column(0).to_numpy()
                yield _answers(np.arange(len(queries)), *_nearest(queries, matrix(batch.column(1), width), ids, count))

    return run


def _probes_needed(items: DataFrame, queries: DataFrame, index: CrossPolytopes, count: int, recall: float) -> int:
    """How many buckets of each table a query must look into, from a sample answered exactly."""
    sample = queries.orderBy(F.xxhash64("query"), "query").limit(SAMPLE).toArrow()
    own = matrix(sample.column("embedding"), index.width)
    answers = _merged(items.mapInArrow(_exact(own, index.width, count), f"query bigint, found {FOUND}"), count)
    near = answers.select("query", F.explode("found.vec_id").alias("vec_id")).join(items, "vec_id").toArrow()
    buckets = index.buckets(matrix(near.column("embedding"), index.width))
    ranks = index.probes(own, RANKED)[near.column("query").to_numpy()] == buckets[:, :, None]
    rank = np.where(ranks.any(axis=2), ranks.argmax(axis=2), RANKED - 1).min(axis=1)
    return int(np.quantile(rank, recall, method="higher")) + 1


def _joined(width: int, count: int):
    """Answers of each bucket block: rows (bucket, part, slice, is query, id, vector), sorted by the first four."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, rows = None, [], []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)], axis=1)
            own, vectors = batch.column(4).to_numpy(), matrix(batch.column(5), width)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(keys)]):
                if low == high:
                    continue
                *here, query = keys[low].tolist()
                if here != block:
                    block, ids, rows = here, [], []
                if not query:
                    ids.append(own[low:high])
                    rows.append(vectors[low:high])
                elif ids:
                    if len(ids) > 1:
                        ids, rows = [np.concatenate(ids)], [np.concatenate(rows)]
                    for at in range(low, high, 1024):
                        part = slice(at, min(at + 1024, high))
                        yield _answers(own[part], *_nearest(vectors[part], rows[0], ids[0], count))

    return run


def _of_buckets(rows: DataFrame, key: str, hashed) -> DataFrame:
    """``rows`` (id, vector) once for each bucket that ``hashed`` gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = hashed(batch.column(1))
            offsets = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            buckets = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, buckets], names=[key, "embedding", "buckets"])

    rows = rows.select(key, "embedding")
    hashed_rows = rows.mapInArrow(run, f"{key} bigint, embedding {rows.schema['embedding'].dataType.simpleString()}, buckets array<bigint>")
    return hashed_rows.select(F.col(key).alias("id"), "embedding", F.explode("buckets").alias("bucket"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``count`` nearest other vectors of each query, by inner product in double precision.

    ``vectors`` needs ``vec_id`` (bigint, one row each) and ``embedding`` (array of
    numbers); other columns are ignored.  ``is_query`` tells which rows are
    queries; all rows are candidates.  Vectors that are null, zero or hold a null
    or non-finite component take no part, nor do rows without an id; a shorter
    vector ends in zeros.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores go to the smaller ``vec_id``.

    The search is approximate in which vectors it finds: about the share
    ``recall`` of the true neighbours.  Scores and their order are exact.

    Equal vectors are searched for once, and only the ``count`` + 1 smallest ids of
    equal vectors are stored, since no answer can hold another.
    """
    number = F.col("embedding")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = vectors.where(F.col("vec_id").isNotNull() & number.isNotNull() & finite & F.exists(number, lambda x: x != 0))
    used = used.select(F.col("vec_id").cast("bigint"), "embedding", is_query.alias("is_query"))
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    items = stored(used.withColumn("copy", copy).where(F.col("copy") <= count + 1).select("vec_id", "embedding"), "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows, width, longest = items.agg(F.count("*"), F.max(F.size("embedding")), F.max(length)).first()

    asked = used.where("is_query").select("vec_id", "embedding")
    queries = stored(asked.groupBy("embedding").agg(F.min("vec_id").alias("query")), "queries")
    index = CrossPolytopes(width or 1, rows, longest or 1.0)
    many = _probes_needed(items, queries, index, count + 1, recall) if not queries.isEmpty() else 1

    placed = _of_buckets(items, "vec_id", lambda v: index.buckets(matrix(v, index.width)))
    looking = _of_buckets(queries, "query", lambda v: index.probes(matrix(v, index.width), many).reshape(len(v), -1))
    parts = placed.groupBy("bucket").agg(F.ceil(F.count("*") / STORED_BLOCK).cast("int").alias("parts"))
    slices = looking.groupBy("bucket").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("slices"))
    blocks = stored(parts.join(slices, "bucket"), "buckets")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    placed, looking = placed.join(blocks, "bucket"), looking.join(blocks, "bucket")
    placed = placed.withColumn("part", one("parts")).withColumn("slice", every("slices")).withColumn("asks", F.lit(0))
    looking = looking.withColumn("part", every("parts")).withColumn("slice", one("slices")).withColumn("asks", F.lit(1))
    met = placed.unionByName(looking).select("bucket", "part", "slice", "asks", "id", "embedding")
    met = met.repartition("bucket", "part", "slice").sortWithinPartitions("bucket", "part", "slice", "asks")
    found = _merged(met.mapInArrow(_joined(index.width, count + 1), f"query bigint, found {FOUND}"), count + 1)

    answers = asked.join(queries, "embedding").join(found, "query")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("_own")), 1, count)
    answers = answers.select(F.col("vec_id").alias("_own"), "found").select("_own", F.posexplode(others).alias("at", "other"))
    return answers.select(
        F.col("_own").alias("query_id"), (F.col("at") + 1).alias("rank"), F.col("other.vec_id").alias("vec_id"), (-F.col("other.distance")).alias("score")
    )
