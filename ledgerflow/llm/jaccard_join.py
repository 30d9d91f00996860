"""Near-duplicate documents: exact Jaccard join of word n-gram sets.

Every n-gram set is a point: its n-grams are hashed into groups and the group
counts are the coordinates.  Two sets share at most the sum of the
coordinate-wise minima, which bounds their similarity without looking at the
n-grams.  Points are compared through an R-tree over the counts, and only the
pairs that the bound lets through are verified on the n-grams themselves.

To keep that linear over many machines, points first meet in *cells*.  Linked
sets differ in few n-grams; dealt into more groups than that, at least one
group is the same in both.  A cell is one group's exact content, so linked
points always meet in one, and a phrase that many texts share does not make a
large cell by itself.

N-grams are cheaper to take from the text again than to store: what is written
and shuffled are the cells, counts of about a quarter of a byte for each
n-gram, and the n-gram sets of the few pairs left at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.components import connected_components
from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import WordIds, mix, runs, text_rows

#: Coordinates of a point: this many, and one more for each so many n-grams.
GROUPS, PER_GROUP = 384, 4
#: Points in a leaf of the tree.
LEAF = 32
#: Points of one cell that one tree holds; a larger cell is joined block by block.
BLOCK = 4096
#: Two groups at least agree, so that an empty one does not count for a cell.
SPARE = 2
#: The lowest bits of a cell's id tell its level.
LEVEL_BITS = 7
#: A point brings so many of its earlier cells along, to tell which pairs have met before.
EARLIER = 8
#: Stands for no cell: no level is that high.
NO_CELL = -1
#: Sets that a task remembers, to emit the cells of equal ones once.
REMEMBERED_SETS = 1_000_000

PROFILE = "doc_id bigint, n_shingles bigint, set_key binary, counts array<struct<level:int,counts:binary>>"
COUNTS = pa.list_(pa.struct([("level", pa.int32()), ("counts", pa.binary())]))


def shingles(words: list[bytes], ids: WordIds, length: int) -> np.ndarray:
    """Sorted distinct ids of the word n-grams; a shorter text is one n-gram as a whole."""
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < length:
        return runs(ids.of(words), len(words)) + np.uint64(len(words))
    return np.unique(runs(ids.of(words), length))


class Cells:
    """The cells in which a set meets every set that it may link with."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self.spread = (1 - threshold) / threshold  # differing n-grams for each one of the smaller set
        self.bounds = [1]

    def level(self, size: int) -> int:
        """Sets are dealt by the size of the smaller one, in levels a quarter apart."""
        while self.bounds[-1] <= size:
            self.bounds.append(self.bounds[-1] * 5 // 4 + 1)
        return int(np.searchsorted(self.bounds, size, side="right")) - 1

    def levels(self, size: int) -> range:
        """The levels of all sets that one of ``size`` may link with and that are no larger."""
        return range(self.level(-int(-size * self.threshold // 1)), self.level(size) + 1)

    def counts(self, found: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """The coordinates of a set on each of its levels, a byte each.

        Should a count not fit a byte, all become the largest, which rules out nothing.
        """
        for level in self.levels(len(found)):
            groups = GROUPS + self.bounds[level] // PER_GROUP
            many = np.bincount((found % np.uint64(groups)).astype(np.int64), minlength=groups)
            yield level, (many if many.max() < 256 else np.full(groups, 255)).astype(np.uint8).tobytes()

    def of(self, found: np.ndarray) -> np.ndarray:
        out = []
        for level in self.levels(len(found)):
            differing = int((self.bounds[level + 1] - 1) * self.spread)
            if not differing:
                continue  # only equal sets link here, and those are one point
            groups = differing + SPARE
            group = (mix(found + np.uint64(level)) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            kept, start = np.unique(group[order], return_index=True)
            content = np.add.reduceat(mix(found)[order], start)
            place, low = np.uint64(level << 32), np.uint64((1 << LEVEL_BITS) - 1)
            named = lambda cells: (cells & ~low) | np.uint64(level)
            out.append(named(mix(content + mix(kept.astype(np.uint64) + place))))
            if groups - len(kept) >= SPARE:
                empty = np.setdiff1d(np.arange(groups), kept).astype(np.uint64)
                out.append(named(mix(mix(empty + place) + np.uint64(1))))
        return np.concatenate(out) if out else found[:0]


def _profiles(length: int, threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, cells = WordIds(), Cells(threshold)
        for keys, texts in text_rows(batches):
            rows = []
            for key, text in zip(keys, texts):
                found = shingles(text.lower().split(), ids, length)
                counts = [{"level": level, "counts": own} for level, own in cells.counts(found)] if len(found) else []
                rows.append((key, len(found), xxhash.xxh3_128_digest(found.tobytes()), counts))
            key, size, name, counts = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), pa.array(size, pa.int64()), pa.array(name, pa.binary()), pa.array(counts, COUNTS)],
                names=["doc_id", "n_shingles", "set_key", "counts"],
            )

    return run


def _met(length: int, threshold: Fraction):
    """(cell, point) for every cell of every set; of equal sets that a task reads, mostly only the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, cells, seen = WordIds(), Cells(threshold), set()
        for keys, texts in text_rows(batches):
            own, points = [np.empty(0, np.uint64)], []
            for key, text in zip(keys, texts):
                found = shingles(text.lower().split(), ids, length)
                name = xxhash.xxh3_128_intdigest(found.tobytes())
                if key is None or not len(found) or name in seen:
                    continue
                if len(seen) >= REMEMBERED_SETS:
                    seen.clear()
                seen.add(name)
                own.append(cells.of(found))
                points.append(key)
            many = np.repeat(np.array(points, np.int64), [len(x) for x in own[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own).view(np.int64)), pa.array(many)], names=["cell", "point"])

    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for keys, texts in text_rows(batches):
            found = [shingles(t.lower().split(), ids, length).view(np.int64) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["point", "shingles"])

    return run


def _share(threshold: Fraction) -> float:
    """The part of both sizes together that linked sets share at least."""
    return float(threshold / (1 + threshold)) - 1e-12


def _possible(threshold: Fraction):
    """The pairs that the bound lets through, of rows (a, b, size and counts of a, size and counts of b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8) for i in (3, 5)]
            widths = np.array([len(x) for x in batch.column(3).to_pylist()])
            shared = np.add.reduceat(np.minimum(*own), np.cumsum(widths) - widths, dtype=np.int64)
            sizes = batch.column(2).to_numpy() + batch.column(4).to_numpy()
            yield batch.select([0, 1]).filter(pa.array(shared >= _share(threshold) * sizes))

    return run


class CountTree:
    """An R-tree, packed from the top, over count vectors; finds pairs by summed minima."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        leaves, todo = [], [np.arange(len(counts))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            own = counts[rows]
            axis = int(np.argmax(own.max(0) - own.min(0)))
            rows = rows[np.argsort(own[:, axis], kind="stable")]
            todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        self.counts, self.sizes, self.leaves = counts, sizes, leaves
        self.high = np.array([counts[x].max(0) for x in leaves])
        self.least = np.array([sizes[x].min() for x in leaves])

    def pairs(self, threshold: Fraction) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows whose shared n-grams could reach the threshold."""
        share, sizes = _share(threshold), self.sizes
        for k, rows in enumerate(self.leaves):
            most = np.minimum(self.high[k], self.high[k:]).sum(1)
            for other in np.flatnonzero(most >= share * (self.least[k] + self.least[k:])) + k:
                more = self.leaves[other]
                shared = np.minimum(self.counts[rows][:, None], self.counts[more][None]).sum(2)
                i, j = np.nonzero(shared >= share * (sizes[rows][:, None] + sizes[more][None]))
                i, j = rows[i], more[j]
                yield (i[i < j], j[i < j]) if other == k else (i, j)


def _tree_join(threshold: Fraction):
    """Candidate pairs of each cell block: rows (cell, low, high, block, component, point, size, counts, earlier), sorted by the first three.

    Similar sets meet in many cells.  A pair that also meets in one of the
    ``earlier`` cells of both is left to that cell; the first one always reports it.
    """

    def joined(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        low, high, block, component, point, size = (np.array([r[i] for r in rows], np.int64) for i in range(1, 7))
        counts = np.frombuffer(b"".join(r[7] for r in rows), np.uint8).reshape(len(rows), -1)
        earlier = np.array([r[8] + [NO_CELL] * (EARLIER - len(r[8])) for r in rows], np.int64)
        found = []
        for a, b in CountTree(counts, size).pairs(threshold):
            keep = (component[a] != component[b]) & ((low[a] == high[a]) | (block[a] != block[b]))
            a, b = a[keep], b[keep]
            met = (earlier[a][:, :, None] == earlier[b][:, None]) & (earlier[a] != NO_CELL)[:, :, None]
            new = ~met.any((1, 2))
            if new.any():
                found.append((a[new], b[new]))
        if not found:
            return point[:0], point[:0]
        a, b = (point[np.concatenate(x)] for x in zip(*found))
        return np.minimum(a, b), np.maximum(a, b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in joined(rows)], names=["a", "b"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and rows[-1][:3] != row[:3]:
                    yield out()
                    rows = []
                rows.append(row)
        if rows:
            yield out()

    return run


def _links(pairs: DataFrame, rows: DataFrame, length: int, threshold: Fraction) -> DataFrame:
    """The pairs whose n-gram sets reach the threshold."""
    pairs = stored(pairs, "pairs")
    met = pairs.select(F.col("a").alias("point")).union(pairs.select("b")).distinct()
    texts = rows.join(met, rows.doc_id == met.point, "left_semi")
    sets = stored(texts.mapInArrow(_sets(length), "point bigint, shingles array<bigint>").dropDuplicates(["point"]), "sets")
    left = sets.select(F.col("point").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("point").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    sized = pairs.join(right, "b").join(left, "a").select("a", "b", shared.alias("s"), (F.size("_a") + F.size("_b")).alias("t"))
    linked = sized.where(F.col("s") * threshold.denominator >= (F.col("t") - F.col("s")) * threshold.numerator)
    return stored(linked.select("a", "b"), "links")


def _store_links(links: DataFrame) -> DataFrame:
    return stored(links, "stars")


def jaccard_components(docs: DataFrame, threshold: str = "0.9", length: int = 3) -> DataFrame:
    """Group documents whose word n-gram sets are similar, directly or through others.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest ``doc_id`` that links reach.  Two sets
    link at a Jaccard similarity of ``threshold`` or more.  A text without
    words, or a null, has no n-grams and links with nothing; a text shorter
    than ``length`` words is one n-gram.

    First each cell's smallest point is compared with the others, which joins
    most groups of copies.  Only cells that still hold several components are
    then searched with the R-tree, across components.
    """
    limit = Fraction(threshold)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    profiles = stored(rows.mapInArrow(_profiles(length, limit), PROFILE), "profiles")
    sets = profiles.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("point"))
    copies = profiles.join(sets, "set_key").where("doc_id != point").select(F.col("doc_id").alias("copy"), F.col("point").alias("original"))
    copies = stored(copies.dropDuplicates(["copy"]), "copies")

    first = F.first("point").over(Window.partitionBy("cell").orderBy("point"))
    members = rows.mapInArrow(_met(length, limit), "cell bigint, point bigint").withColumn("leader", first)
    members = members.where(F.col("leader") != F.col("point"))
    for name in ("point", "leader"):
        members = members.join(copies, F.col(name) == F.col("copy"), "left").withColumn(name, F.coalesce("original", name)).drop("copy", "original")
    members = stored(members.where(F.col("leader") != F.col("point")).distinct(), "cells")

    counts = profiles.select(F.col("doc_id").alias("point"), F.col("n_shingles").alias("size"), F.inline("counts"))
    counts = counts.dropDuplicates(["point", "level"])
    level = F.col("cell").bitwiseAND((1 << LEVEL_BITS) - 1).cast("int").alias("level")
    near = members.select(F.col("leader").alias("a"), F.col("point").alias("b"), level).distinct()
    for name in ("a", "b"):
        near = near.join(counts.toDF(name, f"size_{name}", "level", f"counts_{name}"), [name, "level"])
    near = near.select("a", "b", "size_a", "counts_a", "size_b", "counts_b")
    links = _links(near.mapInArrow(_possible(limit), "a bigint, b bigint").distinct(), rows, length, limit)
    groups = connected_components(links, _store_links)

    everyone = members.select("cell", "point").unionByName(members.select("cell", F.col("leader").alias("point"))).distinct()
    labelled = everyone.join(groups, everyone.point == groups.node, "left").select(
        "cell", "point", F.coalesce("component", "point").alias("component")
    )
    mixed = labelled.groupBy("cell").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
    mixed = mixed.where("x < y and n > 2").select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    before = Window.partitionBy("point").orderBy("cell").rowsBetween(-EARLIER, -1)
    placed = labelled.join(mixed, "cell").withColumn("earlier", F.collect_list("cell").over(before))
    placed = placed.withColumn("block", block).withColumn("level", level).join(counts, ["point", "level"])
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(
        "cell",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        *("block", "component", "point", "size", "counts", "earlier"),
    )
    placed = placed.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    across = placed.mapInArrow(_tree_join(limit), "a bigint, b bigint").distinct()
    more = _links(across, rows, length, limit)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), _store_links)

    owner = sets.join(groups, F.col("point") == F.col("node"), "left")
    owner = owner.select("set_key", F.coalesce("component", "point").alias("_component"))
    return profiles.join(owner, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id")
    )
