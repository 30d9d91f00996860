"""Pack token sequences of fixed capacity by bulk-synchronous best fit.

Documents and gaps are both sorted by size.  One superstep handles all
documents of one length, the longest first: a sweep over the gaps in
ascending order finds the successor, the smallest gap that is large enough;
documents that want the same gap are told apart by their rank; the gaps
shrink, and the next superstep begins.  Since sizes are whole numbers up to
the capacity, the sweeps run on the count of each size, and every document
finds its place from its length and its rank among documents of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import codec
from ledgerflow.llm.storage import stored

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACES = "_length bigint, _first bigint, _last bigint, _sequence bigint, _each bigint, _offset bigint"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut every document's token ids, closed by ``end_id``, into pieces that fit a sequence.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored
    and a null text counts as empty.  Only documents longer than the capacity
    are cut; their first piece may be shorter, the others are full.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, end = codec(tokenizer).exact, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = tool.encode_to_numpy(text or "", allowed_special="all").tobytes() + end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(key, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all documents, from how many there are of each length.

    A row (length, first, last, sequence, each, offset) says: documents of that
    length with ranks first to last go to consecutive sequences from
    ``sequence`` on, ``each`` of them to a sequence, starting at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, how many) with that gap
    sizes: list[int] = []  # of gaps, ascending
    places, opened = [], 0

    def leave(size: int, first: int, many: int) -> None:
        if size and many:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, many = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, many = capacity, opened, -(-(total - rank) // (capacity // length))
                opened += many
            each = size // length
            taken = min(total - rank, many * each)
            full, rest = divmod(taken, each)
            places.append((length, rank, rank + taken - 1, first, each, capacity - size))
            leave(size - each * length, first, full)
            if rest:
                leave(size - rest * length, first + full, 1)
            leave(size, first + full + bool(rest), many - full - bool(rest))
            rank += taken
    return places


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a sequence and a place in it, with as few sequences as best fit needs.

    ``pieces`` needs ``length`` (1 to ``capacity``) and should be stored, as it
    is read three times.  Returns its columns with ``sequence_id`` and
    ``offset``; sequences are filled without holes from offset 0.  An empty
    table gives an empty table.

    Only the counts of the lengths, at most ``capacity`` rows, reach the
    driver.  Ranks are dealt within (length, bucket), so a length that a third
    of all pieces share is still spread over all tasks.
    """
    spark = pieces.sparkSession
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    named = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    order = [F.col(c) for c, kind in pieces.dtypes if c in ("doc_id", "piece", "start")] or [F.col("length")]
    dealt = pieces.select(*named, F.col("length").alias("_length"), F.pmod(F.xxhash64(*order), F.lit(buckets)).alias("_bucket"))
    sizes = dealt.groupBy("_length", "_bucket").agg(F.count("*").alias("_many"))
    earlier = F.coalesce(F.sum("_many").over(Window.partitionBy("_length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(sizes.select("_length", "_bucket", "_many", earlier.alias("_before")), "lengths")
    counts = {r._length: r.n for r in starts.groupBy("_length").agg(F.sum("_many").alias("n")).collect()}
    places = spark.createDataFrame(best_fit(counts, capacity), PLACES)

    row = F.row_number().over(Window.partitionBy("_length", "_bucket").orderBy(*order)) - 1
    ranked = dealt.withColumn("_row", row).join(starts.drop("_many"), ["_length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_row") + F.col("_before"))
    found = ranked.join(
        F.broadcast(places.withColumnRenamed("_length", "_size")),
        (F.col("_length") == F.col("_size")) & F.col("_rank").between(F.col("_first"), F.col("_last")),
    )
    nth = F.col("_rank") - F.col("_first")
    return found.select(
        *named,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("bigint").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("_length")).cast("bigint").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise, cut and pack all documents; see ``token_pieces`` and ``pack``."""
    return pack(stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)
