"""Remove passages that an earlier document already has.

A passage counts from ``window`` words on.  Every window of a text is named by
a hash, and neighbouring windows that share their *anchor*, the smallest hash
among their four-word runs, travel together in one row.  Equal windows have
equal anchors, so they meet, wherever they stand and however long the repeated
passage is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import WordIds, runs, text_rows

ANCHOR = 4
#: Bytes kept of a window's hash; together with its anchor it has 112 bits.
BYTES = 6


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for keys, texts in text_rows(batches):
            anchors, owners, starts, names = [], [], [], []
            for key, text in zip(keys, texts):
                own = ids.of(text.split())
                if key is None or len(own) < length:
                    continue
                least = sliding_window_view(runs(own, ANCHOR), length - ANCHOR + 1).min(1)
                start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                anchors.append(least[start].view(np.int64))
                owners.append(np.full(len(start), key, np.int64))
                starts.append(start.astype(np.int32))
                names.append(runs(own, length).view(np.uint8).reshape(-1, 8)[:, :BYTES])
            if not anchors:
                continue
            begins = np.cumsum([0, *map(len, names)])
            offsets = np.concatenate([*(s + b for s, b in zip(starts, begins)), begins[-1:]]) * BYTES
            data = np.ascontiguousarray(np.concatenate(names))
            packed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(anchors)), pa.array(np.concatenate(owners)), pa.array(np.concatenate(starts)), packed],
                names=["anchor", "doc_id", "start", "names"],
            )

    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as they travel to their marked places: compressed, since all of them do."""
    tool = zstandard.ZstdCompressor(level=3, write_checksum=False)
    for keys, texts in text_rows(batches):
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(map(tool.compress, texts), pa.binary())], names=["doc_id", "packed"])


def _removal(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for key, packed, places in zip(*(c.to_pylist() for c in batch.columns)):
                words = tool.decompress(packed).split()
                gone = np.zeros(len(words) + 1, np.int32)
                if places:
                    places = np.unique(np.array(places))
                    gone[places] += 1
                    gone[places + length] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                kept = [words[i] for i in np.flatnonzero(~gone)] if places is not None and len(places) else words
                rows.append((key, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = zip(*rows) if rows else [()] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return run


def repeated_windows(docs: DataFrame, length: int = 13) -> DataFrame:
    """(doc_id, place) of every window whose words also stand in a document with a smaller id."""
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = rows.mapInArrow(_windows(length), "anchor bigint, doc_id bigint, start int, names binary")
    same_anchor = Window.partitionBy("anchor")
    met = rows.withColumn("low", F.min("doc_id").over(same_anchor)).withColumn("high", F.max("doc_id").over(same_anchor)).where("low < high")
    at = F.explode(F.sequence(F.lit(0), (F.length("names") / BYTES).cast("int") - 1)).alias("i")
    single = met.select("anchor", "doc_id", "start", "names", at)
    single = single.select("anchor", F.substring("names", F.col("i") * BYTES + 1, F.lit(BYTES)).alias("name"), "doc_id", (F.col("start") + F.col("i")).alias("place"))
    first = F.first("doc_id").over(Window.partitionBy("anchor", "name").orderBy("doc_id"))
    return single.withColumn("first", first).where("first < doc_id").select("doc_id", "place")


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Texts without the passages of ``length`` words or more that an earlier document has.

    ``docs`` needs ``doc_id`` (bigint, one row each) and ``text``; other
    columns are ignored.  All windows are judged on the input, so what is
    removed here still counts against later documents.  Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text`` (the other words, joined by
    one space), one row per input row.  A null text has no words; a row
    without ``doc_id`` is returned whole.
    """
    places = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = rows.mapInArrow(_packed, "doc_id bigint, packed binary").join(places, "doc_id", "left")
    return rows.mapInArrow(_removal(length), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
