"""Periodic runs: stretches of text that repeat one phrase again and again.

A run is a stretch of consecutive words with smallest period q (words q apart
are the same) that spans at least four periods and six words, and that no
neighbouring word extends.

Periods come from *string synchronising sets*.  At each scale t (a power of
two) the hashes of all t-word windows are compared, and a position is selected
where the smallest of t + 1 neighbouring hashes is its own or that of the window t
words on.  Whether a position is selected depends only on the 2t words that
follow, so a repeated phrase is selected at the same places each time, and every
t neighbouring positions hold a selected one.  In a run whose period lies
between t and 2t, a selected position therefore meets its own context again
exactly one period later; such pairs propose the periods, and the stretch is
then measured on the words.  Periods below the smallest scale are found by
comparing neighbours, and stretches already known to repeat a smaller period are
left out of the larger scales, where every one of their positions would be selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import WordIds, mix, text_rows

#: A run spans this many periods, and this many words, at least.
PERIODS = 4
WORDS = 6
#: Periods below this are found by comparing neighbours; also the first scale.
FIRST_SCALE = 4
#: Words whose windows are hashed together; a longer text is hashed on its own.
CHUNK = 400_000
#: Bytes of text whose words are held at once.
PIECE = 4 << 20

RUNS = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _pairs(windows: np.ndarray, size: int) -> np.ndarray:
    """Hashes of windows twice as long, from those of ``size`` words."""
    return mix(windows[:-size] * _STEP + windows[size:])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def synchronising_set(windows: np.ndarray, scale: int) -> np.ndarray:
    """Positions selected at ``scale``, from the hashes of all windows of that length."""
    least = _smallest(windows, scale + 1)
    count = len(least)
    return np.flatnonzero((windows[:count] == least) | (windows[scale : scale + count] == least))


def _extent(ids: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the stretch around ``at`` in which words ``period`` apart are the same."""
    end, step = at, 64
    while end + period < len(ids):
        own = ids[end : min(end + step, len(ids) - period)]
        same = own == ids[end + period : end + period + len(own)]
        if not same.all():
            end += int(np.argmin(same))
            break
        end, step = end + len(own), step * 2
    start, step = at, 64
    while start > 0:
        low = max(0, start - step)
        same = ids[low:start] == ids[low + period : start + period]
        if not same.all():
            start -= int(np.argmin(same[::-1]))
            break
        start, step = low, step * 2
    return start, end + period


def _is_smallest(ids: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch of several periods has none that divides this one."""
    phrase = ids[start : start + period]
    rest, factor = period, 2
    while rest > 1:
        if rest % factor:
            factor = factor + 1 if factor * factor <= rest else rest
            continue
        shorter = period // factor
        if np.array_equal(phrase, ids[start + shorter : start + shorter + period]):
            return False
        while rest % factor == 0:
            rest //= factor
    return True


def find_runs(ids: np.ndarray, ends: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """All runs of a word sequence as (start, end, period).

    ``ends`` is for several texts in one sequence, the longest first and each
    followed by one word that occurs nowhere else: a scale is then only applied
    to the texts that are long enough.
    """
    ends = np.array([len(ids)]) if ends is None else ends
    lengths = np.diff(ends, prepend=0)
    found: list[tuple[int, int, int]] = []
    for period in range(1, FIRST_SCALE):
        least = max(WORDS, PERIODS * period) - period
        same = np.flatnonzero(np.diff(np.r_[False, ids[:-period] == ids[period:], False].astype(np.int8)))
        for start, end in same.reshape(-1, 2)[np.diff(same)[::2] >= least].tolist():
            if _is_smallest(ids, start, period):
                found.append((start, end + period, period))
    scale = FIRST_SCALE
    windows = _pairs(_pairs(mix(ids), 1), 2)
    while (many := int(np.count_nonzero(lengths >= PERIODS * scale))) and len(windows) > scale:
        windows = windows[: int(ends[many - 1])]
        contexts = _pairs(windows, scale)
        selected = synchronising_set(windows, scale)
        known = [(s, e) for s, e, _ in found if e - s >= 3 * scale]
        if known:
            inside = np.zeros(len(ids) + 1, np.int64)
            starts, stops = np.array(known).T
            np.add.at(inside, starts, 1)
            np.add.at(inside, stops - 3 * scale + 1, -1)
            selected = selected[np.cumsum(inside)[selected] == 0]
        order = selected[np.argsort(contexts[selected], kind="stable")]
        again = (contexts[order[1:]] == contexts[order[:-1]]) if len(order) else order.astype(bool)
        at, period = order[:-1][again], np.diff(order)[again]
        near = (period >= scale) & (period < 2 * scale)
        at, period = at[near], period[near]
        order = np.lexsort((at, period))
        done = (0, 0)
        for place, length in zip(at[order].tolist(), period[order].tolist()):
            if length == done[0] and place < done[1]:
                continue
            start, end = _extent(ids, place, length)
            done = (length, end - length)
            if end - start >= PERIODS * length and _is_smallest(ids, start, length):
                found.append((start, end, length))
        windows, scale = contexts, scale * 2
    return found


def _text_runs(texts: list[list[bytes]], ids: WordIds) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (start, length, period), ordered by start and period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = sorted((i for i, own in enumerate(texts) if len(own) >= WORDS), key=lambda i: -len(texts[i]))
    while order:
        total, many = 0, 0
        while many < len(order) and (not many or total + len(texts[order[many]]) <= CHUNK):
            total += len(texts[order[many]])
            many += 1
        chunk, order = order[:many], order[many:]
        parts = []
        for k, i in enumerate(chunk):
            parts += [ids.of(texts[i]), np.array([k], np.uint64)]  # small numbers end the texts
        ends = np.cumsum([len(texts[i]) + 1 for i in chunk])
        for start, end, period in find_runs(np.concatenate(parts), ends):
            k = int(np.searchsorted(ends, start, side="right"))
            out[chunk[k]].append((start - int(ends[k]) + len(texts[chunk[k]]) + 1, end - start, period))
    return [sorted(own, key=lambda r: (r[0], r[2])) for own in out]


def _collapsed(own: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    if runs:
        kept = np.ones(len(own), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        own = [own[i] for i in np.flatnonzero(kept)]
    return b" ".join(own).decode()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few enough rows that their words fit in memory together, unless one text is longer."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + PIECE, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = WordIds()
    for keys, texts in text_rows(_pieces(batches)):
        own = [t.split() for t in texts]
        runs = _text_runs(own, ids)
        flat = np.array([r for x in runs for r in x], np.int64).reshape(-1, 3)
        offsets = np.cumsum([0, *map(len, runs)])
        parts = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], names=["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys, pa.int64()),
                pa.array(map(len, own), pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts),
                pa.array(map(_collapsed, own, runs), pa.string()),
            ],
            names=["doc_id", "n_words", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each cut to its first period.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (start as a
    word number from 0, length and period in words; ordered by start, then
    period) and ``collapsed``, the words that are left, joined by one space.  A
    word goes if any run holds it after that run's first period.  A null text
    has no words; rows that repeat an id are treated one by one.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_found, RUNS)
