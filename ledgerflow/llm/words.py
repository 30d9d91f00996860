"""Words of whole texts as 64-bit ids, in bounded memory.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Those six are also what ``bytes.split`` splits
at, so words are taken from the UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: The six characters that separate words.
SEPARATORS = " \t\n\x0b\f\r"

REMEMBERED_WORDS = 250_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class WordIds(dict):
    """Word to 64-bit id; forgets everything when it has grown to its limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; equal values stay equal."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def runs(ids: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit id for each run of ``length`` consecutive words."""
    count = len(ids) - length + 1
    if count <= 0:
        return ids[:0]
    out = ids[:count].copy()
    for i in range(1, length):
        out *= _STEP
        out += ids[i : i + count]
    return mix(out)


def text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts (null: empty) of each batch of (id, text) rows."""
    for batch in batches:
        yield batch.column(0).to_pylist(), [(t or "").encode() for t in batch.column(1).to_pylist()]
