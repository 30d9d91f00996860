"""Byte-level BPE encoding and decoding: propose greedily, verify, merge the rest.

Every word gets the longest vocabulary entries from left to right.  Two
neighbouring tokens are a true BPE result exactly when merging would never have
joined text across their boundary, which is checked for all pairs of all new
words at once.  Only words with a failing pair go through the merge list.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from struct import pack
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a byte-level vocabulary cuts text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Stretches that can be cut alone: no word begins before white space that follows other characters.
STRETCH = r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+"

#: Bytes of memory for remembered stretches, and as many for words; texts whose new words are encoded together.
REMEMBERED = 32 << 20
TOGETHER = 128
_NEVER = np.iinfo(np.int64).max


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Text to token ids and back, for a byte-level BPE vocabulary in JSON."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        names, vocabulary = _byte_names(), content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.id_of = {bytes(map(names.__getitem__, t)): i for t, i in vocabulary.items() if t not in self.special}
        lengths = defaultdict(set)
        for token in self.id_of:
            lengths[token[:2]].add(len(token))
        self.lengths = {start: sorted(own, reverse=True) for start, own in lengths.items()}
        size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.bytes_of = [b""] * size
        for token, i in [*self.id_of.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes_of[i] = token

        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        parts = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges], np.int64)
        self.size, self.rank = size, np.full(size, -1)
        self.left, self.right = np.arange(size), np.arange(size)
        order = np.arange(len(parts))[::-1]  # the first merge that makes a token wins
        self.rank[parts[order, 2]] = order
        self.left[parts[order, 2]], self.right[parts[order, 2]] = parts[order, 0], parts[order, 1]
        keys = parts[:, 0] * size + parts[:, 1]
        by_key = np.argsort(keys)
        self.keys, self.key_rank = keys[by_key], by_key
        if np.any(np.diff(parts[:, 2]) <= 0):
            raise ValueError("token ids must rise in the order of the merges")
        self.exact = tiktoken.Encoding("exact", pat_str=WORD, mergeable_ranks=self.id_of, special_tokens=self.special)

        made = np.flatnonzero(self.rank >= 0)
        self.whole = np.ones(size, bool)  # tokens that their own text is encoded to
        self.whole[made] = self.apart(self.left[made], self.right[made], self.rank[made])
        for token in made[np.argsort(self.rank[made])]:
            self.whole[token] &= self.whole[self.left[token]] and self.whole[self.right[token]]

        special = "|".join(map(regex.escape, self.special))
        self.cut = regex.compile(f"({special})") if special else None
        self.word, self.stretch = regex.compile(WORD), re.compile(STRETCH)
        self.special_ids = {t: pack("<I", i) for t, i in self.special.items()}
        self.known, self.words = dict(self.special_ids), {}
        self.known_bytes = self.words_bytes = 0

    def apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether merging never joins text across the boundary of tokens a and b before a given rank.

        Undoes both tokens' merges along the boundary, the latest first.  At
        each point the two pieces that touch must not have a merge that comes
        earlier than the one which used up either of them; of equal merges the
        left one comes first.
        """
        good, live = np.ones(len(a), bool), np.arange(len(a))
        before = np.broadcast_to(before, len(a))
        while len(live):
            key = a * self.size + b
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            joins = np.where(self.keys[at] == key, self.key_rank[at], _NEVER) < before
            good[live[joins]] = False
            more = ~joins & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            live, a, b = live[more], a[more], b[more]
            x, y = self.rank[a], self.rank[b]
            undo = x > y
            before = np.where(undo, x, y + 1)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
        return good

    def propose(self, word: bytes) -> list[int]:
        out, at = [], 0
        while at < len(word):
            for length in self.lengths.get(word[at : at + 2], ()):
                if (token := self.id_of.get(word[at : at + length])) is not None:
                    break
            else:
                token = self.id_of[word[at : at + 1]]
            out.append(token)
            at += len(self.bytes_of[token])
        return out

    def learn(self, new: list[str]) -> None:
        """Encode new words together and remember them."""
        raw = [w.encode() for w in new]
        found = [self.propose(w) for w in raw]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        tokens, ends = np.array([t for f in found for t in f], np.int64), np.cumsum(sizes)
        bad = ~self.whole[tokens]
        inside = np.ones(len(tokens), bool)
        inside[ends - 1] = False
        pair = np.flatnonzero(inside)
        bad[pair] |= ~self.apart(tokens[pair], tokens[pair + 1])
        for i in np.flatnonzero(np.logical_or.reduceat(bad, ends - sizes)).tolist():
            found[i] = self.exact._encode_single_piece(raw[i])
        ids = [pack(f"<{len(own)}I", *own) for own in found]
        self.words.update(zip(new, ids))
        self.words_bytes += sum(map(getsizeof, new)) + sum(map(getsizeof, ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        out = []
        for first in range(0, len(texts), TOGETHER):
            parts = [self.cut.split(t) if self.cut else [t] for t in texts[first : first + TOGETHER]]
            stretches = [[s for p in own for s in ([p] if p in self.special else self.stretch.findall(p))] for own in parts]
            if self.known_bytes > REMEMBERED:
                self.known, self.known_bytes = dict(self.special_ids), 0
            if self.words_bytes > REMEMBERED:
                self.words, self.words_bytes = {}, 0
            unseen = list(set().union(*stretches).difference(self.known))
            cut = list(map(self.word.findall, unseen))
            if new := list(set().union(*cut).difference(self.words)):
                self.learn(new)
            word = self.words.__getitem__
            ids = [b"".join(map(word, own)) for own in cut]
            self.known.update(zip(unseen, ids))
            self.known_bytes += sum(map(getsizeof, unseen)) + sum(map(getsizeof, ids))
            out += [b"".join(map(self.known.__getitem__, own)) for own in stretches]
        return out

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """One codec for each Python worker."""
    return Codec(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored,
    and a null text counts as empty.  ``tokenizer`` is the path of a byte-level
    BPE vocabulary that every machine has.  Returns ``doc_id``, ``ids``
    (little-endian unsigned 32-bit integers) and ``decoded``, one row per input
    row.  A special token's name inside a text becomes that token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(tokenizer)
        for batch in batches:
            ids = tool.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(tool.decode, ids), pa.string())],
                names=["doc_id", "ids", "decoded"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, ids binary, decoded string")
