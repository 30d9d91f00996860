"""Find licence notices and licence texts by patience alignment with known wordings.

Words that occur once in the text and once in the notice are anchors; the
longest run of anchors in the same order is kept, and the gaps between them are
aligned in the same way.  The share of the notice's words that align is its
coverage, so small edits, junk characters and missing words do not hide it.
The words that name the licence and its version must all be there.

A long notice is recognised by a passage and then aligned as a whole, so a text
that breaks off is found and shows by its coverage how much of it is there.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import text_rows

_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version. "
    "This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
    "See the License for the specific language governing permissions and limitations under the License."
)
_MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
    "with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)
_GPL, _LGPL, _AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"
_GNU_VERSIONS = [("GPL", _GPL, "2", "2.0"), ("GPL", _GPL, "3", "3.0"), ("LGPL", _LGPL, "2.1", "2.1"), ("LGPL", _LGPL, "3", "3.0"), ("AGPL", _AGPL, "3", "3.0")]

#: licence, wording of a notice, the phrases in it that name the licence and its version.
LINES = [
    ("MIT", "Released under the MIT License.", ["MIT"]),
    ("BSD", "Released under the BSD License.", ["BSD"]),
    ("ISC", "Released under the ISC License.", ["ISC"]),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ["Apache", "2.0"]),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0.", ["Mozilla Public", "2.0"]),
    ("reserved", "All rights reserved.", []),
    *((f"{short}-{full}", f"This work is licensed under the GNU {name}, {word}.", [f"GNU {name}", mark])
      for short, name, version, full in _GNU_VERSIONS for word, mark in ((f"version {version}", version), (f"v{version}", f"v{version}"))),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.", [f"CC {kind} 4.0"]) for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")),
    *((f"CC-BY{short}-4.0", f"This work is licensed under a Creative Commons Attribution{name} 4.0 International License.", [f"Commons Attribution{name} 4.0"])
      for short, name in (("", ""), ("-SA", "-ShareAlike"), ("-ND", "-NoDerivatives"), ("-NC", "-NonCommercial"), ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"))),
]
HEADERS = [
    *((f"{short}-{full}", _GNU.format(what, name, version), [f"GNU {name}", f"version {version}"])
      for short, name, version, full in _GNU_VERSIONS for what in ("program", "library") if what == "program" or short == "LGPL"),
    ("Apache-2.0", _APACHE, ["Apache License, Version 2.0"]),
    ("MPL-2.0", _MPL, ["Mozilla Public License, v. 2.0"]),
]
#: licence, file of its full text, naming phrases.
TEXTS = [
    ("MIT", "MIT", []),
    ("ISC", "ISC", []),
    ("BSD", "BSD-2-Clause", []),
    ("BSD", "BSD-3-Clause", []),
    ("Apache-2.0", "Apache-2.0", ["Apache License Version 2.0"]),
    ("GPL-2.0", "GPL-2.0", ["GNU General Public License Version 2"]),
    ("GPL-3.0", "GPL-3.0", ["GNU General Public License Version 3"]),
    ("LGPL-2.1", "LGPL-2.1", ["GNU Lesser General Public License Version 2.1"]),
    ("LGPL-3.0", "LGPL-3.0", ["GNU Lesser General Public License Version 3"]),
    ("MPL-2.0", "MPL-2.0", ["Mozilla Public License Version 2.0"]),
    ("CC0-1.0", "CC0-1.0", ["CC0 1.0"]),
]
COVERAGE = 0.8
#: Words of a passage by which a longer notice is recognised, and words in a row that count outside of it.
PASSAGE = 24
RUN = 4

_EDGES = b".,;:!?()[]{}\"'#*$%&|<>"


def known_notices() -> list[tuple[str, str, list[str]]]:
    """Notice lines, standard headers and full texts of the common licences."""
    folder = files("ledgerflow.llm") / "licenses"
    return LINES + HEADERS + [(name, (folder / f"{file}.txt").read_text("utf-8"), naming) for name, file, naming in TEXTS]


def clean(text: bytes) -> list[bytes]:
    """The words in lower case without punctuation around them; junk becomes an empty word."""
    return [w.strip(_EDGES) for w in text.lower().split()]


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence, by first items, whose second items rise."""
    tops, ends, before = [], [], []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [k]
        before.append(ends[pile - 1] if pile else -1)
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def align(text: list[bytes], notice: list[bytes]) -> list[tuple[int, int]]:
    """Aligned (text, notice) positions, ascending in both."""
    out, todo = [], [(0, len(text), 0, len(notice))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == notice[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        place = {w: j for j, w in enumerate(notice[c:d], c) if there[w] == 1}
        anchors = rising([(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in place])
        if anchors:
            out += anchors
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)])]
    return sorted(out)


def in_runs(pairs: list[tuple[int, int]], low: int, high: int) -> list[tuple[int, int]]:
    """The pairs within the stretch of text, and those outside that stand in a run: single words also align by chance."""
    out, first = [], 0
    for k in range(1, len(pairs) + 1):
        if k == len(pairs) or pairs[k] != (pairs[k - 1][0] + 1, pairs[k - 1][1] + 1):
            out += [p for p in pairs[first:k] if k - first >= RUN or low <= p[0] < high]
            first = k
    return out


class Notices:
    """The notices, and the words by which a text shows where to look for one."""

    def __init__(self, notices: list[tuple[str, str, list[str]]], least: float):
        self.all, self.least = [], least
        self.signs: dict[bytes, list[tuple[int, int, int]]] = defaultdict(list)
        for name, text, naming in notices:
            notice = [w for w in clean(text.encode()) if w]
            marks = []
            for phrase in map(clean, map(str.encode, naming)):
                marks.append(next(range(j, j + len(phrase)) for j in range(len(notice)) if notice[j : j + len(phrase)] == phrase))
            last = max(0, len(notice) - PASSAGE)
            for start in sorted({0, last // 3, last * 2 // 3, last}):
                # So few words can be missing that one of these is there; long words are rare elsewhere.
                passage = notice[start : start + PASSAGE]
                missing = sum((len(passage) - m) / len(passage) >= least for m in range(1, len(passage) + 1))
                for j in sorted(range(len(passage)), key=lambda j: -len(passage[j]))[: missing + 1]:
                    self.signs[passage[j]].append((len(self.all), start, j))
            self.all.append((name, notice, marks))

    def match(self, words: list[bytes], i: int, k: int, start: int, j: int) -> list[tuple[int, int]]:
        """Aligned (text, notice) positions if notice ``k`` is there, with word ``j`` of the passage at ``start`` at ``i``."""
        _, notice, marks = self.all[k]
        passage = notice[start : start + PASSAGE]
        spare = len(passage) // 4 + 2
        low, high = max(0, i - j - spare), i - j + len(passage) + spare
        there = words[low:high]
        if len(set(passage).intersection(there)) < self.least * len(set(passage)) - len(passage) * (1 - self.least):
            return []
        pairs = [(low + a, start + b) for a, b in align(there, passage)]
        if len(pairs) / len(passage) < self.least:
            return []
        if len(notice) > len(passage):
            low, high = pairs[0][0], pairs[-1][0] + 1
            first = max(0, low - start * 5 // 4 - 2)
            rest = words[first : high + (len(notice) - start - len(passage)) * 5 // 4 + 2]
            pairs = in_runs([(first + a, b) for a, b in align(rest, notice)], low, high)
            if start and len(pairs) / len(notice) < self.least:
                return []
        place = {b: a for a, b in pairs}
        named = all(place.get(b, -1) == place.get(mark[0], -2) + b - mark[0] for mark in marks for b in mark)
        return pairs if named else []

    def find(self, text: bytes) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, first word, end) of every notice; of overlapping ones, that which explains most words."""
        words = clean(text)
        if self.signs.keys().isdisjoint(words):
            return []
        at = [i for i, w in enumerate(words) if w]
        words = [words[i] for i in at]
        found, ends = [], defaultdict(int)
        for i, word in enumerate(words):
            for k, start, j in self.signs.get(word, ()):
                if i >= ends[k] and (pairs := self.match(words, i, k, start, j)):
                    name, notice, _ = self.all[k]
                    ends[k] = pairs[-1][0] + 1
                    found.append((-len(pairs), -len(pairs) / len(notice), at[pairs[0][0]], at[pairs[-1][0]] + 1, name))
        taken: list[tuple[int, int]] = []
        out = []
        for _, coverage, a, b, name in sorted(found):
            if all(b <= x or y <= a for x, y in taken):
                taken.append((a, b))
                out.append((name, -coverage, a, b))
        return sorted(out, key=lambda x: x[2])


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str, list[str]]] | None = None, least: float = COVERAGE) -> DataFrame:
    """Licence notices in every whole text: ``doc_id``, ``license``, ``coverage``, ``start_word``, ``end_word``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row
    for each notice found, none for a text without one or a null.  Of notices
    that overlap, the one with more aligned words counts, then the one with the
    higher coverage.  ``coverage`` is the share of the whole notice; it is below
    ``least`` where a longer notice begins but breaks off.
    """
    notices = known_notices() if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = Notices(notices, least)
        for keys, texts in text_rows(batches):
            rows = [(key, *found) for key, text in zip(keys, texts) for found in tool.find(text)]
            columns = zip(*rows) if rows else [()] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "license", "coverage", "start_word", "end_word"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, license string, coverage double, start_word bigint, end_word bigint")
