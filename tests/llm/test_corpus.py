"""Corpus operators against brute force, on small texts made up for the test."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ledgerflow.llm import bpe, jaccard_join
from ledgerflow.llm.bpe import Codec, encode_documents
from ledgerflow.llm.exact_dedup import drop_copies, duplicate_groups
from ledgerflow.llm.html_text import extract_text
from ledgerflow.llm.jaccard_join import jaccard_components
from ledgerflow.llm.license_scan import COVERAGE, HEADERS, Notices, known_notices, scan_licenses
from ledgerflow.llm.packing import best_fit, pack_documents
from ledgerflow.llm.quality_rules import keep_good, quality_measures
from ledgerflow.llm.queries import tokenizer_path
from ledgerflow.llm.resampling import resample
from ledgerflow.llm.secret_scan import mask_secrets, scan_secrets
from ledgerflow.llm.substring_dedup import remove_repeats

PROSE = [f"w{i * 7 % 89}" + (" the" if i % 5 == 0 else "") for i in range(60)]
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one two",
    "One two",
    " ".join(PROSE),
    " ".join(PROSE),
    " ".join(PROSE[:-1] + ["changed"]),
    " ".join(PROSE[20:50]) + "\nother words\nother words",
    "a b c d e f g h " * 40,
    "long " * 9 + " ".join(f"x{i}" for i in range(30_000)),
    "it's odd \x1c <|endoftext|> 日本語 😀",
    "token = 'abcdef123' and secret:token:abcdef12 AKIA" + "A" * 16,
]
#: Columns whose names the operators also use inside.
SCHEMA = "doc_id bigint, text string, row string, n_words int, keep_id int, blob string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, 1, None, "x") for i, t in enumerate(TEXTS)], SCHEMA).cache()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_counts(docs):
    for i, r in by_id(quality_measures(docs)).items():
        own = words(TEXTS[i])
        runs = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        many = Counter(runs)
        again = {k + j for k, run in enumerate(runs) if many[run] > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(again))


def test_stop_words_only_judge_languages_with_a_list(spark):
    text = " ".join(f"слово{i} и" for i in range(30))
    rows = [(1, text, "ru"), (2, text, "en"), (3, text, None), (4, " ".join(PROSE), "en")]
    kept = keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == {1, 4}


def test_exact_groups(docs):
    found = by_id(duplicate_groups(docs))
    assert [found[i].keep_id for i in (0, 1, 6, 7, 8)] == [1, 1, 7, 7, 8]
    assert drop_copies(docs).count() == len(TEXTS) - 2


def test_repeats_are_removed(docs):
    first, want = {}, {}
    for i, text in enumerate(TEXTS):
        own = words(text)
        runs = [tuple(own[k : k + 13]) for k in range(len(own) - 12)]
        gone = {k + j for k, run in enumerate(runs) if first.setdefault(run, i) < i for j in range(13)}
        want[i] = " ".join(w for k, w in enumerate(own) if k not in gone)
    assert {i: r.kept_text for i, r in by_id(remove_repeats(docs)).items()} == want


def linked_groups(texts, length, percent):
    """(set size, smallest linked place) of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        own = words(text and re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets.append({tuple(own[k : k + length]) for k in range(max(1, len(own) - length + 1))} if own else set())
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_jaccard_components(docs):
    found = by_id(jaccard_components(docs))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(TEXTS))] == linked_groups(TEXTS, 3, 90)


@pytest.mark.parametrize("block", [4096, 16])
def test_jaccard_components_of_a_crowd_near_the_threshold(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = np.random.default_rng(3)
    texts = []
    for i in range(160):
        own = [f"w{k}" for k in range(120)]
        for k in rng.choice(12, rng.integers(3, 6), replace=False):
            own[10 * k] = f"x{rng.integers(4)}"
        texts.append(" ".join(own))
    want = linked_groups(texts, 5, 80)
    assert 10 < len({g for _, g in want}) < 150
    found = by_id(jaccard_components(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), "0.8", 5))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == want


def test_bpe_equals_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(tokenizer_path())
    for i, r in by_id(encode_documents(docs, tokenizer_path())).items():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert r.decoded == (TEXTS[i] or "")


def test_bpe_without_spaces_costs_little_and_caches_stay_small(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(tokenizer_path())
    monkeypatch.setattr(bpe, "REMEMBERED", 50_000)
    tool = Codec(tokenizer_path())
    tries = []
    tool.id_of = type("Counted", (dict,), {"get": lambda self, key: tries.append(1) or dict.get(self, key)})(tool.id_of)
    rng = np.random.default_rng(5)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9FA5, 500))) for _ in range(300)]
    for text, ids in zip(texts, tool.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(tries) < 4 * sum(len(t.encode()) for t in texts)
    assert len(tool.words) <= bpe.TOGETHER


def test_packing_fills_sequences(docs):
    rows = pack_documents(docs, tokenizer_path(), capacity=100).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) - 2 <= sum(r.length for r in rows) / 100
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows)
    assert best_fit({}, 10) == []


def test_secrets(docs):
    spans = {i: [(s.kind, TEXTS[i][s.start : s.end]) for s in r.spans] for i, r in by_id(scan_secrets(docs)).items() if r.spans}
    assert spans == {13: [("assign", "token = 'abcdef123"), ("access", "AKIA" + "A" * 16)]}
    masked = by_id(mask_secrets(docs))
    assert len(masked) == len(TEXTS) and masked[0].text is None
    assert "abcdef123" not in masked[13].text and len(masked[13].text) == len(TEXTS[13])


def test_private_keys_are_masked_whole(spark):
    # The keys are made up for the test.
    body = ["MIIEfake" + "Ab1+/xYz" * 7, "Cd2+/wVu" * 8, "Zz9shortend="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    keys = [
        "\n".join([begin, *body, end]),
        "\r\n".join([begin, *body, end]),
        "\\n".join([begin, *body, end]),
        " ".join([begin, *body, end]),
        f"{begin}\n{head}" + "\n".join([*body, end]),
        "\n".join([begin, *body]),
        "\\n".join([begin, *body]),
        " ".join([begin, *body]),
        f"{begin}\n{head}" + "\n".join(body),
        "\n".join([begin, *body[:2], "Zz9short"]),
        "\n    ".join([begin, *body[:2], "Zz9short"]),
        "\n".join([begin, *body, begin, *body, end]),
    ]
    rows = [(i, f"Before it.\n{key}\nAfter the key, more text.") for i, key in enumerate(keys)] + [(99, f"A key starts with {begin} as a rule.")]
    masked = {r.doc_id: r.text for r in mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked.pop(99) == f"A key starts with {'*' * len(begin)} as a rule."
    for i, text in masked.items():
        assert re.sub(r"\*[*\s]*\*", "*", text) == "Before it.\n*\nAfter the key, more text.", i


def test_licenses(spark):
    rows = [(1, "Some text.\nReleased### under the*** MIT License."), (2, "no notice in this text"), (3, None)]
    assert [(r.doc_id, r.license) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [(1, "MIT")]


def test_license_texts_and_headers():
    tool = Notices(known_notices(), COVERAGE)
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    assert [x[0] for x in tool.find(header.encode())] == ["GPL-3.0"]
    for name, text, _ in known_notices()[-11:] + HEADERS:
        words = text.split()
        assert tool.find(f"Some words. {text}\nAnd more.".encode()) == [(name, 1.0, 2, len(words) + 2)]
        (found,) = tool.find(" ".join([*words[: len(words) * 2 // 3], *PROSE]).encode())
        assert found[0] == name and 0.6 < found[1] < 0.75


def test_license_names_must_be_there():
    tool = Notices(known_notices(), COVERAGE)
    lines = {
        "Released under the BSD License.": ["BSD"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Released under the Unknown License.": [],
    }
    assert {line: [x[0] for x in tool.find(line.encode())] for line in lines} == lines


def test_page_text(spark):
    page = (
        "<html><head><title>x</title><script>var a='</p>'</script></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>"
        "<div class='cookie-notice'>Cookies</div><{0}><h1>Title {1}</h1><p>Some  &amp; <b>bold</b> text<p>More</{0}>"
        "<section id=comments><p>First!</section><footer>&copy;</footer>"
    )
    rows = [(i, "http://a.example/x", page.format(tag, i)) for i, tag in enumerate(["article", "article", "main", "div"])]
    rows += [(9, None, None), (10, "http://b.example", "")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nSome & bold text\nMore" for i in range(4)} | {9: "", 10: ""}


def test_page_template_holds_repeated_texts(spark):
    page = (
        "<body><div class=top>Daily Example</div><div><h2>Story {0}</h2><p>Text of story {0}.</p><p>{1}</p></div>"
        "<div class=legal>All rights reserved</div></body>"
    )
    rows = [(i, "http://a.example/x", page.format(i, "Shared by two." if i < 2 else f"Own {i}.")) for i in range(12)]
    rows += [(20 + i, f"http://b{i}.example/", page.format(0, "Alone on its host.")) for i in range(2)]
    article = (
        "<article><h1>Title</h1><section class=related-work><p>Earlier work</p></section><ul class=share-prices><li>ACME 3</ul>"
        "<div class=share-buttons>Share</div><div class=comments>First!</div></article>"
    )
    rows += [(30 + i, "http://c.example/", article) for i in range(4)]
    found = {r.page_id: r.text.split("\n") for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(12):
        assert found[i] == [f"Story {i}", f"Text of story {i}.", "Shared by two." if i < 2 else f"Own {i}."]
    assert found[20] == found[21] == ["Daily Example", "Story 0", "Text of story 0.", "Alone on its host.", "All rights reserved"]
    assert all(found[30 + i] == ["Title", "Earlier work", "ACME 3"] for i in range(4))


def test_resampling_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("documents", "labels"))
    good = labels.where("quality = 1 and doc_id % 2 = 0")
    found = resample(docs, good, 0.86).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = found.where("kept = (quality = 1)").count()
    assert right >= 0.9 * found.count()


def test_resampling_without_labels_draws_nothing(spark, docs):
    found = resample(docs, spark.createDataFrame([], "doc_id bigint"), 0.0)
    assert {r.kept for r in found.collect()} == {False} and found.count() == len(TEXTS)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for operator in (quality_measures, keep_good, duplicate_groups, drop_copies, remove_repeats, jaccard_components, scan_secrets, mask_secrets, scan_licenses):
        assert operator(none).count() == 0
    assert encode_documents(none, tokenizer_path()).count() == 0
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string, host string")).count() == 0
    assert pack_documents(none, tokenizer_path()).count() == 0


def test_pipeline_keeps_the_columns(spark, docs):
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, "")
        assert rows.columns == docs.columns
    assert {r.doc_id for r in rows.collect()} <= set(range(len(TEXTS)))


def test_pipeline_drops_near_copies(spark):
    text = [f"v{i}" for i in range(70)]
    near = text[:30] + ["two", "changed"] + text[32:]  # 60 of 72 five-word runs in common
    far = text[:20] + ["other"] + text[21:50] + ["words"] + text[51:]  # 56 of 76
    rows = [(i, " ".join(t)) for i, t in enumerate([text, near, far])]
    kept = corpus_pipeline.near_dedup(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {0, 2}
