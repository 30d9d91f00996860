"""Periodic runs against a search period by period, on texts made up for the test."""

from __future__ import annotations

import random

from ledgerflow.llm.periodic_runs import periodic_runs

#: ``runs`` and ``collapsed`` are names that the operator uses inside.
SCHEMA = "doc_id bigint, text string, runs string, collapsed int"


def brute(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if (n := j + q - i) >= max(6, 4 * q) and not any(s <= i and i + n <= s + m for s, m, _ in found):
                found.append((i, n, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(draw):
    """Words from a small vocabulary, in which phrases repeat by chance and on purpose."""
    many, words = draw.choice([2, 3, 8, 50]), []
    for _ in range(draw.randint(0, 8)):
        phrase = [str(draw.randrange(many)) for _ in range(draw.randint(1, 25))]
        if draw.random() < 0.3:
            phrase = phrase[:2] * 3 + phrase
        words += (phrase * 7)[: draw.randint(1, 6 * len(phrase))]
    return words


def test_runs_equal_brute_force(spark):
    draw = random.Random(11)
    texts = [made_up(draw) for _ in range(400)] + [["a"] * 5, ["a"] * 6, ["a"] * 5000, ["a", "b"] * 4, ["a", "b"] * 3 + ["a"], "the whole phrase again".split() * 4]
    rows = [(i, " \n".join(t), None, 1) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, words in enumerate(texts):
        want = brute(words) if len(words) < 5000 else [(0, 5000, 1)]
        assert [tuple(r) for r in found[i].runs] == want
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i].n_words == len(words)


def test_a_very_long_text(spark):
    words = [f"w{i}" for i in range(500_000)]
    words[100:400_100] = words[100:90_100] * 5
    r = periodic_runs(spark.createDataFrame([(1, " ".join(words[:500_000]), None, 1)], SCHEMA)).first()
    assert [tuple(x) for x in r.runs] == [(100, 450_000, 90_000)]


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(None, None, None, None), (1, "", None, 1), (1, "a a a a a a a", None, 1), (1, "a a a a a a a", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.n_words, r.collapsed) for r in periodic_runs(docs).collect()) == [(0, ""), (0, ""), (7, "a"), (7, "a")]
    assert periodic_runs(docs.where("doc_id = 9")).collect() == []
