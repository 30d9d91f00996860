"""The dataset manifest on small tables made up for the test, against a plain fold of the tree."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ledgerflow.llm.merkle import merkle_versions

#: ``tree`` and ``position`` are names that the operator uses inside.
SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, found string, tree string, position int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_every_changed_document_makes_its_own_version(spark):
    sizes = {None: 3, "": 1, "a": 1, "b": 17, "z": 4100, "é": 300}  # one spans two blocks
    rows = [(i, s, "en" if i % 2 else None, 4, f"text {i}", f"text {i}") for s, n in sizes.items() for i in range(n)]
    rows = [(*r[:5], "changed" if r[0] % 7 == 0 else r[5], "x", 1) for r in rows]
    found = merkle_versions(spark.createDataFrame(rows, SCHEMA), current="found").collect()
    own = {s: [leaf(*r[:1], r[1], *r[2:5]) for r in rows if r[1] == s] for s in sizes}
    tops = {s: root(nodes) for s, nodes in own.items()}
    assert len(found) == len(rows) and {r.root for r in found} == {root(list(tops.values()))}
    by_leaf = {r.leaf: r for r in found}
    for s in sizes:
        for i in (0, 1, 7, 14, 299, 4095, 4096, 4099):
            if i < sizes[s]:
                r = by_leaf[own[s][i]]
                assert r.subroot == tops[s]
                now = leaf(i, s, "en" if i % 2 else None, 4, "changed" if i % 7 == 0 else f"text {i}")
                changed = root([now if k == i else x for k, x in enumerate(own[s])])
                assert r.version[0] == now
                assert r.version[-1] == root([changed if t == s else x for t, x in tops.items()])
                assert (r.version[-1] == r.root) == (i % 7 != 0)


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(None, None, None, None, None, None, None, None), (1, "a", "en", 1, "x", "x", None, 1), (1, "a", "en", 1, "x", "x", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle_versions(docs).collect()
    same = leaf(1, "a", "en", 1, "x")
    assert sorted(r.leaf for r in found) == sorted([leaf(*[None] * 5), same, same])
    assert {r.root for r in found} == {root([leaf(*[None] * 5), root([same, same])])}
    assert all(r.version[-1] == r.root for r in found)
    assert merkle_versions(docs.where(F.lit(False))).collect() == []


def test_a_single_document_is_the_root(spark):
    one = merkle_versions(spark.createDataFrame([(5, "a", "en", 1, "x", "x", None, 1)], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root and one.version == [one.leaf] and one.proof_sha256 == sha("")
