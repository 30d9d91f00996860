"""Nearest neighbours against all inner products, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.nearest import nearest_neighbours

#: ``bucket`` and ``query`` are names that the operator uses inside.
SCHEMA = "vec_id bigint, embedding array<double>, bucket string, query int"
NAN, INF = float("nan"), float("inf")


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def brute(rows, count):
    ids, own = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    for i, v in rows:
        if i % 20 == 0:
            score = (own * np.array(v)).sum(axis=1)
            order = [k for k in np.lexsort((ids, -score)) if ids[k] != i][:count]
            yield i, [(int(ids[k]), float(score[k])) for k in order]


def test_recall_and_exact_scores(spark):
    draw = np.random.default_rng(3)
    middle = draw.normal(size=(40, 24))
    rows = [(i, (middle[i % 40] + draw.normal(size=24) * 0.6) * draw.uniform(0.5, 2)) for i in range(4000)]
    df = spark.createDataFrame([(i, v.tolist(), None, 1) for i, v in rows], SCHEMA)
    got, hits = answers(nearest_neighbours(df, F.col("vec_id") % 20 == 0)), 0
    for query, want in brute(rows, 20):
        hits += len({i for i, _ in want} & {i for i, _ in got[query]})
        assert len(got[query]) == 20
        assert all(abs(s - np.dot(rows[query][1], rows[i][1])) < 1e-9 for i, s in got[query])
    assert hits >= 0.9 * 20 * len(got)


def test_a_third_of_equal_vectors_ties_by_id(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [1.0, 2.0, 0.5] if i % 3 == 0 else draw.normal(size=3).tolist()) for i in range(900)]
    df = spark.createDataFrame([(i, v, None, 1) for i, v in rows], SCHEMA)
    got = answers(nearest_neighbours(df, F.col("vec_id") % 20 == 0, count=5, recall=1.0))
    for query, want in brute(rows, 5):
        assert [s for _, s in got[query]] == sorted((s for _, s in got[query]), reverse=True)
        if query % 3 == 0:
            assert [i for i, _ in got[query]] == [i for i, _ in want]


def test_odd_vectors_take_no_part(spark):
    odd = [None, [], [0.0, 0.0], [None, 1.0], [NAN, 1.0], [INF, 1.0]]
    rows = [(20 * i, v, None, 1) for i, v in enumerate(odd)] + [(None, [1.0, 1.0], None, 1), (200, [1.0, 0.0], None, 1), (201, [2.0], None, 1), (220, [0.0, 3.0], None, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = answers(nearest_neighbours(df, F.col("vec_id") % 20 == 0))
    assert got == {200: [(201, 2.0), (220, 0.0)], 220: [(200, 0.0), (201, 0.0)]}
    assert nearest_neighbours(df.where("vec_id < 100"), F.lit(True)).collect() == []
    assert nearest_neighbours(df, F.lit(False)).collect() == []
