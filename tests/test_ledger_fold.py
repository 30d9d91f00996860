"""The array fold of a ledger batch equals the row-by-row fold."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import ledger as L

from .conftest import joins_on_one_column


def _random_batch(rng, n_accounts, max_entries):
    accounts, roles, amounts = [], [], []
    for a in sorted(rng.choice(10_000, size=n_accounts, replace=False)):
        accounts.append(a)
        roles.append(L.OPEN)
        amounts.append(int(rng.integers(-50, 300)))
        for _ in range(int(rng.integers(0, max_entries))):
            accounts.append(a)
            roles.append(int(rng.choice([L.APPLY, L.TEST, L.DEBIT, L.CREDIT])))
            amounts.append(int(rng.integers(-200, 150)))
    return np.array(accounts, dtype=np.int64), np.array(roles, dtype=np.int64), np.array(amounts, dtype=np.int64)


@pytest.mark.parametrize("seed", range(20))
@pytest.mark.parametrize("passes", [1, 3, 16])
def test_array_fold_equals_row_fold(seed, passes, monkeypatch):
    monkeypatch.setattr(L, "VECTOR_PASSES", passes)
    rng = np.random.default_rng(seed)
    acc, roles, amt = _random_batch(rng, int(rng.integers(1, 30)), 40)
    # Half the batches continue an account carried in from the previous batch.
    if seed % 2:
        keep = acc != acc[0]
        keep[: int(np.argmax(acc != acc[0])) or len(acc)] = True
        keep &= ~((acc == acc[0]) & (roles == L.OPEN))
        acc, roles, amt = acc[keep], roles[keep], amt[keep]
        if len(acc) == 0:
            return
        # An account carried in has its opening row in an earlier batch.
        carry = (int(acc[0]), int(rng.integers(0, 500))) if roles[0] != L.OPEN else (None, 0)
    else:
        carry = (None, 0)
    want = L._fold_rows(acc.tolist(), roles.tolist(), amt.tolist(), *carry)
    got = L._fold_batch(acc, roles, amt, *carry)
    assert got[0].tolist() == want[0].tolist()
    assert got[1].tolist() == want[1].tolist()


def test_fold_closes_every_account_once_across_batches():
    rng = np.random.default_rng(7)
    acc, roles, amt = _random_batch(rng, 12, 30)
    pdf = pd.DataFrame({"account_id": acc, "tx_id": np.arange(len(acc)), "seq": 0, "role": roles, "amount": amt})
    # Made-up cut points split accounts across Arrow batches.
    cuts = [0, 5, 6, 40, len(pdf) // 2, len(pdf)]
    batches = [pdf.iloc[a:b] for a, b in zip(cuts, cuts[1:])]
    out = pd.concat(list(L._fold(iter(batches))))
    closes = out[out["role"] == L.CLOSE]
    assert sorted(closes["account_id"]) == sorted(set(acc.tolist()))
    _, after = L._fold_rows(acc.tolist(), roles.tolist(), amt.tolist(), None, 0)
    last = {a: b for a, b in zip(acc.tolist(), after.tolist())}
    assert dict(zip(closes["account_id"], closes["balance"])) == last


def test_running_balances_never_gather_a_busy_account(spark):
    entries = spark.range(1, 5).selectExpr(
        "1L AS account_id", "timestamp_seconds(id) AS tx_time", "id AS tx_id", "0 AS seq", f"{L.APPLY} AS role", "id * 10 AS amount"
    )
    found = L.running_balances(entries, spark.createDataFrame([(1, 500)], "account_id long, opening long"))
    assert joins_on_one_column(found, "account_id") == []
    assert sorted((r.tx_id, r.role, r.balance) for r in found.collect()) == [
        (0, L.CLOSE, 600), (1, L.APPLY, 510), (2, L.APPLY, 530), (3, L.APPLY, 560), (4, L.APPLY, 600)
    ]


def test_closing_balances_need_no_second_pass_over_the_entries(spark):
    entries = spark.range(1, 5).selectExpr(
        "id % 2 AS account_id", "timestamp_seconds(id) AS tx_time", "id AS tx_id", "0 AS seq", f"{L.APPLY} AS role", "id * 10 AS amount"
    )
    found = L.running_balances(entries, spark.createDataFrame([(0, 5), (1, 7)], "account_id long, opening long"))
    assert "Range (" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.account_id, r.balance) for r in found.where(F.col("role") == L.CLOSE).collect()) == [(0, 65), (1, 47)]
