"""Settlement: hand-worked scenario, dependency chains, a serial model and publishing."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerflow.operators import settlement as S
from ledgerflow.operators.reports import failure_leaderboard
from ledgerflow.plans import daily as D
from ledgerflow.policy import DEFAULT_POLICY
from ledgerflow.schemas import TABLES
from ledgerflow.session import work_dir
from ledgerflow.sources.tables import read_tables, table_path

from .conftest import scale_dir
from .serial_model import settle_serial

M = Decimal("1000000")
DAY1 = datetime(2026, 12, 1, 10, 0, tzinfo=timezone.utc)
DAY2 = datetime(2026, 12, 2, 10, 0, tzinfo=timezone.utc)


def frames(spark, holders=(), accounts=(), devices=(), payments=(), answers=(), auth_log=(), risk_tag=()):
    def df(rows, table):
        return spark.createDataFrame(list(rows), TABLES[table])

    return {
        "holders": df(holders, "holders"),
        "accounts": df(accounts, "accounts"),
        "devices": df(devices, "devices"),
        "payments": df(payments, "payments"),
        "auth_responses": df(answers, "auth_responses"),
        "auth_log": df(auth_log, "auth_log"),
        "risk_tag": df(risk_tag, "risk_tag"),
    }


def run(t, policy=DEFAULT_POLICY, as_of=None):
    return S.settle(t["payments"], t["accounts"], t["devices"], t["auth_responses"], policy, as_of)


# Made-up bank: customers 1..3, accounts A1=11, A2=12 (customer 1), B1=21 (2), K1=31 (3);
# devices D1=101 (1), D2=201 (2, inactive), D3=301 (3); 999 is no account.
A1, A2, B1, K1, ZZ = 11, 12, 21, 31, 999
D1, D2 = 101, 201

GOLDEN = [
    # tx, day, account, target, device, amount (millions), auth_ok
    (1, 1, A1, None, None, 15, None),
    (2, 1, A1, B1, D1, 5, True),
    (3, 1, A2, B1, D1, 1, True),
    (4, 1, A1, B1, D1, 9, False),
    (5, 1, A1, B1, D1, 10, False),
    (6, 1, A1, B1, D1, 11, False),
    (7, 1, A1, B1, D2, 1, True),
    (8, 1, A1, B1, None, 500, True),
    (9, 1, B1, K1, D2, 6, True),
    (10, 1, K1, None, None, -7, None),
    (11, 1, K1, None, None, -6, None),
    (12, 1, B1, A1, D2, 1, False),
    (13, 1, A2, A2, D1, 8, True),
    (14, 2, A1, B1, D1, 1, False),
    (15, 2, K1, None, None, 0, None),
    (16, 2, A1, ZZ, D1, 12, True),
]

EXPECTED = {
    1: ("success", None, None, None),
    2: ("success", "PIN", None, 1),
    3: ("success", "OTP", None, 3),
    4: ("auth_failed", "Biometric", 3, 3),
    5: ("auth_failed", "Biometric", 3, 3),
    6: ("auth_failed", "OTP", 2, 2),
    7: ("untrusted", None, 4, None),
    8: ("untrusted", None, 4, None),
    9: ("success", "PIN", None, 1),
    10: ("insufficient", None, None, None),
    11: ("success", None, None, None),
    12: ("insufficient", None, None, None),
    13: ("success", "OTP", None, 3),
    14: ("auth_failed", "PIN", None, 1),
    15: ("success", None, None, None),
    16: ("success", "Biometric", None, 2),
}


def golden_tables(spark):
    now = DAY1 - timedelta(days=30)
    holders = [(c, f"Khách {c}", None, "012345678901", f"09000000{c:02d}", now) for c in (1, 2, 3)]
    accounts = [
        (A1, 1, "checking", "active", 100 * M, now),
        (A2, 1, "savings", "active", 50 * M, now),
        (B1, 2, "checking", "active", Decimal(0), now),
        (K1, 3, "checking", "active", Decimal(0), now),
    ]
    devices = [(D1, 1, "mobile", "1.2.3.4", True, now), (D2, 2, "mobile", "1.2.3.5", False, now), (301, 3, "desktop", "1.2.3.6", True, now)]
    payments, answers = [], []
    for tx, day, acc, tgt, dev, amt, ok in GOLDEN:
        ts = (DAY1 if day == 1 else DAY2) + timedelta(minutes=tx)
        payments.append((tx, acc, dev, tgt, Decimal(amt) * M, "online", "pending", ts))
        if ok is not None:
            answers.append((tx, ok, "OTP" if tx == 6 else "Biometric", ts + timedelta(seconds=30)))
    return frames(spark, holders, accounts, devices, payments, answers)


def test_golden_scenario(spark):
    t = golden_tables(spark)
    s = run(t)
    got = {r.tx_id: r for r in s.outcomes.collect()}
    for tx, (outcome, auth_type, severity, tier) in EXPECTED.items():
        r = got[tx]
        assert (r.outcome, r.auth_type, r.tag_severity, r.tier) == (outcome, auth_type, severity, tier), tx
        assert r.status == ("success" if outcome == "success" else "failed")
    closing = {r.account_id: r.closing_balance for r in s.balances.collect()}
    assert closing == {A1: 98 * M, A2: 49 * M, B1: 0, K1: 0}
    assert got[16].target_credited is False
    assert got[13].source_balance_after == 49 * M


def test_golden_publish_and_leaderboard(spark):
    t = golden_tables(spark)
    s = run(t)
    store = D.TableStore(spark, work_dir(spark, "golden-store"))
    store.commit(t)
    run_dir = work_dir(spark, "golden-run")
    D.publish_settlement(store, s, run_dir)
    auth = store.read("auth_log").collect()
    assert len(auth) == 9
    assert Counter(r.success_flag for r in auth) == {True: 5, False: 4}
    assert Counter(r.severity for r in store.read("risk_tag").collect()) == {4: 2, 3: 2, 2: 1}
    board = failure_leaderboard(store.read("payments"), store.read("accounts"), store.read("auth_log"), store.read("risk_tag"))
    assert {(r.fail_type, r.customer_id, r.total_failures) for r in board.collect()} == {
        ("Biometric", 1, 2),
        ("OTP", 1, 1),
        ("PIN", 1, 1),
        ("UNTRUSTED DEVICES", 1, 2),
    }
    # Publishing the same run again adds nothing.
    D.publish_settlement(store, s, run_dir)
    assert store.read("auth_log").count() == 9
    assert store.read("risk_tag").count() == 5
    # Settling the published tables again changes nothing: no payment is pending.
    again = S.settle(store.read("payments"), store.read("accounts"), store.read("devices"), store.read("auth_responses"))
    assert again.outcomes.count() == 0
    assert {r.account_id: r.closing_balance for r in again.balances.collect()} == {A1: 98 * M, A2: 49 * M, B1: 0, K1: 0}


def chain_tables(spark, n, first_balance):
    now = DAY1 - timedelta(days=1)
    accounts = [(i, i, "checking", "active", Decimal(first_balance if i == 0 else 0), now) for i in range(n + 1)]
    devices = [(1000 + i, i, "mobile", "1.1.1.1", True, now) for i in range(n + 1)]
    payments = [(50 + i, i, 1000 + i, i + 1, Decimal(1), "online", "pending", DAY1 + timedelta(seconds=i)) for i in range(n)]
    answers = [(50 + i, True, "OTP", DAY1) for i in range(n)]
    return frames(spark, accounts=accounts, devices=devices, payments=payments, answers=answers)


def test_long_unfunded_chain_settles_in_one_round(spark):
    s = run(chain_tables(spark, 40, 0))
    assert s.rounds == 1
    assert {r.outcome for r in s.outcomes.collect()} == {"insufficient"}
    assert {r.closing_balance for r in s.balances.collect()} == {Decimal(0)}


@pytest.mark.parametrize("cell_accounts", [2, 100])
def test_funded_chain_moves_the_money_to_the_end(spark, cell_accounts):
    s = run(chain_tables(spark, 6, 1), replace(DEFAULT_POLICY, cell_accounts=cell_accounts))
    assert {r.outcome for r in s.outcomes.collect()} == {"success"}
    closing = {r.account_id: r.closing_balance for r in s.balances.collect()}
    assert closing[6] == 1 and sum(closing.values()) == 1


def _rows(path):
    return pq.read_table(path).to_pylist()


def compare_with_serial(spark, root, policy=DEFAULT_POLICY):
    t = read_tables(spark, root)
    s = run(t, policy)
    got = {r["tx_id"]: r.asDict() for r in s.outcomes.collect()}
    want, _, closing = settle_serial(*[_rows(table_path(root, n)) for n in ("payments", "accounts", "devices", "auth_responses")])
    assert set(got) == set(want)
    keys = ["kind", "outcome", "status", "tier", "auth_type", "auth_success", "tag_severity", "tag_reason",
            "applied", "target_credited", "source_balance_after", "target_balance_after"]
    bad = [(tx, k, got[tx][k], w.get(k)) for tx, w in want.items() for k in keys if got[tx][k] != w.get(k)]
    assert bad == []
    bal = {r.account_id: r.closing_balance for r in s.balances.collect()}
    assert {a: bal[a] for a in closing} == closing


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_serial_model(spark, scale):
    compare_with_serial(spark, scale_dir(scale))


def random_tables(spark, seed):
    rng = random.Random(seed)
    now = DAY1 - timedelta(days=1)
    n_acc = 6
    accounts = [(i, i % 4, "checking", "active", Decimal(rng.choice([0, 1, 3, 8, -2])), now) for i in range(n_acc)]
    devices = [(100 + c, c, "mobile", "1.1.1.1", True, now) for c in range(4)]
    payments, answers = [], []
    for tx in range(40):
        ts = DAY1 + timedelta(minutes=rng.randrange(0, 2000))
        acc = rng.randrange(n_acc + 1)  # n_acc is no account
        kind = rng.random()
        if kind < 0.2:
            payments.append((tx, acc, None, None, Decimal(rng.randrange(0, 5)), "cash", "pending", ts))
        elif kind < 0.45:
            payments.append((tx, acc, None, None, Decimal(-rng.randrange(1, 5)), "cash", "pending", ts))
        else:
            tgt = rng.choice([rng.randrange(n_acc), acc, 77])
            dev = rng.choice([100 + acc % 4, 100 + (acc + 1) % 4, None, 555])
            amt = Decimal(rng.choice([1, 2, 4, 15_000_000, -1]))
            payments.append((tx, acc, dev, tgt, amt, "online", "pending", ts))
            if rng.random() < 0.9:
                answers.append((tx, rng.random() < 0.7, rng.choice(["OTP", "Biometric"]), ts))
    # Settled history on the same days feeds the daily volume.
    for tx in range(1000, 1010):
        payments.append((tx, rng.randrange(n_acc), None, None, Decimal(9_000_000), "cash", "success", DAY1))
    return frames(spark, accounts=accounts, devices=devices, payments=payments, answers=answers)


def test_only_cells_with_changed_credits_are_folded_again(spark, monkeypatch):
    folded = []

    def fold_cells(entries, openings, fold=S.L.fold_cells):
        folded.append({r.cell for r in openings.select("cell").distinct().collect()})
        return fold(entries, openings)

    monkeypatch.setattr(S.L, "fold_cells", fold_cells)
    t = chain_tables(spark, 8, 0)
    s = run(t, replace(DEFAULT_POLICY, cell_accounts=2))
    assert {r.outcome for r in s.outcomes.collect()} == {"insufficient"}
    assert {r.closing_balance for r in s.balances.collect()} == {Decimal(0)}
    assert len(folded) == s.rounds > 1
    assert all(0 < len(again) < len(folded[0]) for again in folded[1:])


@pytest.mark.parametrize("seed, cell_accounts", [(1, 100), (2, 100), (3, 100), (1, 2), (2, 1), (3, 2)])
def test_random_batches_match_serial_model(spark, seed, cell_accounts):
    """Also with connected accounts cut into cells that have to agree."""
    t = random_tables(spark, seed)
    s = run(t, replace(DEFAULT_POLICY, cell_accounts=cell_accounts))
    got = {r["tx_id"]: r.asDict() for r in s.outcomes.collect()}
    rows = {k: [r.asDict() for r in t[k].collect()] for k in ("payments", "accounts", "devices", "auth_responses")}
    want, _, closing = settle_serial(rows["payments"], rows["accounts"], rows["devices"], rows["auth_responses"])
    keys = ["outcome", "tier", "auth_type", "tag_severity", "source_balance_after", "target_balance_after", "target_credited"]
    assert {tx: tuple(got[tx][k] for k in keys) for tx in want} == {tx: tuple(w.get(k) for k in keys) for tx, w in want.items()}
    assert {r.account_id: r.closing_balance for r in s.balances.collect()} == closing


def test_partitioning_does_not_matter(spark):
    t = random_tables(spark, 7)
    first = sorted(tuple(r) for r in S.settle_batch_view(run(t)).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        second = sorted(tuple(r) for r in S.settle_batch_view(run(t)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second


def test_empty_queue_changes_nothing(spark):
    t = golden_tables(spark)
    t["payments"] = t["payments"].limit(0)
    s = run(t)
    assert s.outcomes.count() == 0
    assert {r.account_id: r.closing_balance for r in s.balances.collect()} == {A1: 100 * M, A2: 50 * M, B1: 0, K1: 0}


def test_as_of_date_gives_other_days_pin(spark):
    t = golden_tables(spark)
    s = run(t, as_of=DAY2.date())
    got = {r.tx_id: (r.tier, r.auth_type) for r in s.outcomes.collect()}
    # Day-1 transfers up to 10 million fall back to PIN; high value keeps tier 2.
    assert got[4] == (1, "PIN") and got[3] == (1, "PIN") and got[6] == (2, "OTP")
    assert got[16] == (2, "Biometric")


def test_publish_survives_a_stop_after_any_write(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    t, write = golden_tables(spark), DataFrameWriter.parquet
    s = run(t)
    s = S.Settlement(s.outcomes.cache(), s.balances.cache(), rounds=0)
    store, run_dir = D.TableStore(spark, work_dir(spark, "stopped-store")), work_dir(spark, "stopped-run")
    store.commit(t)
    before, stops = store.versions(), 0
    while True:
        left = [1]  # the next run may finish one write that an earlier one did not

        def stopping(self, path, *args, **kwargs):
            if path not in written and not left:
                raise InterruptedError(path)
            if path not in written:
                left.pop()
            write(self, path, *args, **kwargs)
            written.add(path)

        written = set() if not stops else written
        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        try:
            D.publish_settlement(store, s, run_dir)
            break
        except InterruptedError:
            stops += 1
            assert store.versions() == before  # all tables change together, or none
    assert stops == 6  # two files of records, four tables and the commit
    assert store.versions() == {name: v + (name in ("payments", "accounts", "auth_log", "risk_tag")) for name, v in before.items()}
    assert store.read("auth_log").count() == 9 and store.read("risk_tag").count() == 5
    assert store.read("payments").where("status = 'pending'").count() == 0
