"""Loads, stored settlement results and dense numbering keep every row exactly once."""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators.synth import dense_index
from ledgerflow.operators.tables import append_absent, not_stored
from ledgerflow.plans.daily import DAILY_SETTLEMENT_SQL, TableStore, daily_audit_and_settle, publish_settlement
from ledgerflow.schemas import TABLES
from ledgerflow.sources import ingest
from ledgerflow.sources.tables import read_table, read_tables

from .conftest import assert_same, joins_on_one_column


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_dense_index_numbers_a_million_rows_once(spark):
    rows = dense_index(spark.range(1_000_000, numPartitions=7), F.xxhash64("id"), "n")
    found = rows.agg(F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n"), F.countDistinct("id")).first()
    assert tuple(found) == (1_000_000, 1_000_000, 0, 999_999, 1_000_000)


def test_damaged_table_stops_the_load(spark, sf_small):
    path = folder()
    with open(f"{path}/part-0.parquet", "w") as file:
        file.write("deliberately damaged for the test")
    with pytest.raises(Exception):
        append_absent(spark, read_table(spark, sf_small, "payments"), path, "tx_id", TABLES["payments"])


def test_second_load_adds_nothing(spark, sf_small):
    base = folder()
    counts = []
    for _ in range(2):
        result = ingest.validate_payments(read_table(spark, sf_small, "payments"), read_table(spark, sf_small, "accounts"))
        ingest.load(spark, result, "payments", f"{base}/stored", f"{base}/quarantine")
        counts.append([spark.read.parquet(f"{base}/{x}").count() for x in ("stored", "quarantine")])
    assert counts[0] == counts[1]
    assert min(counts[0]) > 0


def test_settlement_is_stored_once(spark, sf_small):
    s, store, run = jobs.settle_and_store(spark, sf_small)
    names = ("payments", "accounts", "auth_log", "risk_tag")
    before = {n: store.read(n).count() for n in names}
    status = store.read("payments").join(s.outcomes.select("tx_id", F.col("status").alias("new")), "tx_id")
    assert status.where("status <> new").count() == 0
    records = spark.read.parquet(f"{run}/records/auth_log")
    assert records.join(store.read("auth_log"), "auth_id", "left_anti").count() == 0
    publish_settlement(store, s, run)
    assert {n: store.read(n).count() for n in names} == before


def test_daily_plan_restarts_without_change(spark, sf_small):
    base = folder()
    tables = read_tables(spark, sf_small)
    first = daily_audit_and_settle(spark, tables, f"{base}/store", f"{base}/run")
    store = TableStore(spark, f"{base}/store")
    outcomes, stored = sorted(map(tuple, first.collect())), {n: store.read(n).count() for n in TABLES}
    again = daily_audit_and_settle(spark, tables, f"{base}/store", f"{base}/run")
    assert sorted(map(tuple, again.collect())) == outcomes
    assert {n: store.read(n).count() for n in TABLES} == stored
    assert spark.read.parquet(f"{base}/run/audit").count() == 15


def test_daily_plan_settles_the_loaded_tables(spark, odd_dir):
    assert_same(jobs.daily_audit_and_settle(spark, odd_dir), odd_dir, DAILY_SETTLEMENT_SQL)


def test_differing_copies_are_all_quarantined_and_busy_accounts_dealt_over_tasks(spark):
    # Made-up deliveries: the same payment twice, and once with another method.
    rows = [(1, 5, None, None, Decimal("1.00"), method, "pending", datetime(2026, 12, 1)) for method in ("cash", "cash", "online")]
    result = ingest.validate_payments(spark.createDataFrame(rows, TABLES["payments"]), spark.createDataFrame([(5,)], "account_id long"))
    assert result.accepted.count() == 0
    assert [r.reasons for r in result.rejected.collect()] == [["duplicate_key"]] * 3
    assert joins_on_one_column(result.rejected, "account_id") == []


def test_first_load_compares_and_sorts_nothing_again(spark, sf_small):
    payments, accounts = (read_table(spark, sf_small, t) for t in ("payments", "accounts"))
    accepted = ingest.validate_payments(payments, accounts).accepted
    new = not_stored(accepted, TableStore(spark, folder()).read("payments"), "tx_id")
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
    assert new.count() == new.select("tx_id").distinct().count() > 0


def test_loads_look_for_differing_copies_among_keys_alone(spark, monkeypatch):
    # Made-up deliveries: payment 1 comes in two versions, payment 2 twice alike, one payment has no id.
    rows = [(i, 5, None, None, Decimal("1.00"), m, "pending", datetime(2026, 12, 1)) for i, m in ((1, "a"), (1, "b"), (2, "a"), (2, "a"), (None, "a"))]
    plans, store = [], ingest.cut_lineage
    monkeypatch.setattr(ingest, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df))
    result = ingest.validate_payments(spark.createDataFrame(rows, TABLES["payments"]), spark.createDataFrame([(5,)], "account_id long"))
    assert plans and not any("Window" in plan for plan in plans)
    assert [r.tx_id for r in result.accepted.collect()] == [2]
    assert sorted((str(r.tx_id), *r.reasons) for r in result.rejected.collect()) == [
        ("1", "duplicate_key"), ("1", "duplicate_key"), ("None", "not_null:tx_id"),
    ]
