"""Defaults, constraints, keyed inserts and updates, snapshots and loads."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import tables as T
from ledgerflow.schemas import TABLES
from ledgerflow.session import work_dir
from ledgerflow.sources import ingest as I

from .conftest import joins_on_one_column

NOW = datetime(2026, 12, 31, tzinfo=timezone.utc)
T0 = datetime(2026, 12, 1, tzinfo=timezone.utc)
BORN = date(1990, 1, 1)


def test_apply_defaults_fills_only_omitted_columns(spark):
    partial = spark.createDataFrame(
        [(1, 10, "savings", None), (2, 11, "checking", "blocked")],
        "account_id long, customer_id long, account_type string, status string",
    )
    rows = {r.account_id: r for r in T.apply_defaults(partial, "accounts", NOW).collect()}
    assert rows[1].status is None  # an explicit null stays null
    assert rows[2].status == "blocked"
    assert rows[1].balance == Decimal("0.00")
    assert rows[1].opened_at.replace(tzinfo=timezone.utc) == NOW


def test_enforce_constraints_lists_every_reason(spark):
    # Made-up payment rows breaking each rule once; account 5 exists.
    wide = "tx_id long, account_id long, device_id long, target_id long, amount decimal(20,2), method string, status string, tx_time timestamp"
    rows = [
        (1, 5, None, None, Decimal("10.00"), "online", "pending", T0),
        (2, 5, None, None, Decimal("10.00"), "online", "a" * 11, T0),
        (3, 5, None, None, Decimal("10000000000000000.00"), "online", "pending", T0),
        (4, 6, None, None, Decimal("1.00"), "x" * 21, "pending", T0),
        (5, None, None, None, None, "cash", "pending", None),
        (6, 5, None, None, Decimal("1.00"), "cash", "pending", T0),
        (6, 5, None, None, Decimal("2.00"), "cash", "pending", T0),
        (7, 5, None, None, Decimal("1.00"), "cash", "pending", T0),
        (7, 5, None, None, Decimal("1.00"), "cash", "pending", T0),
    ]
    payments = spark.createDataFrame(rows, wide)
    accounts = spark.createDataFrame([(5,)], "account_id long")
    got = {r.tx_id: (r.copies, r.accepted, r.reasons) for r in T.check_constraints(payments, "payments", {"account_id": accounts}).collect()}
    assert got[1] == (1, True, [])
    assert got[2] == (1, False, ["too_long:status"])
    assert got[3] == (1, False, ["out_of_range:amount"])
    assert got[4] == (1, False, ["no_parent:account_id", "too_long:method"])
    assert got[5] == (1, False, ["not_null:account_id", "not_null:amount", "not_null:tx_time"])
    assert got[6] == (2, False, ["duplicate_key"])
    assert got[7] == (2, True, [])


def test_device_addresses(spark):
    holders = spark.createDataFrame([(1,)], "customer_id long")
    devs = spark.createDataFrame(
        [
            (1, 1, "mobile", "8.8.8.8", True, T0),
            (2, 1, "mobile", "999.1.1.1", True, T0),
            (3, 1, "mobile", "", True, T0),
            (4, 1, "mobile", "2001:db8::1", True, T0),
            (5, 2, "mobile", "8.8.4.4", True, T0),
            (6, 1, "mobile", "1.2.3.4\n", True, T0),
        ],
        TABLES["devices"],
    )
    load = I.validate_devices(devs, holders)
    assert sorted(r.device_id for r in load.accepted.collect()) == [1, 4]
    reasons = {r.device_id: r.reasons for r in load.rejected.collect()}
    assert reasons == {2: ["invalid:ip_address"], 3: ["invalid:ip_address"], 5: ["no_parent:customer_id"], 6: ["invalid:ip_address"]}


def test_holders_keep_contact_with_smallest_id(spark):
    rows = [
        (3, "A", BORN, "1", "0900000001", T0),
        (2, "B", BORN, "1", "0900000001", T0),
        (4, "C", BORN, "1", "0900000001 ", T0),
        (5, None, BORN, "1", "0900000009", T0),
    ]
    load = I.validate_holders(spark.createDataFrame(rows, TABLES["holders"]))
    assert sorted(r.customer_id for r in load.accepted.collect()) == [2, 4]
    assert {r.customer_id: r.reasons for r in load.rejected.collect()} == {
        3: ["duplicate_contact"],
        5: ["not_null:full_name"],
    }


def test_insert_if_absent_replay_adds_nothing(spark):
    path = f"{work_dir(spark, 'append')}/payments"
    batch = spark.createDataFrame(
        [(1, 5, None, None, Decimal(1), "cash", "pending", T0)] * 2 + [(2, 5, None, None, Decimal(1), "cash", "pending", T0)],
        TABLES["payments"],
    )
    first = T.append_absent(spark, batch, path, "tx_id", TABLES["payments"])
    assert sorted(r.tx_id for r in first.collect()) == [1, 2]
    second = T.append_absent(spark, batch, path, "tx_id", TABLES["payments"])
    assert second.count() == 0
    assert spark.read.parquet(path).count() == 2


def test_keyed_update_and_snapshot_guard(spark, tmp_path):
    pays = spark.createDataFrame(
        [(1, 5, None, None, Decimal(1), "cash", "pending", T0), (2, 5, None, None, Decimal(1), "cash", "posted", T0)],
        TABLES["payments"],
    )
    updates = spark.createDataFrame([(1, "success"), (9, "failed")], "tx_id long, status string")
    out = T.update_tx_status(pays, updates)
    assert {r.tx_id: r.status for r in out.collect()} == {1: "success", 2: "posted"}
    assert T.update_tx_status(out, updates).collect() == out.collect()
    src = str(tmp_path / "payments")
    pays.write.parquet(src)
    with pytest.raises(ValueError):
        T.write_snapshot(out, src, [src])


def test_update_auth_flag(spark):
    auth = spark.createDataFrame(
        [(1, 10, "PIN", None, T0), (2, 11, "OTP", False, T0), (3, 12, "OTP", None, T0)], TABLES["auth_log"]
    )
    ids = spark.createDataFrame([(1,), (2,)], "auth_id long")
    got = {r.auth_id: r.success_flag for r in T.update_auth_flag(auth, ids).collect()}
    assert got == {1: True, 2: True, 3: None}


def test_fresh_ids_avoid_taken_and_are_stable(spark):
    rows = spark.range(200).withColumnRenamed("id", "tx_id")
    first = T.fresh_ids(rows, "tx_id", "auth_log", spark.createDataFrame([], "auth_id long"), "auth_id")
    ids = [r.auth_id for r in first.collect()]
    assert len(set(ids)) == 200
    # Every first-choice id is taken: each row must move to another attempt.
    taken = first.select("auth_id")
    second = T.fresh_ids(rows, "tx_id", "auth_log", taken, "auth_id")
    ids2 = [r.auth_id for r in second.collect()]
    assert len(set(ids2)) == 200 and not set(ids2) & set(ids)
    again = T.fresh_ids(rows, "tx_id", "auth_log", taken, "auth_id")
    assert sorted(r.auth_id for r in again.collect()) == sorted(ids2)


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], TABLES["payments"])
    accounts = spark.createDataFrame([], "account_id long")
    assert T.enforce_constraints(empty, accounts).count() == 0
    assert I.validate_payments(empty, accounts).accepted.count() == 0
    assert T.insert_if_absent(empty, empty, "tx_id").count() == 0
    assert empty.where(F.lit(False)).count() == 0


def test_reloading_an_extract_appends_nothing(spark):
    from .conftest import scale_dir
    from ledgerflow.sources.tables import read_table

    root = scale_dir("sf0.001")
    base = work_dir(spark, "reload")
    load = I.validate_payments(read_table(spark, root, "payments"), read_table(spark, root, "accounts"))
    first = I.load(spark, load, "payments", f"{base}/stored", f"{base}/q").count()
    again = I.load(spark, load, "payments", f"{base}/stored", f"{base}/q").count()
    assert first > 0 and again == 0
    assert spark.read.parquet(f"{base}/stored").count() == first
    reasons = spark.read.parquet(f"{base}/q").where(F.size("reasons") == 0).count()
    assert reasons == 0


def test_constraint_check_deals_busy_accounts_over_tasks(spark):
    rows = [(1, 5, None, None, Decimal("1.00"), "cash", "pending", T0), (2, 6, None, None, Decimal("1.00"), "cash", "pending", T0)]
    checked = T.enforce_constraints(spark.createDataFrame(rows, TABLES["payments"]), spark.createDataFrame([(5,)], "account_id long"))
    assert joins_on_one_column(checked, "account_id") == []
    assert {r.tx_id: r.reasons for r in checked.collect()} == {1: [], 2: ["no_parent:account_id"]}


def test_fresh_ids_read_the_rows_once_to_find_collisions(spark, monkeypatch):
    rows, plans = spark.range(50).withColumnRenamed("id", "tx_id"), []
    frame = type(rows)
    take = frame.take
    monkeypatch.setattr(frame, "take", lambda df, n: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or take(df, n))
    taken = spark.createDataFrame([(1,), (1,), (None,)], "auth_id long")
    assert T.fresh_ids(rows, "tx_id", "auth_log", taken, "auth_id").select("auth_id").distinct().count() == 50
    assert [plan.count("Range (") for plan in plans] == [1]
