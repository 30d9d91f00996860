"""Statements and reconciliation on small tables made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from ledgerflow.operators.statements import monthly_account_statements, reconcile_settlement

from .conftest import joins_on_one_column

PAYMENTS = "tx_id bigint, account_id bigint, device_id bigint, target_id bigint, amount decimal(18,2), status string, tx_time timestamp"


def at(month):
    return datetime(2026, month, 28, 23, 59, tzinfo=timezone.utc)


def test_statements_follow_backwards_without_gaps(spark):
    rows = [
        (1, 1, None, None, 100, "success", at(1)), (1, 1, None, None, 100, "success", at(1)), (2, 1, None, 2, 30, "success", at(3)),
        (3, 1, None, 1, 5, "success", at(4)), (4, 1, None, None, 999, "failed", at(6)), (5, 9, None, 2, 7, "success", at(1)),
    ]
    payments = spark.createDataFrame([(*r[:4], Decimal(r[4]), *r[5:]) for r in rows], PAYMENTS)
    accounts = spark.createDataFrame([(1, Decimal(50)), (1, Decimal(50)), (2, Decimal(0))], "account_id bigint, balance decimal(18,2)")
    found = {(r.account_id, r.month.month): tuple(map(int, r[2:])) for r in monthly_account_statements(payments, accounts).collect()}
    assert found == {
        (1, 1): (-20, 100, 0, 80), (1, 2): (80, 0, 0, 80), (1, 3): (80, 0, 30, 50), (1, 4): (50, 5, 5, 50),
        (2, 1): (-37, 7, 0, -30), (2, 2): (-30, 0, 0, -30), (2, 3): (-30, 30, 0, 0), (2, 4): (0, 0, 0, 0),
    }
    assert monthly_account_statements(payments.where("status = 'none'"), accounts).collect() == []


def test_every_issue_is_found(spark):
    # Device 1 belongs to the owner of account 1, device 2 to somebody else.
    own, other, big, small = 1, 2, 20_000_000, 5
    cases = {
        1: ((own, 3, small, "success"), [True], [], set()),
        2: (None, [True], [], {"no_payment"}),
        3: ((own, 3, small, "pending"), [], [4], {"not_due"}),
        4: ((None, None, small, "failed"), [], [], {"failed_deposit"}),
        5: ((other, 3, small, "success"), [True], [], {"untrusted_success", "untrusted_auth"}),
        6: ((own, 3, small, "success"), [], [2], {"missing_auth", "needless_tag"}),
        7: ((own, 3, small, "failed"), [False, None], [], {"repeated_auth", "wrong_auth"}),
        8: ((own, 3, big, "failed"), [False], [3], {"missing_tag"}),
        9: ((other, 3, small, "failed"), [], [], {"missing_tag"}),
        10: ((own, 3, big, "failed"), [False], [2], set()),
    }
    payments = [(i, 1, p[0], p[1], Decimal(p[2]), p[3], at(1)) for i, (p, *_) in cases.items() if p]
    records = [(10 * i + k, i, ok) for i, (_, auth, *_) in cases.items() for k, ok in enumerate(auth)]
    flags = [(10 * i + k, i, n) for i, (_, _, tags, _) in cases.items() for k, n in enumerate(tags)]
    found = reconcile_settlement(
        spark.createDataFrame(payments * 2, PAYMENTS),
        spark.createDataFrame([(1, 5)], "account_id bigint, customer_id bigint"),
        spark.createDataFrame([(1, 5), (2, 6)], "device_id bigint, customer_id bigint"),
        spark.createDataFrame(records * 2, "auth_id bigint, tx_id bigint, success_flag boolean"),
        spark.createDataFrame(flags * 2, "risk_id bigint, tx_id bigint, severity smallint"),
    ).collect()
    assert sorted((r.tx_id, r.issue) for r in found) == sorted((i, issue) for i, (*_, issues) in cases.items() for issue in issues)


def test_reconciliation_deals_busy_accounts_and_missing_devices_over_tasks(spark):
    found = reconcile_settlement(
        spark.createDataFrame([(1, 1, None, None, Decimal(-5), "failed", at(1)), (2, 1, 3, 4, Decimal(5), "success", at(1))], PAYMENTS),
        spark.createDataFrame([(1, 5)], "account_id bigint, customer_id bigint"),
        spark.createDataFrame([(3, 5)], "device_id bigint, customer_id bigint"),
        spark.createDataFrame([(1, 9, True)], "auth_id bigint, tx_id bigint, success_flag boolean"),
        spark.createDataFrame([], "risk_id bigint, tx_id bigint, severity smallint"),
    )
    assert joins_on_one_column(found, "account_id") == joins_on_one_column(found, "device_id") == []
    assert sorted((r.tx_id, r.issue) for r in found.collect()) == [(2, "missing_auth"), (9, "no_payment")]


def test_payments_meet_their_records_before_accounts_and_devices(spark):
    # Made-up rows: a record and a flag without a payment id, and payments without a status or an id.
    unnamed = (None, 1, 3, 4, Decimal(5), "success", at(1))
    payments = [(1, None, None, 4, Decimal(5), "failed", at(1)), (2, 1, 3, 4, Decimal(5), None, at(1))]
    for rows, issue in ((payments, "no_payment"), ([*payments, unnamed], "needless_tag")):
        found = reconcile_settlement(
            spark.createDataFrame(rows, PAYMENTS),
            spark.createDataFrame([(1, 5), (None, 6)], "account_id bigint, customer_id bigint"),
            spark.createDataFrame([(3, 5), (None, 6)], "device_id bigint, customer_id bigint"),
            spark.createDataFrame([(1, None, True), (2, 2, True)], "auth_id bigint, tx_id bigint, success_flag boolean"),
            spark.createDataFrame([(1, None, 4)], "risk_id bigint, tx_id bigint, severity smallint"),
        )
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert -1 < plan.find("Join LeftOuter") < plan.find("Join FullOuter")
        assert sorted((str(r.tx_id), r.issue) for r in found.collect()) == [("1", "missing_tag"), ("None", issue)]
