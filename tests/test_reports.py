"""Customer reports on small tables made up for the test."""

from __future__ import annotations

from decimal import Decimal

from ledgerflow.operators.reports import customer_risk_profile


def test_profile_sums_payments_by_account_before_it_looks_for_owners(spark):
    payments = [
        (1, 1, 100, "success"), (1, 1, 100, "success"), (2, 1, -30, "success"), (3, 2, 7, "failed"), (4, 2, None, "success"),
        (5, 3, 9, "pending"), (6, 8, 9, "success"), (7, None, 9, "success"), (8, 4, 1, None),
    ]
    rows = [(t, a, None if x is None else Decimal(x), s) for t, a, x, s in payments]
    found = customer_risk_profile(
        spark.createDataFrame(rows, "tx_id bigint, account_id bigint, amount decimal(18,2), status string"),
        spark.createDataFrame([(1, 5), (1, 5), (2, 5), (3, None), (4, None), (9, 6)], "account_id bigint, customer_id bigint"),
        spark.createDataFrame([(1, 3, False), (1, 3, False), (2, 3, False), (3, 1, True), (4, None, False)], "auth_id bigint, tx_id bigint, success_flag boolean"),
        spark.createDataFrame([(1, 3, 4), (2, 1, 4), (3, 1, 2), (3, 6, 4)], "risk_id bigint, tx_id bigint, severity smallint"),
    )
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [account_id" in plan.split("Join Inner")[1].split("Relation")[0].split("LogicalRDD")[0]
    assert {r.customer_id: tuple(map(int, r[1:])) for r in found.collect()} == {5: (4, 1, 0, 2, 2, 130), None: (2, 0, 1, 0, 0, 0)}
