"""Linked customers on small tables made up for the test."""

from __future__ import annotations

from ledgerflow.operators.linked_customers import duplicate_holders, shared_device_rings


def test_rings_follow_chains_and_busy_devices(spark):
    # Customers 100 to 2099 share device 9; 1 and 2 share one through a payment, 2 and 3 another.
    devices = [(9, c) for c in range(100, 2100)] + [(1, 1), (2, 2), (2, 3), (2, 3), (5, 7), (None, 8), (6, None)]
    devices = spark.createDataFrame(devices, "device_id bigint, customer_id bigint")
    accounts = spark.createDataFrame([(20, 2), (20, 2), (70, 7)], "account_id bigint, customer_id bigint")
    payments = spark.createDataFrame([(20, 1), (70, None), (999, 5)], "account_id bigint, device_id bigint")
    found = {r.customer_id: (r.ring_id, r.ring_customers, r.shared_devices) for r in shared_device_rings(payments, accounts, devices).collect()}
    assert found == {1: (1, 3, 1), 2: (1, 3, 2), 3: (1, 3, 1)} | {c: (100, 2000, 1) for c in range(100, 2100)}
    assert shared_device_rings(payments.limit(0), accounts, devices.limit(0)).collect() == []


def test_matches_carry_over_both_keys(spark):
    rows = [
        (1, "012345678901", "+84 90 1"), (2, "012345678901", "a@x.vn"), (3, None, " A@X.vn"), (4, "123", "0901"), (5, "123", "other"),
        (5, "123", "other"), (6, None, " "), (7, None, ""), (8, "999999999999", None),
    ]
    found = duplicate_holders(spark.createDataFrame(rows, "customer_id bigint, id_number string, contact string")).collect()
    assert {tuple(r[c] for c in ("customer_id", "group_id", "group_size", "same_id", "same_contact")) for r in found} == {
        (1, 1, 4, True, True), (2, 1, 4, True, True), (3, 1, 4, False, True), (4, 1, 4, False, True),
    }
