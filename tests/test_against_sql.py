"""Every operator with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerflow import jobs
from ledgerflow.operators import integrity, linked_customers, quality, reports, rules, statements, tables
from ledgerflow.sources import ingest
from ledgerflow.sources import tables as source_tables

from .conftest import assert_same, scale_dir

CASES = {
    "risk_summary": (jobs.risk_summary, reports.RISK_SUMMARY_SQL),
    "failure_leaderboard": (jobs.failure_leaderboard, reports.FAILURE_LEADERBOARD_SQL),
    "failed_auth_attempts": (jobs.failed_auth_attempts, reports.FAILED_AUTH_ATTEMPTS_SQL),
    "untrusted_device_attempts": (jobs.untrusted_device_attempts, reports.UNTRUSTED_DEVICE_ATTEMPTS_SQL),
    "auth_failure_counts": (jobs.auth_failure_counts, reports.AUTH_FAILURE_COUNTS_SQL),
    "untrusted_failure_counts": (jobs.untrusted_failure_counts, reports.UNTRUSTED_FAILURE_COUNTS_SQL),
    "top_auth_failures": (jobs.top_auth_failures, reports.TOP_AUTH_FAILURES_SQL),
    "top_untrusted_customers": (jobs.top_untrusted_customers, reports.TOP_UNTRUSTED_CUSTOMERS_SQL),
    "customer_risk_profile": (jobs.customer_risk_profile, reports.CUSTOMER_RISK_PROFILE_SQL),
    "daily_payment_report": (jobs.daily_payment_report, reports.DAILY_PAYMENT_REPORT_SQL),
    "customer_failure_rate_by_day": (jobs.customer_failure_rate_by_day, reports.CUSTOMER_FAILURE_RATE_BY_DAY_SQL),
    "dq_not_null": (jobs.dq_not_null, quality.DQ_NOT_NULL_SQL),
    "dq_unique": (jobs.dq_unique, quality.DQ_UNIQUE_SQL),
    "dq_id_format": (jobs.dq_id_format, quality.DQ_ID_FORMAT_SQL),
    "dq_foreign_key": (jobs.dq_foreign_key, quality.DQ_FOREIGN_KEY_REPORT_SQL),
    "dq_suite": (jobs.dq_suite, quality.DQ_SUITE_SQL),
    "dq_violation_samples": (jobs.dq_violation_samples, quality.DQ_VIOLATION_SAMPLES_SQL),
    "orphan_transfer_targets": (jobs.orphan_transfer_targets, integrity.ORPHAN_TRANSFER_TARGETS_SQL),
    "duplicate_payment_deliveries": (jobs.duplicate_payment_deliveries, integrity.DUPLICATE_PAYMENT_DELIVERIES_SQL),
    "late_payment_backlog": (jobs.late_payment_backlog, integrity.LATE_PAYMENT_BACKLOG_SQL),
    "shared_device_rings": (jobs.shared_device_rings, linked_customers.SHARED_DEVICE_RINGS_SQL),
    "duplicate_holders": (jobs.duplicate_holders, linked_customers.DUPLICATE_HOLDERS_SQL),
    "monthly_account_statements": (jobs.monthly_account_statements, statements.MONTHLY_ACCOUNT_STATEMENTS_SQL),
    "reconcile_settlement": (jobs.reconcile_settlement, statements.RECONCILE_SETTLEMENT_SQL),
    "pending_transactions": (jobs.pending_transactions, rules.PENDING_TRANSACTIONS_SQL),
    "transaction_kind": (jobs.transaction_kind, rules.TRANSACTION_KIND_SQL),
    "high_value_transfers": (jobs.high_value_transfers, rules.HIGH_VALUE_TRANSFERS_SQL),
    "band_crossing": (jobs.band_crossing, rules.BAND_CROSSING_SQL),
    "auth_tier": (jobs.auth_tier, rules.AUTH_TIER_SQL),
    "account_device_pairs": (jobs.account_device_pairs, rules.ACCOUNT_DEVICE_PAIRS_SQL),
    "device_trust": (jobs.device_trust, rules.DEVICE_TRUST_SQL),
    "attach_auth_outcome": (jobs.attach_auth_outcome, rules.ATTACH_AUTH_OUTCOME_SQL),
    "daily_customer_volume": (jobs.daily_customer_volume, rules.DAILY_CUSTOMER_VOLUME_SQL),
    "daily_limit_breach": (jobs.daily_limit_breach, rules.DAILY_LIMIT_BREACH_SQL),
    "running_daily_volume": (jobs.running_daily_volume, rules.RUNNING_DAILY_VOLUME_SQL),
    "enforce_constraints": (jobs.enforce_constraints, tables.ENFORCE_CONSTRAINTS_SQL),
    "ingest_payments": (jobs.ingest_payments, ingest.INGEST_PAYMENTS_SQL),
    "ingest_holders": (jobs.ingest_holders, ingest.INGEST_HOLDERS_SQL),
    "ingest_accounts": (jobs.ingest_accounts, ingest.INGEST_ACCOUNTS_SQL),
    "ingest_devices": (jobs.ingest_devices, ingest.INGEST_DEVICES_SQL),
    "ingest_auth_responses": (jobs.ingest_auth_responses, ingest.INGEST_AUTH_RESPONSES_SQL),
    "sql_query": (jobs.sql_query_risk_summary, reports.RISK_SUMMARY_SQL),
    "table_scan": (jobs.table_scan_payments, source_tables.PAYMENTS_SCAN_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    fn, sql = CASES[name]
    root = scale_dir(scale)
    assert_same(fn(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_day_transactions(spark, scale):
    root = scale_dir(scale)
    day = date(2026, 12, 29)
    assert_same(jobs.customer_day_transactions(spark, root, day), root, rules.CUSTOMER_DAY_TRANSACTIONS_SQL.format(day=day))


def test_leaderboard_ties_break_by_smaller_customer(spark):
    # Made-up counts: three customers tie for the fifth place.
    counts = spark.createDataFrame(
        [("PIN", c, n) for c, n in [(1, 9), (2, 8), (3, 7), (4, 6), (7, 5), (5, 5), (6, 5)]],
        "auth_type string, customer_id long, total_failures long",
    )
    top = reports.top_auth_failures(counts).orderBy("rank").collect()
    assert [r.customer_id for r in top] == [1, 2, 3, 4, 5]
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
