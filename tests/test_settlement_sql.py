"""Settlement queries give the same rows as the serial reference SQL in DuckDB.

The SQL walks the pending payments one at a time, so it checks the
fixed-point settlement (rounds, safe-account running sums, split segments)
against the rules applied literally.
"""

from __future__ import annotations

from datetime import date

import pytest

from ledgerflow import jobs
from ledgerflow.operators import settlement_sql as SQL

from .conftest import assert_same, scale_dir

CASES = {
    "settle_batch": (jobs.settle_batch, SQL.SETTLE_BATCH_SQL),
    "settle_deposits": (jobs.settle_deposits, SQL.SETTLE_DEPOSITS_SQL),
    "settle_withdrawals": (jobs.settle_withdrawals, SQL.SETTLE_WITHDRAWALS_SQL),
    "settle_transfers": (jobs.settle_transfers, SQL.SETTLE_TRANSFERS_SQL),
    "closing_balances": (jobs.closing_balances, SQL.CLOSING_BALANCES_SQL),
    "vanished_transfer_credits": (jobs.vanished_transfer_credits, SQL.VANISHED_TRANSFER_CREDITS_SQL),
    "auth_tier_counts": (jobs.auth_tier_counts, SQL.AUTH_TIER_COUNTS_SQL),
    "settlement_ledger": (jobs.settlement_ledger, SQL.SETTLEMENT_LEDGER_SQL),
    "settlement_totals": (jobs.settlement_totals, SQL.SETTLEMENT_TOTALS_SQL),
    "guarded_balance": (jobs.guarded_balance, SQL.GUARDED_BALANCE_SQL),
    "publish_settlement": (jobs.publish_settlement, SQL.PUBLISHED_PAYMENTS_SQL),
    "stream_settlement_balances": (jobs.stream_settlement_balances, SQL.ONE_BATCH_BALANCE_CHANGES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_settlement_matches_serial_sql(spark, name, scale):
    fn, sql = CASES[name]
    root = scale_dir(scale)
    assert_same(fn(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_date_rule_matches_serial_sql(spark, scale):
    root = scale_dir(scale)
    run_date = date(2026, 12, 30)
    assert_same(jobs.settle_as_of_run_date(spark, root, run_date), root, SQL.settle_as_of_sql(run_date))
