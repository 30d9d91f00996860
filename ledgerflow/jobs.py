"""Runnable jobs: each reads the banking tables from a folder and returns a DataFrame.

Every function here takes ``(spark, source)``, where ``source`` is a folder
holding one Parquet table per banking table (``payments.parquet`` and so on).
Jobs that store results write under a new folder inside the session's
checkpoint folder (``spark.checkpoint.dir``).  Every settlement job settles the
tables as they are when it is called.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import approx as AP
from ledgerflow.operators import integrity as IN
from ledgerflow.operators import linked_customers as LC
from ledgerflow.operators import quality as Q
from ledgerflow.operators import reports as R
from ledgerflow.operators import rules as RU
from ledgerflow.operators import settlement as S
from ledgerflow.operators import statements as SM
from ledgerflow.operators import tables as T
from ledgerflow.plans import daily as D
from ledgerflow.schemas import TABLES
from ledgerflow.session import work_dir
from ledgerflow.sources import ingest as I
from ledgerflow.sources.tables import read_table, read_tables, sql_query, table_path, table_scan
from ledgerflow.streaming import jobs as ST

def _t(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source, n) for n in names]


def settlement_run(spark: SparkSession, source: str, as_of_date: date | None = None) -> S.Settlement:
    """Settle the pending payments of ``source`` as its tables are now."""
    p, a, d, r = _t(spark, source, "payments", "accounts", "devices", "auth_responses")
    return S.settle(p, a, d, r, as_of_date=as_of_date)


# Reports


def risk_summary(spark, source):
    return R.risk_summary(read_table(spark, source, "risk_tag"))


def failure_leaderboard(spark, source):
    p, a, l, k = _t(spark, source, "payments", "accounts", "auth_log", "risk_tag")
    return R.failure_leaderboard(p, a, l, k)


def failed_auth_attempts(spark, source):
    return R.failed_auth_attempts(*_t(spark, source, "payments", "accounts", "auth_log"))


def untrusted_device_attempts(spark, source):
    return R.untrusted_device_attempts(*_t(spark, source, "risk_tag", "payments", "accounts"))


def auth_failure_counts(spark, source):
    return R.auth_failure_counts(failed_auth_attempts(spark, source))


def untrusted_failure_counts(spark, source):
    return R.untrusted_failure_counts(untrusted_device_attempts(spark, source))


def top_auth_failures(spark, source):
    return R.top_auth_failures(auth_failure_counts(spark, source))


def top_untrusted_customers(spark, source):
    return R.top_untrusted_customers(untrusted_failure_counts(spark, source))


def customer_risk_profile(spark, source):
    return R.customer_risk_profile(*_t(spark, source, "payments", "accounts", "auth_log", "risk_tag"))


def daily_payment_report(spark, source):
    return R.daily_payment_report(read_table(spark, source, "payments"))


def customer_failure_rate_by_day(spark, source):
    return R.customer_failure_rate_by_day(*_t(spark, source, "payments", "accounts", "auth_log", "risk_tag"))


def shared_device_rings(spark, source):
    return LC.shared_device_rings(*_t(spark, source, "payments", "accounts", "devices"))


def duplicate_holders(spark, source):
    return LC.duplicate_holders(read_table(spark, source, "holders"))


def monthly_account_statements(spark, source):
    return SM.monthly_account_statements(*_t(spark, source, "payments", "accounts"))


def reconcile_settlement(spark, source):
    return SM.reconcile_settlement(*_t(spark, source, "payments", "accounts", "devices", "auth_log", "risk_tag"))


# Data quality


def dq_not_null(spark, source):
    return Q.dq_not_null(read_tables(spark, source))


def dq_unique(spark, source):
    return Q.dq_unique(read_tables(spark, source))


def dq_id_format(spark, source):
    return Q.dq_id_format(read_table(spark, source, "holders"))


def dq_foreign_key(spark, source):
    return Q.dq_foreign_key(read_tables(spark, source))


def dq_violation_samples(spark, source):
    return Q.dq_violation_samples(read_tables(spark, source))


def dq_suite(spark, source):
    """Run the fifteen checks, store the report under the work folder and return it."""
    out = work_dir(spark, "dq-suite")
    Q.dq_suite(read_tables(spark, source)).withColumn("audited_at", F.current_timestamp()).write.parquet(out)
    return spark.read.parquet(out).drop("audited_at")


def orphan_transfer_targets(spark, source):
    return IN.orphan_transfer_targets(*_t(spark, source, "payments", "accounts"))


def duplicate_payment_deliveries(spark, source):
    return IN.duplicate_payment_deliveries(read_table(spark, source, "payments"))


def late_payment_backlog(spark, source):
    return IN.late_payment_backlog(read_table(spark, source, "payments"))


# Rules


def pending_transactions(spark, source):
    return RU.pending_transactions(read_table(spark, source, "payments"))


def transaction_kind(spark, source):
    return RU.transaction_kind(read_table(spark, source, "payments"))


def high_value_transfers(spark, source):
    return RU.high_value_transfers(read_table(spark, source, "payments"))


def band_crossing(spark, source):
    return RU.band_crossing(*_t(spark, source, "payments", "accounts"))


def auth_tier(spark, source):
    return RU.auth_tier(*_t(spark, source, "payments", "accounts", "auth_responses"))


def account_device_pairs(spark, source):
    return RU.account_device_pairs(*_t(spark, source, "accounts", "devices"))


def device_trust(spark, source):
    return RU.device_trust(*_t(spark, source, "payments", "accounts", "devices"))


def customer_day_transactions(spark, source, day: date):
    return RU.customer_day_transactions(*_t(spark, source, "payments", "accounts"), day)


def attach_auth_outcome(spark, source):
    return RU.attach_auth_outcome(*_t(spark, source, "payments", "auth_responses"))


def daily_customer_volume(spark, source):
    return RU.daily_customer_volume(*_t(spark, source, "payments", "accounts"))


def daily_limit_breach(spark, source):
    return RU.daily_limit_breach(*_t(spark, source, "payments", "accounts"))


def running_daily_volume(spark, source):
    return RU.running_daily_volume(*_t(spark, source, "payments", "accounts"))


# Settlement


def guarded_balance(spark, source):
    return S.guarded_balance(*_t(spark, source, "payments", "accounts"))


def settle_and_store(spark: SparkSession, source: str) -> tuple[S.Settlement, D.TableStore, str]:
    """Settle, and merge the run into a new store that starts as a copy of the source tables.

    Returns the run, the store and the folder with the run's new records.
    """
    store, run = _seeded_store(spark, source), work_dir(spark, "publish-run")
    s = settlement_run(spark, source)
    D.publish_settlement(store, s, run)
    return s, store, run


def settle_batch(spark, source):
    """Outcomes of all pending payments; statuses, balances and new records are stored."""
    return S.settle_batch_view(settle_and_store(spark, source)[0])


def settle_as_of_run_date(spark, source, as_of_date: date):
    return S.settle_batch_view(settlement_run(spark, source, as_of_date))


def settle_deposits(spark, source):
    return S.settle_deposits_view(settlement_run(spark, source))


def settle_withdrawals(spark, source):
    return S.settle_withdrawals_view(settlement_run(spark, source))


def settle_transfers(spark, source):
    return S.settle_transfers_view(settlement_run(spark, source))


def closing_balances(spark, source):
    """Balances before and after settlement; also writes the accounts snapshot with closing balances."""
    s = settlement_run(spark, source)
    out = work_dir(spark, "accounts-closing")
    T.write_snapshot(D.published_accounts(read_table(spark, source, "accounts"), s), out, [source])
    return S.closing_balances_view(s)


def settlement_totals(spark, source):
    return S.settlement_totals(settlement_run(spark, source))


def vanished_transfer_credits(spark, source):
    return S.vanished_transfer_credits(settlement_run(spark, source))


def settlement_ledger(spark, source):
    return S.settlement_ledger(settlement_run(spark, source))


def auth_tier_counts(spark, source):
    return S.auth_tier_counts(settlement_run(spark, source))


def emit_auth_log(spark, source):
    """The run's authentication records, appended to the stored log."""
    run = settle_and_store(spark, source)[2]
    return spark.read.parquet(f"{run}/records/auth_log").select("tx_id", "auth_id", "auth_type", "success_flag")


def emit_risk_tags(spark, source):
    """The run's risk flags, appended to the stored flags."""
    run = settle_and_store(spark, source)[2]
    return spark.read.parquet(f"{run}/records/risk_tag").select("tx_id", "risk_id", "tag_reason", "severity")


def _seeded_store(spark: SparkSession, source: str) -> D.TableStore:
    """A new store whose first version of every table is the source table as stored."""
    store = D.TableStore(spark, work_dir(spark, "store"))
    store.commit(read_tables(spark, source))
    return store


def publish_settlement(spark, source):
    """Settle, publish the run into a new store twice (the second adds nothing) and return payments."""
    s, store, run = settle_and_store(spark, source)
    D.publish_settlement(store, s, run)
    return store.read("payments")


def daily_audit_and_settle(spark, source):
    tables = read_tables(spark, source)
    return D.daily_audit_and_settle(spark, tables, work_dir(spark, "daily-store"), work_dir(spark, "daily-run"))


# Tables and loads


def table_scan_payments(spark, source):
    return table_scan(spark, table_path(source, "payments"), "payments", ["tx_id", "account_id", "amount", "status", "tx_time"])


def sql_query_risk_summary(spark, source):
    """Caller SQL over the registered tables; here the dashboard's risk summary."""
    return sql_query(spark, read_tables(spark, source), R.RISK_SUMMARY_SQL)


def enforce_constraints(spark, source):
    return T.enforce_constraints(*_t(spark, source, "payments", "accounts"))


def _load(spark, result: I.Load, table: str) -> DataFrame:
    base = work_dir(spark, f"load-{table}")
    I.load(spark, result, table, f"{base}/stored", f"{base}/quarantine")
    return spark.read.schema(TABLES[table]).parquet(f"{base}/stored")


def ingest_payments(spark, source):
    return _load(spark, I.validate_payments(*_t(spark, source, "payments", "accounts")), "payments")


def ingest_holders(spark, source):
    return _load(spark, I.validate_holders(read_table(spark, source, "holders")), "holders")


def ingest_accounts(spark, source):
    return _load(spark, I.validate_accounts(*_t(spark, source, "accounts", "holders")), "accounts")


def ingest_devices(spark, source):
    return _load(spark, I.validate_devices(*_t(spark, source, "devices", "holders")), "devices")


def ingest_auth_responses(spark, source):
    return _load(spark, I.validate_auth_responses(read_table(spark, source, "auth_responses")), "auth_responses").select(
        "tx_id", "auth_ok", "strong_method", "responded_at"
    )


# Approximate reports


def approx_top_untrusted_customers(spark, source):
    return AP.approx_top_untrusted_customers(untrusted_device_attempts(spark, source))


def approx_daily_active_customers(spark, source):
    return AP.approx_daily_active_customers(*_t(spark, source, "payments", "accounts"))


# Streams over the extract files.  Each run gets new output and checkpoint
# folders; the glob reads the table's Parquet file as a stream source.


def _stream_source(source: str, table: str) -> str:
    path = table_path(source, table)
    return path[:-1] + "[" + path[-1] + "]"


def stream_risk_summary(spark, source):
    base = work_dir(spark, "stream-risk-summary")
    ST.stream_risk_summary(spark, _stream_source(source, "risk_tag"), f"{base}/summary", f"{base}/checkpoint")
    return ST.published_risk_summary(spark, f"{base}/summary").orderBy(F.desc("total_failures"))


def stream_failure_leaderboard(spark, source):
    base = work_dir(spark, "stream-leaderboard")
    p, a = _t(spark, source, "payments", "accounts")
    ST.stream_failure_leaderboard(
        spark,
        _stream_source(source, "auth_log"),
        _stream_source(source, "risk_tag"),
        p,
        a,
        f"{base}/leaderboard",
        f"{base}/checkpoint",
    )
    return ST.published_leaderboard(spark, f"{base}/leaderboard").orderBy("fail_type", F.desc("total_failures"), "customer_id")


def stream_daily_customer_volume(spark, source):
    base = work_dir(spark, "stream-volume")
    ST.stream_daily_customer_volume(
        spark, _stream_source(source, "payments"), read_table(spark, source, "accounts"), f"{base}/volume", f"{base}/checkpoint"
    )
    return ST.daily_customer_volume_table(spark, f"{base}/volume")


def stream_payment_validation(spark, source):
    base = work_dir(spark, "stream-validation")
    ST.stream_payment_validation(
        spark,
        _stream_source(source, "payments"),
        read_table(spark, source, "accounts"),
        f"{base}/stored",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    return spark.read.schema(TABLES["payments"]).parquet(f"{base}/stored")


def stream_untrusted_device_alerts(spark, source):
    base = work_dir(spark, "stream-alerts")
    a, d = _t(spark, source, "accounts", "devices")
    ST.stream_untrusted_device_alerts(spark, _stream_source(source, "payments"), a, d, f"{base}/alerts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/alerts")


def stream_auth_matching(spark, source):
    base = work_dir(spark, "stream-auth-matching")
    ST.stream_auth_matching(
        spark, _stream_source(source, "payments"), _stream_source(source, "auth_responses"), f"{base}/matched", f"{base}/checkpoint"
    )
    return ST.finish_auth_matching(spark, f"{base}/matched")


def stream_settlement(spark, source):
    base = work_dir(spark, "stream-settlement")
    a, d, r = _t(spark, source, "accounts", "devices", "auth_responses")
    ST.stream_settlement(spark, _stream_source(source, "payments"), a, d, r, f"{base}/state", f"{base}/checkpoint")
    return ST.settled_outcomes(spark, f"{base}/state")


def stream_settlement_balances(spark, source):
    """Balances changed by each settled micro-batch of the payments stream."""
    base = work_dir(spark, "stream-settlement-balances")
    a, d, r = _t(spark, source, "accounts", "devices", "auth_responses")
    ST.stream_settlement(spark, _stream_source(source, "payments"), a, d, r, f"{base}/state", f"{base}/checkpoint")
    return ST.settlement_balance_changes(spark, f"{base}/state")
