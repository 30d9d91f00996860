"""The daily batch: load extracts, audit them, settle pending payments, publish.

Every step writes its result under a run folder and marks it complete with
Spark's ``_SUCCESS`` file; a rerun after a stop reuses completed steps, so a
payment is never settled twice and a publish never appends a record twice.
Stored tables consist of numbered parts (``<store>/<table>/v=<n>``): a step
writes a new part, never the files it reads.  New rows are a part of their own
beside the earlier ones; changed rows replace the whole table.  Parts count only
once a commit record names them, and one record can name several tables, so a
reader sees all results of a settlement run or none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.quality import dq_suite
from ledgerflow.operators.settlement import Settlement, settle
from ledgerflow.operators.settlement_sql import SETTLE_BATCH_SQL
from ledgerflow.operators.tables import fresh_ids, insert_if_absent, keyed_update, not_stored
from ledgerflow.schemas import KEYS, TABLES
from ledgerflow.sources import ingest as I


COMMIT = "name string, version int"


def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class TableStore:
    """The banking tables as numbered Parquet parts under one root folder.

    ``commits/v=<n>`` lists the parts of every table after the n-th commit.
    A table's version is the number of its last part.
    Files that a stopped step left without a commit are written over by its rerun.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _last_commit(self) -> int:
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits")
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [st.getPath().getName() for st in fs.listStatus(base)] if fs.exists(base) else []
        for n in sorted((int(x[2:]) for x in names if x.startswith("v=")), reverse=True):
            if _done(self.spark, self.path("commits", n)):
                return n
        return 0

    def parts(self) -> dict[str, list[int]]:
        """The committed parts of every table, as of one moment."""
        last = self._last_commit()
        parts: dict[str, list[int]] = {}
        for r in self.spark.read.schema(COMMIT).parquet(self.path("commits", last)).collect() if last else []:
            parts.setdefault(r.name, []).append(r.version)
        return parts

    def versions(self) -> dict[str, int]:
        return {name: max(own) for name, own in self.parts().items()}

    def version(self, table: str) -> int:
        return self.versions().get(table, 0)

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:06d}"

    def read(self, table: str) -> DataFrame:
        return self.read_all([table])[table]

    def read_all(self, tables: Iterable[str] = tuple(TABLES)) -> dict[str, DataFrame]:
        """``tables`` as of one moment, from one look at the commit records."""
        parts = self.parts()
        return {t: self._read_parts(t, parts.get(t, [])) for t in tables}

    def _read_parts(self, table: str, parts: list[int]) -> DataFrame:
        if not parts:
            # The constant filter tells the optimizer that joins with this table have nothing to match.
            return self.spark.createDataFrame([], TABLES[table]).where(F.lit(False))
        return self.spark.read.schema(TABLES[table]).parquet(*[self.path(table, v) for v in parts])

    def commit(self, tables: Mapping[str, DataFrame], added: Mapping[str, DataFrame] | None = None) -> dict[str, int]:
        """Replace ``tables`` and append the rows of ``added``; all of it becomes current at once.

        An addition writes only its own rows, whatever the table holds already.
        """
        last, parts = self._last_commit(), self.parts()
        for written, kept in ((tables, False), (added or {}, True)):
            for table, df in written.items():
                own = parts.get(table, [])
                version = max(own, default=0) + 1
                df.select(*TABLES[table].fieldNames()).write.mode("overwrite").parquet(self.path(table, version))
                parts[table] = [*own, version] if kept else [version]
        rows = [(table, version) for table, own in sorted(parts.items()) for version in own]
        self.spark.createDataFrame(rows, COMMIT).coalesce(1).write.mode("overwrite").parquet(self.path("commits", last + 1))
        return {table: max(own) for table, own in parts.items()}


def settlement_records(
    s: Settlement, stored_auth: DataFrame, stored_tags: DataFrame, now: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Authentication records and risk flags of a settlement run, with new stable ids.

    An id is a hash of the payment and record kind, re-hashed only on a
    collision with a stored id, so a rerun over the same tables gives the same
    ids.
    """
    o = s.outcomes
    at = F.lit(now).cast("timestamp") if now is not None else F.col("tx_time")
    auth = o.where(F.col("tier").isNotNull()).select(
        "tx_id",
        "auth_type",
        F.col("auth_success").alias("success_flag"),
        at.alias("auth_time"),
    )
    auth = fresh_ids(auth, "tx_id", "auth_log", stored_auth.select("auth_id"), "auth_id")
    tags = o.where(F.col("tag_severity").isNotNull()).select(
        "tx_id",
        "tag_reason",
        F.col("tag_severity").alias("severity"),
        at.alias("flagged_at"),
    )
    tags = fresh_ids(tags, "tx_id", "risk_tag", stored_tags.select("risk_id"), "risk_id")
    return auth, tags


def emit_auth_log(s: Settlement, stored_auth: DataFrame) -> DataFrame:
    auth, _ = settlement_records(s, stored_auth, stored_auth.sparkSession.createDataFrame([], "risk_id bigint"))
    return auth.select("tx_id", "auth_id", "auth_type", "success_flag")


def emit_risk_tags(s: Settlement, stored_tags: DataFrame) -> DataFrame:
    _, tags = settlement_records(s, stored_tags.sparkSession.createDataFrame([], "auth_id bigint"), stored_tags)
    return tags.select("tx_id", "risk_id", "tag_reason", "severity")


def published_payments(payments: DataFrame, s: Settlement) -> DataFrame:
    """Payments once per ``tx_id`` with the run's new status on every settled payment."""
    return keyed_update(payments, s.outcomes.select("tx_id", "status"), "tx_id", ["status"])


def published_accounts(accounts: DataFrame, s: Settlement) -> DataFrame:
    """Accounts once per ``account_id`` with their closing balance."""
    closing = s.balances.select("account_id", F.col("closing_balance").alias("balance"))
    return keyed_update(accounts, closing, "account_id", ["balance"])


@dataclass
class Published:
    versions: dict[str, int]


def publish_settlement(
    store: TableStore, s: Settlement, run_dir: str, now: datetime | None = None
) -> Published:
    """Merge one settlement run into the store; publishing the same run again changes nothing.

    The run's records are written once under ``run_dir``; then payments with
    their new status, accounts with their closing balance, and those new records
    whose key is not stored yet are committed together.
    """
    spark = store.spark
    records = f"{run_dir}/records"
    tables = ("auth_log", "risk_tag")
    stored = store.read_all(("payments", "accounts", *tables))
    if missing := [t for t in tables if not _done(spark, f"{records}/{t}")]:
        found = dict(zip(tables, settlement_records(s, stored["auth_log"], stored["risk_tag"], now)))
        for table in missing:
            found[table].select(*TABLES[table].fieldNames()).write.mode("overwrite").parquet(f"{records}/{table}")
    merged = {"payments": published_payments(stored["payments"], s), "accounts": published_accounts(stored["accounts"], s)}
    new = {t: spark.read.schema(TABLES[t]).parquet(f"{records}/{t}") for t in tables}
    return Published(store.commit(merged, {t: insert_if_absent(new[t], stored[t], KEYS[t]) for t in tables}))


def load_extracts(spark: SparkSession, store: TableStore, extracts: Mapping[str, DataFrame], run_dir: str) -> None:
    """Validate each extract, quarantine rejected rows and append new keys to the store.

    References are checked against the parent table as loaded, so rows that
    belong to a quarantined parent are quarantined too.  Authentication records
    and risk flags come from earlier runs; a new store takes them as they are.
    """
    if old := {t: extracts[t] for t in ("auth_log", "risk_tag") if store.version(t) == 0}:
        store.commit(old)
    checks = {
        "holders": lambda rows: I.validate_holders(rows),
        "accounts": lambda rows: I.validate_accounts(rows, store.read("holders")),
        "devices": lambda rows: I.validate_devices(rows, store.read("holders")),
        "payments": lambda rows: I.validate_payments(rows, store.read("accounts")),
        "auth_responses": lambda rows: I.validate_auth_responses(rows),
    }
    for table, check in checks.items():
        marker = f"{run_dir}/load/{table}"
        if _done(spark, marker):
            continue
        result = check(extracts[table])
        result.rejected.withColumn("quarantined_at", F.current_timestamp()).write.mode("overwrite").parquet(
            f"{run_dir}/quarantine/{table}"
        )
        versions = store.commit({}, {table: not_stored(result.accepted, store.read(table), KEYS[table])})
        spark.createDataFrame([(table, versions[table])], COMMIT).write.mode("overwrite").parquet(marker)


def daily_audit_and_settle(
    spark: SparkSession,
    extracts: Mapping[str, DataFrame],
    store_dir: str,
    run_dir: str,
    now: datetime | None = None,
) -> DataFrame:
    """The daily job: load, audit (stored, never blocking), settle and publish.

    Settlement reads the tables as loaded: a quarantined payment moves no money,
    and a quarantined device or target account counts as unknown.  Returns the
    per-payment outcomes of the run.
    """
    store = TableStore(spark, store_dir)
    load_extracts(spark, store, extracts, run_dir)
    audit_path = f"{run_dir}/audit"
    if not _done(spark, audit_path):
        dq_suite(store.read_all()).withColumn("audited_at", F.current_timestamp()).write.mode("overwrite").parquet(audit_path)
    settled = f"{run_dir}/settlement"
    if not _done(spark, f"{settled}/balances"):
        s = settle(*store.read_all(("payments", "accounts", "devices", "auth_responses")).values())
        s.outcomes.write.mode("overwrite").parquet(f"{settled}/outcomes")
        s.balances.write.mode("overwrite").parquet(f"{settled}/balances")
    s = Settlement(
        spark.read.parquet(f"{settled}/outcomes"), spark.read.parquet(f"{settled}/balances"), rounds=0
    )
    if not _done(spark, f"{run_dir}/published"):
        publish_settlement(store, s, run_dir, now)
        spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(f"{run_dir}/published")
    return s.outcomes.select(
        "tx_id", "kind", "outcome", "status", "tier", "auth_type", "auth_success", "tag_severity", "tag_reason"
    )


def _over_loaded(sql: str, *tables: str) -> str:
    return re.sub(rf"\b(FROM|JOIN) ({'|'.join(tables)})\b", r"\1 loaded_\2", sql)


# Reference SQL (DuckDB): settlement over the tables as loaded.
DAILY_SETTLEMENT_SQL = f"""
WITH RECURSIVE
loaded_holders AS MATERIALIZED ({I.INGEST_HOLDERS_SQL}),
loaded_accounts AS MATERIALIZED ({_over_loaded(I.INGEST_ACCOUNTS_SQL, "holders")}),
loaded_devices AS MATERIALIZED ({_over_loaded(I.INGEST_DEVICES_SQL, "holders")}),
loaded_payments AS MATERIALIZED ({_over_loaded(I.INGEST_PAYMENTS_SQL, "accounts")}),
loaded_auth_responses AS MATERIALIZED ({I.INGEST_AUTH_RESPONSES_SQL}),
{_over_loaded(SETTLE_BATCH_SQL, "accounts", "devices", "payments", "auth_responses").replace("WITH RECURSIVE", "", 1)}
"""
