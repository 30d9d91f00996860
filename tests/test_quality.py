"""The daily audit on small tables made up for the test."""

from __future__ import annotations

import re

from ledgerflow.operators.quality import dq_suite
from ledgerflow.schemas import TABLES
from ledgerflow.sources.tables import read_tables


def test_missing_keys_are_counted_without_a_pass_of_their_own(spark, sf_small):
    plan = dq_suite(read_tables(spark, sf_small))._jdf.queryExecution().optimizedPlan().toString()
    # Once for the payments' own key, once for the account that they refer to.
    assert len(re.findall(r"Relation \[tx_id#\d+L,account_id#", plan)) == 2


def test_missing_keys_of_a_table_and_of_its_children_are_apart(spark):
    def rows(table, key, values):
        filled = [tuple(v if f.name == key else None for f in TABLES[table].fields) for v in values]
        return spark.createDataFrame(filled, "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in TABLES[table].fields) + ">")

    tables = {t: rows(t, "", []) for t in TABLES}
    empty = {(r.check, r.table_name, r.column_name): r.violations for r in dq_suite(tables).collect()}
    assert len(empty) == 15 and set(empty.values()) == {0}
    tables |= {"payments": rows("payments", "tx_id", [None, None, 1]), "auth_log": rows("auth_log", "tx_id", [None, 1, 2])}
    found = {(r.check, r.table_name, r.column_name): r.violations for r in dq_suite(tables).collect()}
    assert {k: v for k, v in found.items() if v} == {
        ("not_null", "payments", "tx_id"): 2,
        ("unique", "payments", "tx_id"): 1,
        ("foreign_key", "payments", "account_id"): 3,
        ("not_null", "auth_log", "auth_id"): 3,
        ("foreign_key", "auth_log", "tx_id"): 2,
    }
