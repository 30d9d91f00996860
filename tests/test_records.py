"""Authentication records and risk flags of a settlement run.

Their ids are free to choose, so the records are compared with the serial
reference SQL without ids, and the ids are checked for what they promise:
distinct, not already stored, and the same when the run is repeated.
"""

from __future__ import annotations

import pytest

from ledgerflow import jobs
from ledgerflow.operators import settlement as S
from ledgerflow.operators import settlement_sql as SQL
from ledgerflow.plans import daily as D
from ledgerflow.sources.tables import read_tables

from .conftest import duck, duck_rows, scale_dir, spark_rows

AUTH_SQL = SQL.settled_sql() + "SELECT tx_id, auth_type, auth_success FROM settled WHERE tier IS NOT NULL"
TAGS_SQL = SQL.settled_sql() + """
SELECT tx_id,
       CASE sev WHEN 4 THEN 'Untrusted device' WHEN 2 THEN 'High value transaction'
                WHEN 3 THEN 'Cumulative amount exceeds 20,000,000 VND' END,
       CAST(sev AS SMALLINT)
FROM settled WHERE sev IS NOT NULL
"""

CASES = {
    "auth": (jobs.emit_auth_log, D.emit_auth_log, "auth_log", "auth_id", ["tx_id", "auth_type", "success_flag"], AUTH_SQL),
    "tags": (jobs.emit_risk_tags, D.emit_risk_tags, "risk_tag", "risk_id", ["tx_id", "tag_reason", "severity"], TAGS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("kind", sorted(CASES))
def test_records_follow_serial_outcomes_with_new_stable_ids(spark, kind, scale):
    job, emit, table, id_col, cols, sql = CASES[kind]
    root = scale_dir(scale)
    got = job(spark, root)
    assert got.columns == [cols[0], id_col, *cols[1:]]
    assert spark_rows(got.select(*cols)) == duck_rows(root, sql)

    ids = {r[0]: r[1] for r in got.select("tx_id", id_col).collect()}
    assert len(set(ids.values())) == len(ids)
    stored = {r[0] for r in duck(root).execute(f"SELECT {id_col} FROM {table}").fetchall()}
    assert not set(ids.values()) & stored

    t = read_tables(spark, root)
    rerun = emit(S.settle(t["payments"], t["accounts"], t["devices"], t["auth_responses"]), t[table])
    assert {r[0]: r[1] for r in rerun.select("tx_id", id_col).collect()} == ids
