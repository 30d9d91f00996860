"""The table store: additions write only their own rows and count once committed."""

from __future__ import annotations

from pathlib import Path

from ledgerflow.plans.daily import TableStore
from ledgerflow.schemas import TABLES


def test_additions_leave_stored_files_alone(spark, tmp_path):
    def flags(*ids):
        return spark.createDataFrame([(i,) for i in ids], "risk_id bigint").selectExpr(
            *[f"cast({'risk_id' if f.name == 'risk_id' else 'null'} AS {f.dataType.simpleString()}) AS {f.name}" for f in TABLES["risk_tag"]]
        )

    def ids():
        return sorted(r.risk_id for r in store.read("risk_tag").collect())

    store = TableStore(spark, str(tmp_path))
    assert ids() == []
    store.commit({"risk_tag": flags(1, 2)})
    before = {p: p.stat().st_mtime_ns for p in Path(tmp_path, "risk_tag").rglob("*.parquet")}
    store.commit({}, {"risk_tag": flags(3)})
    store.commit({}, {"risk_tag": flags()})
    assert ids() == [1, 2, 3]
    assert before.items() <= {p: p.stat().st_mtime_ns for p in Path(tmp_path, "risk_tag").rglob("*.parquet")}.items()

    flags(8).write.parquet(store.path("risk_tag", 4))  # a stopped run wrote this part but no commit
    assert ids() == [1, 2, 3]
    assert store.commit({}, {"risk_tag": flags(4)}) == {"risk_tag": 4}
    assert ids() == [1, 2, 3, 4]
    store.commit({"risk_tag": flags(5)})
    assert ids() == [5]
