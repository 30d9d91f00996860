"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import re
import tempfile
from decimal import Decimal

import duckdb
import pytest

from ledgerflow.schemas import TABLES
from ledgerflow.session import local_session
from ledgerflow.sources.tables import read_tables, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="ledgerflow-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return scale_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01"))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(root: str, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in duck(root).execute(sql).fetchall()), key=repr)


def assert_same(df, root: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(root, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want


def tables(spark, root):
    return read_tables(spark, root)


def joins_on_one_column(df, column: str) -> list[str]:
    """Shuffle joins in the plan of ``df`` that send all rows with one value of ``column`` to one task."""
    spark = df.sparkSession
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    return re.findall(rf"(?:SortMerge|ShuffledHash)Join \[{column}#\d+L?\].*", plan)
