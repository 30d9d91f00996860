"""Table semantics on Parquet: defaults, constraints, keyed inserts and updates.

Parquet files have no defaults, constraints or updates, so these operators
restate the table definitions' behaviour as DataFrame transforms:

* :func:`apply_defaults` completes partial rows the way column defaults do.
* :func:`check_constraints` lists, per row, every NOT NULL, length, range,
  key and reference violation, so bad rows can be quarantined instead of
  aborting a load.
* :func:`insert_if_absent` keeps only rows whose key is not stored yet, so
  replaying a batch appends nothing.
* :func:`keyed_update` sets columns by key and yields a new snapshot; the
  caller writes it to a new path with :func:`write_snapshot`.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.expressions import stable_id
from ledgerflow.functions.joins import join_spread
from ledgerflow.schemas import KEYS, MAX_LENGTH, MONEY, REQUIRED, TABLES
from ledgerflow.session import cut_lineage
from ledgerflow.sources.tables import path_exists


def table_defaults(now: datetime | Column | None = None) -> dict[str, dict[str, Column]]:
    """Column defaults of the table definitions; ``now`` stands for the load time."""
    ts = F.current_timestamp() if now is None else (now if isinstance(now, Column) else F.lit(now))
    ts = ts.cast("timestamp")
    return {
        "holders": {"created_at": ts},
        "accounts": {"status": F.lit("active"), "balance": F.lit(Decimal("0.00")).cast(MONEY), "opened_at": ts},
        "devices": {"active": F.lit(True), "first_seen": ts},
        "payments": {"tx_time": ts},
        "auth_log": {"auth_time": ts},
        "risk_tag": {"flagged_at": ts},
        "auth_responses": {"responded_at": ts},
    }


def apply_defaults(partial: DataFrame, table: str, now: datetime | Column | None = None) -> DataFrame:
    """Full rows of ``table`` from rows that omit some columns.

    Present columns are cast to the table's types with ``try_cast`` (a value
    that does not fit becomes null); omitted columns get their default, or
    null when the table defines none.  An explicit null is kept.
    """
    schema: StructType = TABLES[table]
    defaults = table_defaults(now)[table]
    present = set(partial.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return partial.select(*cols)


def reason_flags(
    rows: DataFrame,
    table: str,
    parents: Mapping[str, DataFrame] | None = None,
    extra: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Add one boolean column per possible violation of ``table``'s constraints.

    Reasons are ``not_null:C``, ``too_long:C``, ``out_of_range:amount`` and
    ``no_parent:C`` for each reference in ``parents`` (a mapping from child
    column to a one-column DataFrame of parent keys).  ``extra`` adds
    caller-defined reasons.  Returns the frame and the reason names.
    """
    flags: dict[str, Column] = {}
    for c in REQUIRED[table]:
        if c in rows.columns:
            flags[f"not_null:{c}"] = F.col(c).isNull()
    for c, n in MAX_LENGTH.get(table, {}).items():
        if c in rows.columns:
            flags[f"too_long:{c}"] = F.coalesce(F.length(c) > n, F.lit(False))
    if table == "payments" and "amount" in rows.columns:
        a = F.col("amount")
        flags["out_of_range:amount"] = a.isNotNull() & a.try_cast(MONEY).isNull()
    for name, cond in (extra or {}).items():
        flags[name] = F.coalesce(cond, F.lit(False))
    out = rows
    for child, parent in (parents or {}).items():
        keys = parent.select(F.col(parent.columns[0]).alias(child)).where(F.col(child).isNotNull()).distinct()
        keys = keys.withColumn(f"_has_{child}", F.lit(True))
        out = join_spread(out, keys, child, by=KEYS[table])
        flags[f"no_parent:{child}"] = F.col(child).isNotNull() & F.col(f"_has_{child}").isNull()
    names = sorted(flags)
    out = out.select(*rows.columns, *[flags[n].alias(f"_r:{n}") for n in names])
    return out, names


def reasons_array(names: Sequence[str], prefix: str = "_r:") -> Column:
    """Array of the names whose flag column is true, in the (sorted) order given."""
    return F.array_compact(F.array(*[F.when(F.col(f"`{prefix}{n}`"), F.lit(n)) for n in names]))


def with_reasons(
    rows: DataFrame,
    table: str,
    parents: Mapping[str, DataFrame] | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``rows`` with a ``reasons`` array, which is empty for valid rows."""
    flagged, names = reason_flags(rows, table, parents, extra)
    return flagged.select(*rows.columns, reasons_array(names).alias("reasons"))


def split_valid(
    rows: DataFrame,
    table: str,
    parents: Mapping[str, DataFrame] | None = None,
    extra: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted rows and rejected rows with a ``reasons`` array."""
    judged = with_reasons(rows, table, parents, extra)
    return judged.where(F.size("reasons") == 0).drop("reasons"), judged.where(F.size("reasons") > 0)


def check_constraints(rows: DataFrame, table: str, parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One row per distinct key: copies, verdict and every reason, sorted, without repeats.

    Identical repeated rows collapse; rows that share a key but differ add
    ``duplicate_key``.  Whole rows are counted first (a hash aggregate that
    combines copies map-side, however many there are), then each key sums its
    copies, counts its distinct versions and combines its flags.  The flags are
    the bits of one number, which keeps the rows of both aggregates short.
    """
    key = KEYS[table]
    flagged, names = reason_flags(rows, table, parents)
    bits = {n: 1 << i for i, n in enumerate(names)}
    flags = sum((F.when(F.col(f"`_r:{n}`"), bit).otherwise(0) for n, bit in bits.items()), F.lit(0)).cast("bigint")
    versions = flagged.select(*rows.columns, flags.alias("_flags")).groupBy(*rows.columns, "_flags").agg(F.count(F.lit(1)).alias("_copies"))
    grouped = versions.groupBy(key).agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("_versions"), F.bit_or("_flags").alias("_flags")
    )
    found = {n: F.col("_flags").bitwiseAND(F.lit(bit)) != 0 for n, bit in bits.items()} | {"duplicate_key": F.col("_versions") > 1}
    reasons = F.array_compact(F.array(*[F.when(found[n], F.lit(n)) for n in sorted(found)]))
    return grouped.select(
        key, F.col("copies").cast("bigint").alias("copies"), (F.size(reasons) == 0).alias("accepted"), reasons.alias("reasons")
    )


def enforce_constraints(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payment rows checked against the payments table's constraints, one row per tx_id."""
    return check_constraints(payments, "payments", {"account_id": accounts.select("account_id")})


def first_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per key; repeated rows of a key are copies."""
    return rows.dropDuplicates([key])


def insert_if_absent(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` to append: one per key not yet in ``stored``."""
    return not_stored(first_per_key(batch, key), stored, key)


def not_stored(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``stored``."""
    return batch.join(stored.select(key).distinct(), key, "left_anti")


def keyed_update(table: DataFrame, updates: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``table`` once per key, with ``columns`` taken from ``updates`` where the key matches.

    Update keys that match no row add nothing; ``updates`` holds one row per key.
    """
    renamed = updates.select(
        key, F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in columns]
    ).dropDuplicates([key])
    joined = first_per_key(table, key).join(renamed, key, "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in table.columns
    ]
    return joined.select(*out)


def update_tx_status(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Payments with ``status`` set from ``(tx_id, status)`` updates."""
    return keyed_update(payments, updates, "tx_id", ["status"])


def update_auth_flag(auth_log: DataFrame, auth_ids: DataFrame) -> DataFrame:
    """Authentication records with ``success_flag`` set to true for the given ``auth_id`` values."""
    updates = auth_ids.select("auth_id").distinct().withColumn("success_flag", F.lit(True))
    return keyed_update(auth_log, updates, "auth_id", ["success_flag"])


def _norm(path: str) -> str:
    return os.path.normpath(path.replace("file:", "")).rstrip("/")


def write_snapshot(df: DataFrame, path: str, inputs: Sequence[str] = ()) -> str:
    """Write ``df`` as a new Parquet snapshot at ``path``.

    Refuses to write over any of the ``inputs`` it was computed from, since
    overwriting a table while reading it loses data.
    """
    target = _norm(path)
    for p in inputs:
        src = _norm(p)
        if target == src or target.startswith(src + "/") or src.startswith(target + "/"):
            raise ValueError(f"snapshot {path} would overwrite its input {p}")
    df.write.mode("errorifexists").parquet(path)
    return path


def append_absent(spark, batch: DataFrame, path: str, key: str, schema: StructType) -> DataFrame:
    """Append to the Parquet table at ``path`` the rows whose key it does not hold yet.

    Returns the rows appended.  The new rows are materialised before the
    write, so the anti-join never reads files the same job is writing.  Only a
    path that does not exist counts as an empty table; a table that cannot be
    read stops the load.
    """
    stored = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    new = cut_lineage(insert_if_absent(batch, stored, key))
    new.write.mode("append").parquet(path)
    return new


def fresh_ids(
    rows: DataFrame,
    key: str,
    namespace: str,
    taken: DataFrame,
    id_col: str,
    max_attempts: int = 16,
) -> DataFrame:
    """Add ``id_col``: a 64-bit id derived from ``key``, distinct and not in ``taken``.

    The id is a hash of the namespace and key, so a rerun over the same input
    gives the same ids.  Rows whose id collides with a taken id, or with
    another row's, are re-hashed with the next attempt number.  New and taken
    ids are counted together, so an attempt without collisions reads ``rows`` once.
    """
    taken_ids = taken.select(F.col(taken.columns[0]).alias(id_col), F.lit(0).alias("_new"))
    out = rows.withColumn(id_col, stable_id(namespace, key, attempt=0))
    for attempt in range(1, max_attempts + 1):
        held = out.select(id_col, F.lit(1).alias("_new")).unionByName(taken_ids).groupBy(id_col)
        shared = held.agg(F.count(F.lit(1)).alias("_all"), F.sum("_new").alias("_new")).where("_new > 0 AND _all > 1")
        if not shared.take(1):
            return out
        marked = out.join(shared, id_col, "left_semi").select(key).distinct().withColumn("_clash", F.lit(True))
        out = out.join(marked, key, "left").withColumn(
            id_col,
            F.when(F.col("_clash"), stable_id(namespace, key, attempt=attempt)).otherwise(F.col(id_col)),
        ).drop("_clash")
    raise RuntimeError("could not find free ids")


def utc(year: int, month: int, day: int) -> datetime:
    return datetime(year, month, day, tzinfo=timezone.utc)


# Reference SQL (DuckDB) for the constraint check of payments.
ENFORCE_CONSTRAINTS_SQL = """
WITH r AS (
  SELECT p.*,
         p.tx_id IS NULL AS nn_tx, p.account_id IS NULL AS nn_acc, p.amount IS NULL AS nn_amt,
         p.method IS NULL AS nn_method, p.status IS NULL AS nn_status, p.tx_time IS NULL AS nn_time,
         coalesce(length(p.method) > 20, false) AS tl_method, coalesce(length(p.status) > 10, false) AS tl_status,
         p.account_id IS NOT NULL AND p.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) AS np
  FROM payments p),
g AS (
  SELECT tx_id, count(*) AS copies,
         count(DISTINCT (account_id, device_id, target_id, amount, method, status, tx_time)) > 1 AS dup,
         bool_or(nn_tx) AS nn_tx, bool_or(nn_acc) AS nn_acc, bool_or(nn_amt) AS nn_amt, bool_or(nn_method) AS nn_method,
         bool_or(nn_status) AS nn_status, bool_or(nn_time) AS nn_time, bool_or(tl_method) AS tl_method,
         bool_or(tl_status) AS tl_status, bool_or(np) AS np
  FROM r GROUP BY tx_id),
x AS (
  SELECT tx_id, copies,
         list_filter([CASE WHEN dup THEN 'duplicate_key' END,
                      CASE WHEN np THEN 'no_parent:account_id' END,
                      CASE WHEN nn_acc THEN 'not_null:account_id' END,
                      CASE WHEN nn_amt THEN 'not_null:amount' END,
                      CASE WHEN nn_method THEN 'not_null:method' END,
                      CASE WHEN nn_status THEN 'not_null:status' END,
                      CASE WHEN nn_tx THEN 'not_null:tx_id' END,
                      CASE WHEN nn_time THEN 'not_null:tx_time' END,
                      CASE WHEN tl_method THEN 'too_long:method' END,
                      CASE WHEN tl_status THEN 'too_long:status' END], lambda v: v IS NOT NULL) AS reasons
  FROM g)
SELECT tx_id, CAST(copies AS BIGINT) AS copies, len(reasons) = 0 AS accepted, reasons FROM x
"""
