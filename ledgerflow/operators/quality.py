"""Data-quality audit of the banking tables.

Four kinds of check: not-null, unique, citizen-ID format and foreign key.
Checks return DataFrames of findings; a failed check is a row with
``passed = false``, never an exception.  Tables are read as stored, repeated
rows included.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import ID_NUMBER_PATTERN, valid_id_number
from ledgerflow.policy import DEFAULT_POLICY, Policy

# (child table, child column, parent table, parent column, null child is an orphan)
REFERENCES: tuple[tuple[str, str, str, str, bool], ...] = (
    ("accounts", "customer_id", "holders", "customer_id", True),
    ("devices", "customer_id", "holders", "customer_id", True),
    ("payments", "account_id", "accounts", "account_id", True),
    ("payments", "target_id", "accounts", "account_id", False),
    ("payments", "device_id", "devices", "device_id", False),
    ("auth_log", "tx_id", "payments", "tx_id", True),
    ("risk_tag", "tx_id", "payments", "tx_id", True),
    ("auth_responses", "tx_id", "payments", "tx_id", True),
)

# The fifteen checks of the daily audit.
SUITE_NOT_NULL = (
    ("holders", "customer_id"),
    ("holders", "id_number"),
    ("accounts", "account_id"),
    ("payments", "tx_id"),
    ("auth_log", "auth_id"),
)
SUITE_UNIQUE = (
    ("holders", "contact"),
    ("holders", "customer_id"),
    ("accounts", "account_id"),
    ("payments", "tx_id"),
)
SUITE_FORMAT = (("holders", "id_number"),)
SUITE_FOREIGN_KEY = (
    ("accounts", "customer_id", "holders", "customer_id"),
    ("payments", "account_id", "accounts", "account_id"),
    ("auth_log", "tx_id", "payments", "tx_id"),
    ("devices", "customer_id", "holders", "customer_id"),
    ("risk_tag", "tx_id", "payments", "tx_id"),
)

UNIQUE_TARGETS = SUITE_UNIQUE


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count of each column, and the row count, in one pass over ``df``.

    An empty or blank string is a value, not a null.
    """
    columns = list(columns or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(columns)]
    )
    return agg.select(F.col("_total").alias("total_rows"), F.explode(rows).alias("r")).select(
        F.lit(table).alias("table_name"),
        F.col("r.column_name").alias("column_name"),
        F.col("r.null_rows").cast("bigint").alias("null_rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def dq_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null counts of every column of every table, with a verdict per column."""
    return _union([null_counts(df, name) for name, df in tables.items()]).withColumn(
        "passed", F.col("null_rows") == 0
    )


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` on two or more rows; nulls form one group.

    Grouping aggregates map-side first, so a value held by a large share of
    the rows costs one partial count per task, not one shuffled row per copy.
    """
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("_raw"),
            F.col(column).cast("string").alias("value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
        )
    )


def dq_unique(tables: Mapping[str, DataFrame], targets=UNIQUE_TARGETS) -> DataFrame:
    """Repeated values, with their row counts, of the columns that must be unique."""
    return _union([repeated_values(tables[t], t, c).drop("_raw") for t, c in targets])


def dq_id_format(holders: DataFrame, pattern: str = ID_NUMBER_PATTERN) -> DataFrame:
    """Holders whose citizen ID is null or not twelve ASCII digits, once per holder and ID."""
    return (
        holders.where(~valid_id_number("id_number", pattern))
        .select("customer_id", "id_number")
        .dropDuplicates(["customer_id", "id_number"])
    )


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str, null_is_orphan: bool) -> DataFrame:
    """Number of child rows whose ``column`` matches no parent key, as one row.

    Child values are counted per value before the anti-join, so a hot key is
    one row in the join rather than millions.
    """
    values = child if null_is_orphan else child.where(F.col(column).isNotNull())
    per_value = values.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    keys = parent.select(F.col(parent_column).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    missing = per_value.join(keys, per_value["_k"] == keys["_p"], "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphans"))


def dq_foreign_key(tables: Mapping[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Orphan child rows of every reference between the tables, with a verdict."""
    frames = [
        orphan_count(tables[ct], cc, tables[pt], pc, required).select(
            F.lit(ct).alias("child_table"),
            F.lit(cc).alias("child_column"),
            F.lit(pt).alias("parent_table"),
            "orphans",
        )
        for ct, cc, pt, pc, required in references
    ]
    return _union(frames).withColumn("passed", F.col("orphans") == 0)


def _check(name: str, table: str, column: str, violations: Column | DataFrame) -> DataFrame:
    return violations.select(
        F.lit(name).alias("check"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def key_checks(
    tables: Mapping[str, DataFrame],
    table: str,
    column: str,
    unique: bool,
    children: Sequence[tuple[str, str]],
    required: bool = False,
) -> DataFrame:
    """Repeated and missing values of one key column, and the orphans of all columns that refer to it.

    The rows of the key's table and of its children are counted together by
    value, so each table is read once and nothing is joined.  Null keys repeat
    like any value; a null reference is an orphan.  With ``required`` the null
    keys are reported too.
    """
    sides = [(table, column), *children]
    keys = _union([tables[t].select(F.col(c).alias("_k"), F.lit(i).alias("_side")) for i, (t, c) in enumerate(sides)])
    counted = keys.groupBy("_k").agg(*[F.count_if(F.col("_side") == i).alias(f"_n{i}") for i in range(len(sides))])
    missing = F.col("_k").isNull()
    unknown = missing | (F.col("_n0") == 0)
    found = [("unique", table, column, F.count_if(F.col("_n0") > 1))] if unique else []
    if required:
        found.append(("not_null", table, column, F.coalesce(F.sum(F.when(missing, F.col("_n0"))), F.lit(0))))
    found += [
        ("foreign_key", t, c, F.coalesce(F.sum(F.when(unknown, F.col(f"_n{i}"))), F.lit(0)))
        for i, (t, c) in enumerate(children, 1)
    ]
    totals = counted.agg(*[v.alias(f"_v{i}") for i, (*_, v) in enumerate(found)])
    rows = [
        F.struct(
            F.lit(check).alias("check"),
            F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"_v{i}").cast("bigint").alias("violations"),
        )
        for i, (check, t, c, _) in enumerate(found)
    ]
    return totals.select(F.inline(F.array(*rows)))


def dq_suite(tables: Mapping[str, DataFrame], pattern: str = ID_NUMBER_PATTERN) -> DataFrame:
    """The fifteen daily checks, one row each, with a violation count and verdict.

    The null values of a key are counted with its other checks, so that no pass
    over its table looks for them alone.
    """
    frames: list[DataFrame] = []
    children: dict[tuple[str, str], list[tuple[str, str]]] = {key: [] for key in SUITE_UNIQUE}
    for ct, cc, pt, pc in SUITE_FOREIGN_KEY:
        children.setdefault((pt, pc), []).append((ct, cc))
    by_table: dict[str, list[str]] = {}
    for t, c in SUITE_NOT_NULL:
        if (t, c) not in children:
            by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        counts = null_counts(tables[t].select(*cols), t, cols)
        frames.append(
            counts.select(
                F.lit("not_null").alias("check"),
                "table_name",
                "column_name",
                F.col("null_rows").alias("violations"),
            )
        )
    for (t, c), references in children.items():
        frames.append(key_checks(tables, t, c, (t, c) in SUITE_UNIQUE, references, (t, c) in SUITE_NOT_NULL))
    for t, c in SUITE_FORMAT:
        v = tables[t].agg(F.count_if(~valid_id_number(c, pattern)).alias("violations"))
        frames.append(_check("format", t, c, v))
    return _union(frames).withColumn("passed", F.col("violations") == 0)


def _first_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The ``k`` first rows of ``df`` by ``order``, ranked, with a flag for more.

    ``k + 1`` rows are taken with a map-side top-k; the extra row only tells
    whether more violations exist.
    """
    top = df.orderBy(*order).limit(k + 1)
    w = Window.partitionBy("check", "table_name", "column_name").orderBy(*order)
    ranked = top.withColumn("sample_rank", F.row_number().over(w).cast("int"))
    more = F.max("sample_rank").over(Window.partitionBy("check", "table_name", "column_name")) > k
    return ranked.withColumn("more", more).where(F.col("sample_rank") <= k)


def dq_violation_samples(
    tables: Mapping[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
    pattern: str = ID_NUMBER_PATTERN,
) -> DataFrame:
    """First few violations of the unique and ID-format checks, as the audit log shows them.

    Unique checks show their smallest repeated values (null first, integers
    compared as numbers); the format check shows its smallest customer ids.
    """
    cols = ["check", "table_name", "column_name", "sample_rank", "value", "occurrences", "more"]
    frames = []
    for t, c in SUITE_UNIQUE:
        rep = repeated_values(tables[t], t, c).withColumn("check", F.lit("unique"))
        frames.append(_first_rows(rep, [F.asc_nulls_first("_raw")], policy.unique_samples).select(*cols))
    holders = tables["holders"]
    bad = (
        holders.where(~valid_id_number("id_number", pattern))
        .groupBy("customer_id", "id_number")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(
            F.lit("format").alias("check"),
            F.lit("holders").alias("table_name"),
            F.lit("id_number").alias("column_name"),
            "customer_id",
            F.col("id_number").alias("value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
        )
    )
    frames.append(
        _first_rows(bad, [F.asc_nulls_first("customer_id"), F.asc_nulls_first("value")], policy.format_samples).select(*cols)
    )
    return _union(frames)


DQ_NOT_NULL_SQL = """
WITH cols AS (
  SELECT 'holders' AS t, c FROM unnest(['customer_id','full_name','birth_date','id_number','contact','created_at']) u(c)
  UNION ALL SELECT 'accounts', c FROM unnest(['account_id','customer_id','account_type','status','balance','opened_at']) u(c)
  UNION ALL SELECT 'devices', c FROM unnest(['device_id','customer_id','device_type','ip_address','active','first_seen']) u(c)
  UNION ALL SELECT 'payments', c FROM unnest(['tx_id','account_id','device_id','target_id','amount','method','status','tx_time']) u(c)
  UNION ALL SELECT 'auth_log', c FROM unnest(['auth_id','tx_id','auth_type','success_flag','auth_time']) u(c)
  UNION ALL SELECT 'risk_tag', c FROM unnest(['risk_id','tx_id','tag_reason','severity','flagged_at']) u(c)
  UNION ALL SELECT 'auth_responses', c FROM unnest(['tx_id','auth_ok','strong_method','responded_at']) u(c)
),
counts AS (
  SELECT 'holders' AS t, unnest(['customer_id','full_name','birth_date','id_number','contact','created_at']) AS c,
         unnest([count(*) - count(customer_id), count(*) - count(full_name), count(*) - count(birth_date),
                 count(*) - count(id_number), count(*) - count(contact), count(*) - count(created_at)]) AS n,
         count(*) AS total FROM holders
  UNION ALL
  SELECT 'accounts', unnest(['account_id','customer_id','account_type','status','balance','opened_at']),
         unnest([count(*) - count(account_id), count(*) - count(customer_id), count(*) - count(account_type),
                 count(*) - count(status), count(*) - count(balance), count(*) - count(opened_at)]), count(*) FROM accounts
  UNION ALL
  SELECT 'devices', unnest(['device_id','customer_id','device_type','ip_address','active','first_seen']),
         unnest([count(*) - count(device_id), count(*) - count(customer_id), count(*) - count(device_type),
                 count(*) - count(ip_address), count(*) - count(active), count(*) - count(first_seen)]), count(*) FROM devices
  UNION ALL
  SELECT 'payments', unnest(['tx_id','account_id','device_id','target_id','amount','method','status','tx_time']),
         unnest([count(*) - count(tx_id), count(*) - count(account_id), count(*) - count(device_id),
                 count(*) - count(target_id), count(*) - count(amount), count(*) - count(method),
                 count(*) - count(status), count(*) - count(tx_time)]), count(*) FROM payments
  UNION ALL
  SELECT 'auth_log', unnest(['auth_id','tx_id','auth_type','success_flag','auth_time']),
         unnest([count(*) - count(auth_id), count(*) - count(tx_id), count(*) - count(auth_type),
                 count(*) - count(success_flag), count(*) - count(auth_time)]), count(*) FROM auth_log
  UNION ALL
  SELECT 'risk_tag', unnest(['risk_id','tx_id','tag_reason','severity','flagged_at']),
         unnest([count(*) - count(risk_id), count(*) - count(tx_id), count(*) - count(tag_reason),
                 count(*) - count(severity), count(*) - count(flagged_at)]), count(*) FROM risk_tag
  UNION ALL
  SELECT 'auth_responses', unnest(['tx_id','auth_ok','strong_method','responded_at']),
         unnest([count(*) - count(tx_id), count(*) - count(auth_ok), count(*) - count(strong_method),
                 count(*) - count(responded_at)]), count(*) FROM auth_responses
)
SELECT t AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_rows, CAST(total AS BIGINT) AS total_rows,
       n = 0 AS passed
FROM counts
"""

DQ_UNIQUE_SQL = """
SELECT 'holders' AS table_name, 'contact' AS column_name, contact AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM holders GROUP BY contact HAVING count(*) > 1
UNION ALL
SELECT 'holders', 'customer_id', CAST(customer_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM holders GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts', 'account_id', CAST(account_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM accounts GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'payments', 'tx_id', CAST(tx_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM payments GROUP BY tx_id HAVING count(*) > 1
"""

DQ_ID_FORMAT_SQL = """
SELECT DISTINCT customer_id, id_number
FROM holders
WHERE id_number IS NULL OR NOT regexp_full_match(id_number, '[0-9]{12}')
"""

DQ_FOREIGN_KEY_SQL = """
SELECT 'accounts' AS child_table, 'customer_id' AS child_column, 'holders' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphans FROM accounts c
 WHERE c.customer_id IS NULL OR c.customer_id NOT IN (SELECT customer_id FROM holders WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'devices', 'customer_id', 'holders', CAST(count(*) AS BIGINT) FROM devices c
 WHERE c.customer_id IS NULL OR c.customer_id NOT IN (SELECT customer_id FROM holders WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'payments', 'account_id', 'accounts', CAST(count(*) AS BIGINT) FROM payments c
 WHERE c.account_id IS NULL OR c.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'payments', 'target_id', 'accounts', CAST(count(*) AS BIGINT) FROM payments c
 WHERE c.target_id IS NOT NULL AND c.target_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'payments', 'device_id', 'devices', CAST(count(*) AS BIGINT) FROM payments c
 WHERE c.device_id IS NOT NULL AND c.device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
UNION ALL
SELECT 'auth_log', 'tx_id', 'payments', CAST(count(*) AS BIGINT) FROM auth_log c
 WHERE c.tx_id IS NULL OR c.tx_id NOT IN (SELECT tx_id FROM payments WHERE tx_id IS NOT NULL)
UNION ALL
SELECT 'risk_tag', 'tx_id', 'payments', CAST(count(*) AS BIGINT) FROM risk_tag c
 WHERE c.tx_id IS NULL OR c.tx_id NOT IN (SELECT tx_id FROM payments WHERE tx_id IS NOT NULL)
UNION ALL
SELECT 'auth_responses', 'tx_id', 'payments', CAST(count(*) AS BIGINT) FROM auth_responses c
 WHERE c.tx_id IS NULL OR c.tx_id NOT IN (SELECT tx_id FROM payments WHERE tx_id IS NOT NULL)
"""

DQ_FOREIGN_KEY_REPORT_SQL = f"SELECT *, orphans = 0 AS passed FROM ({DQ_FOREIGN_KEY_SQL}) f"

DQ_SUITE_SQL = """
WITH v AS (
  SELECT 'not_null' AS "check", 'holders' AS table_name, 'customer_id' AS column_name,
         count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM holders
  UNION ALL SELECT 'not_null', 'holders', 'id_number', count(*) FILTER (WHERE id_number IS NULL) FROM holders
  UNION ALL SELECT 'not_null', 'accounts', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM accounts
  UNION ALL SELECT 'not_null', 'payments', 'tx_id', count(*) FILTER (WHERE tx_id IS NULL) FROM payments
  UNION ALL SELECT 'not_null', 'auth_log', 'auth_id', count(*) FILTER (WHERE auth_id IS NULL) FROM auth_log
  UNION ALL SELECT 'unique', 'holders', 'contact', count(*) FROM (SELECT contact FROM holders GROUP BY contact HAVING count(*) > 1)
  UNION ALL SELECT 'unique', 'holders', 'customer_id', count(*) FROM (SELECT customer_id FROM holders GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL SELECT 'unique', 'accounts', 'account_id', count(*) FROM (SELECT account_id FROM accounts GROUP BY account_id HAVING count(*) > 1)
  UNION ALL SELECT 'unique', 'payments', 'tx_id', count(*) FROM (SELECT tx_id FROM payments GROUP BY tx_id HAVING count(*) > 1)
  UNION ALL SELECT 'format', 'holders', 'id_number',
         count(*) FILTER (WHERE id_number IS NULL OR NOT regexp_full_match(id_number, '[0-9]{12}')) FROM holders
  UNION ALL SELECT 'foreign_key', 'accounts', 'customer_id', count(*) FROM accounts
         WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM holders WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key', 'payments', 'account_id', count(*) FROM payments
         WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key', 'auth_log', 'tx_id', count(*) FROM auth_log
         WHERE tx_id IS NULL OR tx_id NOT IN (SELECT tx_id FROM payments WHERE tx_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key', 'devices', 'customer_id', count(*) FROM devices
         WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM holders WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key', 'risk_tag', 'tx_id', count(*) FROM risk_tag
         WHERE tx_id IS NULL OR tx_id NOT IN (SELECT tx_id FROM payments WHERE tx_id IS NOT NULL)
)
SELECT "check", table_name, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v
"""

DQ_VIOLATION_SAMPLES_SQL = """
WITH rep AS (
  SELECT 'holders' AS table_name, 'contact' AS column_name, contact AS value, NULL::BIGINT AS num,
         count(*) AS occurrences FROM holders GROUP BY contact HAVING count(*) > 1
  UNION ALL SELECT 'holders', 'customer_id', CAST(customer_id AS VARCHAR), customer_id, count(*)
    FROM holders GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'accounts', 'account_id', CAST(account_id AS VARCHAR), account_id, count(*)
    FROM accounts GROUP BY account_id HAVING count(*) > 1
  UNION ALL SELECT 'payments', 'tx_id', CAST(tx_id AS VARCHAR), tx_id, count(*)
    FROM payments GROUP BY tx_id HAVING count(*) > 1),
ranked AS (
  SELECT 'unique' AS "check", table_name, column_name, value, occurrences,
         row_number() OVER (PARTITION BY table_name, column_name
                            ORDER BY num ASC NULLS FIRST, value COLLATE "C" ASC NULLS FIRST) AS sample_rank,
         count(*) OVER (PARTITION BY table_name, column_name) AS n, 5 AS k
  FROM rep
  UNION ALL
  SELECT 'format', 'holders', 'id_number', id_number, count(*), 
         row_number() OVER (ORDER BY customer_id, id_number NULLS FIRST),
         count(*) OVER (), 3
  FROM holders
  WHERE id_number IS NULL OR NOT regexp_full_match(id_number, '[0-9]{12}')
  GROUP BY customer_id, id_number)
SELECT "check", table_name, column_name, CAST(sample_rank AS INTEGER) AS sample_rank, value,
       CAST(occurrences AS BIGINT) AS occurrences, n > k AS more
FROM ranked WHERE sample_rank <= k
"""
