"""Typed reads of the banking tables, column selection and SQL over them.

Tables are Parquet, one file or folder per table under a root folder, and are
always read with their declared schema so no job depends on inference.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import TABLES

BANKING_TABLES = tuple(TABLES)

# Reference SQL: the payment columns read by the payments scan, every stored row.
PAYMENTS_SCAN_SQL = "SELECT tx_id, account_id, amount, status, tx_time FROM payments"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one banking table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str] = BANKING_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def table_scan(spark: SparkSession, path: str, name: str, columns: Iterable[str]) -> DataFrame:
    """Chosen columns of a stored table, every row as stored.

    The declared schema is applied on read, so column pruning reaches the
    Parquet scan and the types are those of the table definition.
    """
    return spark.read.schema(TABLES[name]).parquet(path).select(*columns)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_query(spark: SparkSession, tables: Mapping[str, DataFrame], text: str, args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL over the tables, registered as views by name."""
    register_views(tables)
    return spark.sql(text, args=args) if args else spark.sql(text)
