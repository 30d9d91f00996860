"""Joins that stay parallel when one key value holds a large share of the rows.

A shuffle join sends all rows of a key value to one task.  A company account
can have a tenth of all payments, and payments at a counter have no device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key value that may meet in a task; more are dealt over several.
ROWS_TOGETHER = 50_000


def join_spread(
    rows: DataFrame, facts: DataFrame, key: str, by: str, how: str = "left", counted: DataFrame | None = None
) -> DataFrame:
    """``rows`` joined to ``facts`` by ``key``, with busy key values dealt over several tasks.

    A value with more than ``ROWS_TOGETHER`` rows is split by a hash of the column
    ``by``, and its facts are copied to every part.  There are few such values
    (at most one for each ``ROWS_TOGETHER`` rows), so their list is broadcast.
    Rows without a key match nothing and are dealt evenly.  ``how`` is ``left`` or
    ``inner``.  Key values are counted in ``counted``, a table from which the keys of
    ``rows`` come, if that is cheaper to read.  The rows of a stream cannot be
    counted beforehand; each micro-batch is joined as it is.
    """
    if rows.isStreaming:
        return rows.join(facts, key, how)
    busy = (
        (rows if counted is None else counted)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.ceil(F.count(F.lit(1)) / ROWS_TOGETHER).alias("_parts"))
        .where("_parts > 1")
    )
    place = F.xxhash64(by)
    part = F.when(F.col(key).isNull(), place).otherwise(F.coalesce(F.pmod(place, F.col("_parts")), F.lit(0)))
    dealt = rows.join(F.broadcast(busy), key, "left").withColumn("_part", part.cast("bigint")).drop("_parts")
    parts = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)).cast("bigint") - 1)
    copied = facts.join(F.broadcast(busy), key, "left").withColumn("_part", F.explode(parts)).drop("_parts")
    return dealt.join(copied, [key, "_part"], how).drop("_part")
