"""Running sums that stay parallel when one group holds a large share of rows.

A plain window partitioned by the group key sends a whole group to one task.
Here the global order ``(group, order)`` is cut into slices of about equal
size, the partitions of one range-partitioned, stored copy, so a busy group
spans many slices, even when many of its rows share one timestamp.  Each slice
totals its groups map-side (at most one row per group and slice), those totals
are prefix-summed per group across slices, and a window inside each
``(group, slice)`` adds the running sum within the slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage


def sliced(df: DataFrame, keys: Sequence[str], slices: int | None = None) -> DataFrame:
    """``df`` stored with ``_slice``, the number of its row's slice in the order of ``keys``.

    Slice boundaries are sampled anew whenever the partitioning is computed,
    so every later step must start from this one stored copy.  By default there
    are as many slices as shuffle partitions, fewer if those would be small.
    """
    ranged = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    return cut_lineage(ranged.withColumn("_slice", F.spark_partition_id()))


def sum_before(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the same group.

    ``order`` must be a total order within a group.  The first row of a group
    gets 0.  See :func:`sliced` for ``slices``.
    """
    group, order = list(group), list(order)
    b = sliced(df.withColumn("_v", value), [*group, *order], slices)
    totals = b.groupBy(*group, "_slice").agg(F.sum("_v").alias("_slice_total"))
    offsets = totals.withColumn(
        "_offset",
        F.sum("_slice_total").over(
            Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*group, "_slice", "_offset")
    within = F.sum("_v").over(
        Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    zero = F.lit(0).cast(b.schema["_v"].dataType)
    return (
        b.withColumn("_within", within)
        .join(offsets, [*group, "_slice"])
        .withColumn(out, F.coalesce(F.col("_offset"), zero) + F.coalesce(F.col("_within"), zero))
        .drop("_slice", "_v", "_offset", "_within")
    )
