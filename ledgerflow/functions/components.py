"""Connected components of a link table, without collecting any group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node among them and itself.

    ``edges`` has rows (u, v) with u > v.  With ``both_ways`` a node sees all
    its neighbours and moves the larger ones; else it sees the smaller ones.
    """
    seen = edges.select("u", "v")
    if both_ways:
        seen = seen.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = seen.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    moved = seen.join(least, "u")
    if both_ways:
        out = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        out = moved.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            least.select("u", F.col("low").alias("v"))
        )
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the component is its smallest node.

    Alternates the two star steps until nothing changes, which takes about
    the logarithm of the longest chain.  Every step is a map-side combined
    minimum and a join, so a node with very many links needs no single task.
    Links of a node to itself and repeated links change nothing.  ``store``
    materialises the links between steps.
    """
    edges = store(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    before = None
    while True:
        edges = store(_stars(_stars(edges, True), False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
