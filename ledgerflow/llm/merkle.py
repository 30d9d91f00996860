"""A Merkle manifest of a dataset: one root digest that vouches for every document.

Each document is a leaf.  The leaves of one source form a tree in which every
aligned run of sixteen nodes has one parent; the roots of the sources form
another such tree, whose root stands for the whole dataset.

A changed document makes a new *version* of the tree.  A version is persistent:
it copies only the ancestors of its leaf and shares all other nodes with the
first tree, so it is stored as that path alone.  Trees are cut into aligned
blocks of three levels.  A block's part of every path is made in one task, from
the nodes of the block; the path goes on in the tree of block tops, which is cut
into blocks again, up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.scan import sliced
from ledgerflow.llm.storage import stored

FANOUT = 16
#: Levels of a block, and the nodes on its lowest one.
LEVELS = 3
BLOCK = FANOUT**LEVELS
#: A tree name that sorts before the names of all sources.
NO_SOURCE = ""

VERSIONS = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, version array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as byte count, colon and UTF-8 text; a null is a dash."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _levels(nodes: list[str], total: int) -> list[list[str]]:
    """A block's nodes by level, from the lowest; ``total`` counts the nodes of the whole tree on that level."""
    out = [nodes]
    while total > 1 and len(out) <= LEVELS:
        below, total = out[-1], -(-total // FANOUT)
        out.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return out


def _siblings(levels: list[list[str]], at: int, above: list[str]) -> Iterator[tuple[str, str]]:
    """What stands left and right of a node and of each of its ancestors: in the block, then ``above`` it."""
    for nodes in levels[:-1]:
        first = at - at % FANOUT
        yield "".join(nodes[first:at]), "".join(nodes[at + 1 : first + FANOUT])
        at //= FANOUT
    yield from zip(above[::2], above[1::2])


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    tree, block, total = nodes.iloc[0][["tree", "block", "total"]]
    levels = _levels(nodes.sort_values("position")["digest"].tolist(), total)
    return pd.DataFrame({"tree": [tree], "position": [block], "total": [-(-total // BLOCK)], "digest": [levels[-1][0]]})


def _node_paths(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes, above = nodes.sort_values("position"), above.iloc[0]
    levels = _levels(nodes["digest"].tolist(), nodes["total"].iloc[0])
    path = [[x for pair in _siblings(levels, i, above["path"]) for x in pair] for i in range(len(nodes))]
    return pd.DataFrame({"tree": nodes["tree"], "position": nodes["position"], "path": path, "root": above["root"]})


def _versions(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Proof and version of each leaf of a block: the siblings on its path and the ancestors that the version copies."""
    leaves, above = leaves.sort_values("position"), above.iloc[0]
    levels = _levels(leaves["digest"].tolist(), leaves["total"].iloc[0])
    proofs, copied = [], []
    for i, node in enumerate(leaves["now"]):
        proof, own = hashlib.sha256(), [node]
        for left, right in _siblings(levels, i, above["path"]):
            proof.update((left + right).encode())
            own.append(digest(left + own[-1] + right))
        proofs.append(proof.hexdigest())
        copied.append(own)
    out = leaves[["doc_id", "digest"]].rename(columns={"digest": "leaf"})
    return out.assign(subroot=above["subroot"], root=above["root"], proof_sha256=proofs, version=copied)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` from 0 in their ``tree``, its ``total`` of rows and their ``block``.

    Rows are cut into slices of the global order, so that a tree with many rows
    spans many tasks; each slice starts where the earlier ones end.
    """
    rows = sliced(rows, ["tree", *order])
    slices = rows.groupBy("tree", "_slice").agg(F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("tree", "_slice", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(tree).alias("total"))
    within = F.row_number().over(Window.partitionBy("tree", "_slice").orderBy(*order)) - 1
    out = rows.withColumn("_within", within).join(slices, ["tree", "_slice"])
    return _in_blocks(out.withColumn("position", F.col("_before") + F.col("_within")).drop("_slice", "_before", "_within"))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK))


def _above(nodes: DataFrame, largest: int) -> DataFrame:
    """(tree, block, path, root) of every block of ``nodes``: the way from its top to the root of its tree."""
    needed = nodes.select("tree", "block", "position", "total", "digest")
    tops = needed.groupBy("tree", "block").applyInPandas(_top, "tree string, position bigint, total bigint, digest string")
    tops = stored(tops, "tree-nodes")
    if largest <= BLOCK:
        return tops.select("tree", F.col("position").alias("block"), F.array().cast("array<string>").alias("path"), F.col("digest").alias("root"))
    return _paths(_in_blocks(tops), -(-largest // BLOCK)).withColumnRenamed("position", "block")


def _paths(nodes: DataFrame, largest: int) -> DataFrame:
    """(tree, position, path, root) of every node.

    ``path`` holds the siblings to the left and to the right, in turn, of the
    node and of each of its ancestors.  ``largest`` is the size of the largest tree.
    """
    blocks = nodes.select("tree", "block", "position", "total", "digest").groupBy("tree", "block")
    paths = blocks.cogroup(_above(nodes, largest).groupBy("tree", "block"))
    return stored(paths.applyInPandas(_node_paths, "tree string, position bigint, path array<string>, root string"), "tree-paths")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("total")).first()[0] or 0


def merkle_versions(docs: DataFrame, current: str = "text") -> DataFrame:
    """The manifest of ``docs``, and the version of it that each document's current text makes.

    ``docs`` needs ``doc_id`` and ``n_chars`` (bigint), ``source``, ``lang`` and
    ``text``; ``current`` names the column with the text as it is found now.
    Other columns are ignored and any value may be null.  Leaves are ordered by
    source (null first), then ``doc_id``; rows that repeat an id are leaves of their
    own, ordered by digest.  Returns one row per input row:

    * ``doc_id``, ``leaf``, ``subroot`` (of its source) and ``root`` of the manifest;
    * ``proof_sha256``: digest of all siblings on the leaf's way to the root;
    * ``version``: the nodes that the version has for itself, from the leaf to its
      root.  It shares every other node with the manifest, and its root equals
      ``root`` exactly where the document is unchanged.
    """
    first = [F.col("doc_id").cast("bigint"), F.col("source"), F.col("lang"), F.col("n_chars").cast("bigint")]
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(NO_SOURCE)).alias("tree")
    digests = leaf_digest(*first, F.col("text")).alias("digest"), leaf_digest(*first, F.col(current)).alias("now")
    leaves = _numbered(stored(docs.select(tree, first[0], *digests), "leaves"), ["doc_id", "digest", "now"])

    sources = _above(leaves, _largest(leaves)).withColumnRenamed("root", "subroot")
    subroots = sources.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest"))
    subroots = _numbered(subroots, ["name"])
    over = _paths(subroots, _largest(subroots)).join(subroots.select("position", "name"), "position")
    over = over.select(F.col("name").alias("tree"), F.col("path").alias("_over"), "root")
    above = sources.join(over, "tree").select("tree", "block", F.concat("path", "_over").alias("path"), "subroot", "root")
    return leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(_versions, VERSIONS)
