"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Every group of rows (such as a source) has a tree over its rows in order, and
one more tree joins the groups. A tree's nodes are hashed in runs of
``RUN``. Rows are dealt by superblock, ``RUN ** LEVELS`` consecutive rows of a
group: a first pass reduces each superblock to one node, the few nodes above
are treated the same way, and a second pass brings every superblock's rows
together with the path above it, which is all that its proofs need.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.tables import written
from lapsekit.operators.ranking import with_global_rank

RUN, LEVELS = 16, 3
SUPERBLOCK = RUN**LEVELS
#: The siblings to the left and right of a node, level by level upwards, as joined digests.
PATH = "array<struct<left: string, right: string>>"


def digest(text: str) -> str:
    """SHA-256 of ASCII text, as lowercase hex."""
    return sha256(text.encode("ascii")).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


class Subtree(NamedTuple):
    """The node over some consecutive ones, and for each of these its path up to it."""

    top: str
    paths: list[list[tuple[str, str]]]


def reduced(nodes: Sequence[str], block: int, paths: bool = True) -> Subtree:
    """Hash superblock number ``block`` of a tree, in runs, level by level.

    The first superblock stops at a single node, as a tree of no more nodes
    ends there; a later one is reduced by all its levels, even a short last one.
    """
    level, own = list(nodes), range(len(nodes))
    found: list[list[tuple[str, str]]] = [[] for _ in nodes]
    for step in range(LEVELS):
        if len(level) == 1 and block == 0:
            break
        if paths:
            width = RUN**step
            sides = [("".join(level[i - i % RUN : i]), "".join(level[i + 1 : i - i % RUN + RUN])) for i in range(len(level))]
            for i in own:
                found[i].append(sides[i // width])
        level = [digest("".join(level[i : i + RUN])) for i in range(0, len(level), RUN)]
    return Subtree(level[0], found)


def fold(node: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that ``node`` leads to, given the siblings on its way up."""
    for left, right in path:
        node = digest(left + node + right)
    return node


def _sides(path) -> list[tuple[str, str]]:
    return [(step["left"], step["right"]) for step in path]


def _tops(nodes: DataFrame) -> DataFrame:
    """(tree, position, digest): one node for each superblock (tree, block) of ``nodes``."""

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        node = reduced(rows.sort_values("position")["digest"].tolist(), key[1], paths=False).top
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "digest": [node]})

    return written(nodes.groupBy("tree", "block").applyInPandas(top, "tree long, position long, digest string"), "manifest-nodes")


def tree_paths(nodes: DataFrame) -> DataFrame:
    """(tree, position, root, path) of every node (tree, position, digest); positions are gapless from 0."""
    blocks = nodes.withColumn("block", F.floor(F.col("position") / SUPERBLOCK).cast("long"))
    tops = _tops(blocks)
    if tops.where("position > 0").isEmpty():
        above = tops.select("tree", F.col("position").alias("block"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    else:
        above = tree_paths(tops).withColumnRenamed("position", "block")

    def extend(key: tuple, rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        rest = _sides(outer["path"].iloc[0])
        paths = [[{"left": left, "right": right} for left, right in path + rest] for path in reduced(rows["digest"].tolist(), key[1]).paths]
        return pd.DataFrame({"tree": key[0], "position": rows["position"], "root": outer["root"].iloc[0], "path": paths})

    keys = ["tree", "block"]
    return written(
        blocks.groupBy(*keys).cogroup(above.groupBy(*keys)).applyInPandas(extend, f"tree long, position long, root string, path {PATH}"), "manifest-paths")


def _positions(rows: DataFrame) -> DataFrame:
    """``rows`` with their group's number (``tree``) and gapless ``position`` in it, ordered by id, then leaf.

    Rows are sorted over all groups together. A partition then holds one run of
    each of its groups, so only a table of partitions and groups is needed to
    number the rows, and a group that holds most rows spreads over many tasks.
    """
    order = ["named", "id", "leaf"]
    ranged = written(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id()).withColumn("_partition", F.shiftright("_row", 33)), "manifest-leaves")
    runs = ranged.groupBy("named", "_partition").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("named").orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1))
    trees = with_global_rank(runs.select("named").distinct(), ["named"], name="tree")
    runs = written(runs.withColumn("_before", F.coalesce(before, F.lit(0))).join(trees, "named"), "manifest-runs")
    return ranged.join(runs.drop("_rows"), ["named", "_partition"]).select(
        (F.col("tree") - 1).alias("tree"), (F.col("_before") + F.col("_row") - F.col("_first")).alias("position"), "id", "leaf", "presented")


def merkle_manifest(rows: DataFrame, group: str, id_col: str, leaf: Column, presented: Column | None = None, proofs: bool = False) -> DataFrame:
    """Root, group root and proof of every row, and whether the presented copy of it holds.

    ``leaf`` is the digest of a row and ``presented`` that of the copy to verify (null
    or absent: the row itself). Groups are ordered by their UTF-8 bytes, null
    first; rows of a group by id, null first, and rows of equal id by their leaf.

    Columns: ``id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of the joined
    siblings, from the leaf up), ``folded_root`` (what the presented leaf leads to),
    ``verified`` and, with ``proofs``, the siblings themselves as ``path``. An empty
    table has no rows.
    """
    # A marked name keeps a null group apart from an empty one, and before it.
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    narrow = rows.select(named.alias("named"), F.col(id_col).cast("long").alias("id"), leaf.alias("leaf"),
                         (F.lit(None) if presented is None else presented).cast("string").alias("presented"))
    leaves = written(_positions(narrow).withColumn("block", F.floor(F.col("position") / SUPERBLOCK).cast("long")), "manifest-positions")
    keys = ["tree", "block"]
    inner = tree_paths(_tops(leaves.select(*keys, "position", F.col("leaf").alias("digest"))))
    groups = tree_paths(inner.where("position = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("root").alias("digest")))
    outer = inner.withColumnsRenamed({"position": "block", "root": "subroot", "path": "inner"}).join(
        groups.select(F.col("position").alias("tree"), "root", F.col("path").alias("outer")), "tree"
    ).select(*keys, "subroot", "root", F.concat("inner", "outer").alias("path"))

    def finish(key: tuple, block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        subroot, root, rest = above["subroot"].iloc[0], above["root"].iloc[0], _sides(above["path"].iloc[0])
        paths = [path + rest for path in reduced(block["leaf"].tolist(), key[1]).paths]
        shown = block["presented"].where(block["presented"].notna(), block["leaf"])
        folded = [fold(node, path) for node, path in zip(shown, paths, strict=True)]
        found = pd.DataFrame({
            "id": block["id"], "leaf": block["leaf"], "subroot": subroot, "root": root,
            "proof_sha256": [digest("".join(left + right for left, right in path)) for path in paths],
            "folded_root": folded, "verified": [node == root for node in folded],
        })
        return found.assign(path=[[{"left": left, "right": right} for left, right in path] for path in paths]) if proofs else found

    schema = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return leaves.groupBy(*keys).cogroup(outer.groupBy(*keys)).applyInPandas(finish, f"{schema}, path {PATH}" if proofs else schema)
