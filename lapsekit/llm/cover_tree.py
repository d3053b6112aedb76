"""Near duplicates among embeddings by a dual traversal of cover trees.

A cover tree holds unit vectors in nested nodes, whose covering radii halve
from level to level. Two nodes are compared by their centres and radii: a
pair too far apart is dropped with everything below it, a pair that is near
throughout is counted as a whole, and any other pair is opened. Only vectors in
leaves that remain are compared one by one, so the pairs found are exact.

Over the cluster, the outer nodes are cells around some of the vectors. Every
vector goes to its own cell's block and to those it could have a partner in, and
each pair of blocks is traversed by one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.components import connected_components
from lapsekit.llm.tables import written

#: Vectors that a block holds about; a task holds two blocks.
BLOCK = 16_384
#: Most cells: their centres are held by the driver and by every task.
MOST_CELLS = 4096
#: Vectors of a node that is not divided, and most children of one that is.
_LEAF, _CHILDREN = 256, 64
#: Room for rounding when distances are compared with bounds.
_SLACK = 1e-6


@dataclass
class Node:
    """Rows within ``radius`` of ``centre``, and the nodes of half that reach that hold them."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """The cover tree over ``rows`` of ``vectors``; the first row is the centre, also of the first child.

    A node that a few dozen children of half its reach can't cover (such
    as vectors spread evenly in many dimensions) stays whole.
    """
    centre = vectors[rows[0]]
    near = np.linalg.norm(vectors[rows] - centre, axis=1)
    node = Node(rows, centre, float(near.max()))
    if len(rows) <= _LEAF or node.radius <= _SLACK:
        return node
    half = 2.0 ** (math.ceil(math.log2(node.radius)) - 1)
    owner, centres = np.zeros(len(rows), np.int64), [0]
    while near.max() > half:
        if len(centres) == _CHILDREN:
            return node
        far = int(near.argmax())
        distance = np.linalg.norm(vectors[rows] - vectors[rows[far]], axis=1)
        closer = distance < near
        owner[closer], near[closer] = len(centres), distance[closer]
        centres.append(far)
    for child, at in enumerate(centres):
        others = np.flatnonzero(owner == child)
        node.children.append(cover_tree(vectors, rows[np.concatenate([[at], others[others != at]])]))
    return node


class Links:
    """Links among the rows of a task: a weighted count for each row, and connected groups."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, min_cosine: float):
        self.vectors, self.weights, self.min_cosine = vectors, weights, min_cosine
        self.reach = math.sqrt(max(0.0, 2 - 2 * min_cosine))
        self.counts = np.zeros(len(vectors), np.int64)
        self.group = np.arange(len(vectors))

    def _join(self, one: np.ndarray, two: np.ndarray) -> None:
        """Put rows ``one[i]`` and ``two[i]`` in the same group; a group is named for its first row."""
        while True:
            a, b = self.group[one], self.group[two]
            apart = a != b
            if not apart.any():
                return
            one, two = one[apart], two[apart]
            np.minimum.at(self.group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (self.group != (up := self.group[self.group])).any():
                self.group = up

    def _compare(self, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        """Count every linked pair of rows ``a`` and ``b``, a few thousand rows at a time."""
        for i in range(0, len(a), 1024):
            one = a[i : i + 1024]
            for j in range(i if same else 0, len(b), 1024):
                two = b[j : j + 1024]
                near = self.vectors[one] @ self.vectors[two].T >= self.min_cosine
                within = same and i == j
                if within:
                    np.fill_diagonal(near, False)
                if near.any():
                    self.counts[one] += near @ self.weights[two]
                    if not within:
                        self.counts[two] += self.weights[one] @ near
                    x, y = np.nonzero(near)
                    self._join(one[x], two[y])

    def traverse(self, a: Node, b: Node) -> None:
        """Find the links between the rows of two nodes; a node with itself gives those within it."""
        same = a is b
        apart = 0.0 if same else float(np.linalg.norm(a.centre - b.centre))
        if apart - a.radius - b.radius > self.reach + _SLACK:
            return
        if apart + a.radius + b.radius < self.reach - _SLACK:
            self.counts[a.rows] += self.weights[b.rows].sum() - (self.weights[a.rows] if same else 0)
            if not same:
                self.counts[b.rows] += self.weights[a.rows].sum()
            self._join(np.concatenate([a.rows, b.rows]), np.full(len(a.rows) + len(b.rows), a.rows[0]))
        elif same and a.children:
            for i, child in enumerate(a.children):
                for other in a.children[i:]:
                    self.traverse(child, other)
        elif a.children and (a.radius >= b.radius or not b.children):
            for child in a.children:
                self.traverse(child, b)
        elif b.children:
            for child in b.children:
                self.traverse(a, child)
        else:
            self._compare(a.rows, b.rows, same)


def _units(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1)[:, None]


def _padded(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit vectors, shorter ones filled up with zeros, which changes no distance among equally long ones."""
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector
    return matrix / np.linalg.norm(matrix, axis=1)[:, None]


def _partial_links(classes: DataFrame, min_cosine: float) -> DataFrame:
    """(id, links, head): links of a class found by one task, and the smallest id it is connected with there."""
    count, width = classes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    cells = min(MOST_CELLS, max(classes.sparkSession.sparkContext.defaultParallelism, math.ceil(count / BLOCK)))
    picked = classes.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(cells).toPandas()
    if picked.empty:
        return classes.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("head"))
    centres = _padded(picked["vector"], width)

    def distances(vectors: pd.Series) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, 2 - 2 * _padded(vectors, width) @ centres.T))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at : at + 1024]
                apart = distances(part["vector"])
                yield part.assign(cell=apart.argmin(axis=1), apart=apart.min(axis=1))

    settled = written(classes.mapInPandas(settle, f"{_ddl(classes)}, cell int, apart double"), "cells")
    sizes = settled.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.max("apart").alias("radius")).toPandas()
    radius, parts = np.full(len(centres), -np.inf), np.zeros(len(centres), np.int64)
    radius[sizes["cell"]], parts[sizes["cell"]] = sizes["radius"], -(-sizes["rows"] // BLOCK)
    first = np.cumsum(parts) - parts
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + 2 * _SLACK

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at : at + 1024]
                own = (first[part["cell"]] + part["deal"] % parts[part["cell"]]).to_numpy()
                near = distances(part["vector"]) <= radius + reach
                near[np.arange(len(part)), part["cell"]] = True
                row, cell = np.nonzero(near)
                copies = parts[cell]
                row, start = np.repeat(row, copies), np.repeat(first[cell], copies)
                other = start + np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                yield part.iloc[row][["id", "members", "vector", "dims"]].assign(
                    own=own[row], low=np.minimum(own[row], other), high=np.maximum(own[row], other))

    def match(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high, _ = key
        rows = rows.sort_values("id", ignore_index=True)
        links = Links(_units(rows["vector"]), rows["members"].to_numpy(), min_cosine)
        sides = [np.flatnonzero(rows["own"] == block) for block in sorted({low, high})]
        if all(len(side) for side in sides):
            trees = [cover_tree(links.vectors, side) for side in sides]
            links.traverse(trees[0], trees[-1])
        found = pd.DataFrame({"id": rows["id"], "links": links.counts, "head": rows["id"].to_numpy()[links.group]})
        return found[found["links"] > 0]

    dealt = settled.withColumn("deal", F.pmod(F.xxhash64("id"), F.lit(1 << 30))).withColumn("dims", F.size("vector"))
    fields = {f.name: f.dataType.simpleString() for f in dealt.schema}
    schema = ", ".join(f"{c} {fields[c]}" for c in ("id", "members", "vector", "dims")) + ", own long, low long, high long"
    return dealt.mapInPandas(meet, schema).groupBy("low", "high", "dims").applyInPandas(match, "id long, links long, head long")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, links, component) per row; rows link at a cosine of ``min_cosine`` or more.

    ``links`` counts the other rows linked directly and ``component`` is the
    smallest id reachable over links. Equal vectors are one class in the search, and
    tasks return counts and one connection per vector, never all pairs.
    Vectors of different lengths never link. A row whose id or vector is null,
    or whose vector is zero or has a null or non-finite component, has no
    links and is its own component. An id that stands twice counts each row.
    """
    narrow = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0), F.lit(False))
    narrow = narrow.withColumn("usable", usable)
    classes = written(narrow.where("usable").groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("members")), "vector-classes")
    found = written(_partial_links(classes, min_cosine), "vector-links")
    components = connected_components(found.select("id", "head"))
    summed = found.groupBy("id").agg(F.sum("links").alias("links"))
    numbered = written(
        classes.join(summed, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
            "vector", (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component")), "vector-groups")
    linked = narrow.where("usable").join(numbered, "vector").select("id", "links", "component")
    return linked.unionByName(narrow.where("NOT usable").select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component")))
