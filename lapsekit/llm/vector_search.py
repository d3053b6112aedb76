"""Exact top-k search by inner product over vector-approximation files.

Every vector gets a short approximation of one byte a component. All queries
scan the approximations, which bound every score from below and above. Whole
vectors are read only in the blocks that can still hold one of a query's best,
in the order of their upper bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.tables import written

#: Vectors, and queries, that meet in one task.
BLOCK = 16_384
#: Queries whose bounds are held at once.
_AT_ONCE = 256

#: The ten best matches of every hundredth vector, by brute force.
TOP_MATCHES_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
    FROM usable q JOIN usable c ON q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def score_bounds(queries: np.ndarray, cells: np.ndarray, lows: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lower, upper): what each query's inner product with each approximated vector lies between."""
    dims = queries.shape[1]
    middle = (queries.astype(np.float32) @ cells.astype(np.float32).T) * widths
    middle += np.outer(queries.sum(axis=1, dtype=float), lows + 128 * widths)
    # Half a cell per component, and room for the rounding of 32-bit and 64-bit sums.
    slack = np.outer(np.abs(queries).sum(axis=1, dtype=float), widths * (0.5 + (dims + 2) / 2**16) + 1e-12 * np.abs(lows)) + 1
    return middle - slack, middle + slack


def best_of_block(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, upper: np.ndarray, least: float, k: int) -> np.ndarray:
    """(-score, id) of the ``k`` best vectors, ties to the smaller id; those that can't reach ``least`` may be missing.

    Vectors are read in the order of their upper bounds until no unread one
    can reach the k-th score.
    """
    near = np.flatnonzero(upper >= least)
    near = near[np.argsort(-upper[near], kind="stable")]
    best = np.empty((0, 2), np.int64)
    for start in range(0, len(near), 256):
        if len(best) == k and upper[near[start]] < -best[-1, 0]:
            break
        read = near[start : start + 256]
        best = np.concatenate([best, np.stack([-(vectors[read] @ query), ids[read]], axis=1)])
        best = best[np.lexsort((best[:, 1], best[:, 0]))][:k]
    return best


def _parts(queries: pd.DataFrame, block: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """(queries, their vectors, lower, upper) for a few queries at a time; a query's own id has no bounds."""
    if len(queries) and len(block):
        cells, lows, widths, ids = np.stack(block["cells"]), block["low"].to_numpy(), block["width"].to_numpy(), block["vec_id"].to_numpy()
        for at in range(0, len(queries), _AT_ONCE):
            part = queries.iloc[at : at + _AT_ONCE]
            vectors = np.stack(part["vector"])
            lower, upper = score_bounds(vectors, cells, lows, widths)
            own = part["query_id"].to_numpy()[:, None] == ids
            lower[own] = upper[own] = -np.inf
            yield part, vectors, lower, upper


def approximated(vectors: DataFrame) -> DataFrame:
    """Add ``low``, ``width`` and ``cells``: each component's cell among 256 between the vector's least and greatest."""
    low, high = (F.coalesce(f("vector").cast("double"), F.lit(0.0)) for f in (F.array_min, F.array_max))
    ranged = vectors.select("*", low.alias("low"), F.greatest((high - low) / 255, F.lit(1e-9)).alias("width"))
    cell = F.transform("vector", lambda x: (F.rint((x.cast("double") - F.col("low")) / F.col("width")) - 128).cast("tinyint"))
    return ranged.withColumn("cells", cell)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest integer inner products.

    Both tables have ``vec_id`` and ``vector``, an array of longs. Vectors
    meet those of their own length only, and a vector is no match for the
    query of the same id; rows with a null id or vector, or a null in it, take
    no part. Queries that share an id share their ``k`` matches. Scores must
    fit a long.

    Blocks of queries first meet blocks of approximations. The k-th highest
    lower bound of a query, over all blocks, is a score that its matches reach.
    Only blocks with an upper bound that high are then searched for the query,
    so whole vectors are shuffled once, not once for every block of queries.
    """

    def usable(df: DataFrame) -> DataFrame:
        kept = df.where(F.col("vec_id").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
        return kept.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.size("vector").alias("dims"), F.monotonically_increasing_id().alias("row"))

    def dealt(rows: Column | str, parts: Column) -> Column:
        return F.pmod(F.xxhash64(rows), parts).cast("int")

    def numbers(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    vectors = written(approximated(usable(vectors)), "vectors")
    queries = written(usable(queries).withColumnRenamed("vec_id", "query_id"), "queries")
    blocks = F.lit(max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(vectors.count() / BLOCK)))
    query_blocks = F.lit(max(1, math.ceil(queries.count() / BLOCK)))
    vectors = vectors.withColumn("block", dealt("row", blocks))

    def scan(theirs: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for part, _, lower, upper in _parts(theirs, block):
            kept = np.partition(lower, -k, axis=1)[:, -k:] if lower.shape[1] > k else lower
            found.append(pd.DataFrame({
                "query_id": part["query_id"], "dims": part["dims"], "block": block["block"].iloc[0], "lower": list(kept), "upper": upper.max(axis=1)}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "dims", "block", "lower", "upper"])

    keys = ["dims", "query_block", "block"]
    bounds = written(
        queries.select("*", dealt("row", query_blocks).alias("query_block"), numbers(blocks).alias("block")).groupBy(*keys)
        .cogroup(vectors.select("vec_id", "dims", "low", "width", "cells", "block", numbers(query_blocks).alias("query_block")).groupBy(*keys))
        .applyInPandas(scan, "query_id long, dims int, block int, lower array<double>, upper double"), "bounds")

    highest = Window.partitionBy("query_id").orderBy(F.desc("lower"))
    reached = (
        bounds.select("query_id", F.explode("lower").alias("lower")).withColumn("at", F.row_number().over(highest))
        .where(F.col("at") == k).select("query_id", F.col("lower").alias("least"))
    )
    hopeful = (
        bounds.join(reached, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        .where((F.col("upper") >= F.col("least")) & (F.col("upper") > float("-inf"))).select("query_id", "dims", "block", "least").distinct()
    )
    asked = written(hopeful.join(queries, ["query_id", "dims"]), "asked")
    # A vector that is near to very many queries brings them all to its block.
    sizes = asked.groupBy("dims", "block").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))

    def match(theirs: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(theirs) and len(block):
            whole, ids = np.stack(block["vector"]), block["vec_id"].to_numpy()
            for part, queried, _, upper in _parts(theirs, block):
                for query_id, query, least, highest in zip(part["query_id"], queried, part["least"], upper, strict=True):
                    near = best_of_block(query, whole, ids, highest, max(least, np.finfo(float).min), k)
                    rows += [(query_id, vec_id, -score) for score, vec_id in near.tolist()]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ["dims", "block", "part"]
    candidates = (
        asked.join(sizes, ["dims", "block"]).withColumn("part", dealt("row", F.col("parts"))).drop("parts").groupBy(*keys)
        .cogroup(vectors.join(sizes, ["dims", "block"]).withColumn("part", numbers(F.col("parts"))).drop("parts").groupBy(*keys))
        .applyInPandas(match, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
