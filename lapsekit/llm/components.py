"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.tables import written


def _large_star(links: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("_least"))
    return (
        both.where("other > node").join(least.hint("merge"), "node")
        .select(F.col("other").alias("high"), F.least("_least", "node").alias("low")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("_least"))
    moved = links.join(least.hint("merge"), "high").where("low > _least").select(F.col("low").alias("high"), F.col("_least").alias("low"))
    return moved.union(least.select("high", F.col("_least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; component = smallest node reachable.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node to itself do not matter. Each round writes its links to
    shared storage, and the rounds grow with the logarithm of the longest
    chain. A node's neighbours are never gathered in one row, and the joins sort
    and merge, so that no links are gathered in the driver: links of a large
    component take far more memory than their files suggest to Spark.
    """
    a, b = links.columns
    links = written(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())

    seen = state(links)
    while seen[0]:
        links = written(_small_star(_large_star(links)), "links")
        now = state(links)
        if now == seen:
            break
        seen = now
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(links.select("low", "low").distinct())
