"""Texts within a small edit distance, found with shortened spellings as join keys.

Two texts at most two edits apart become equal once up to two characters are
deleted from each. So every text is listed under all its shortened spellings,
texts that share one are candidates, and their distance is then computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column) -> Column:
    """Hashes of a text and of all spellings with one or two characters (code points) deleted."""
    size = F.length(text)

    def without(i: Column, j: Column) -> Column:
        """The text without its characters ``i`` and ``j``, ``i`` < ``j``; a place past the end deletes nothing."""
        return F.xxhash64(F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1, j - i - 1), F.substr(text, j + 1)))

    # Characters size + 1 and size + 2 stand for no deletion.
    pairs = F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.transform(F.sequence(i + 1, size + 2), lambda j: without(i, j)))
    return F.array_distinct(F.flatten(pairs))


def nearest(texts: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """``texts`` with ``distance`` to the nearest candidates, and ``found``: these candidates' ``stored`` forms, sorted.

    Both tables have ``keys``, which must agree, and ``compared``, the text to compare;
    ``candidates`` also has ``stored``. Without a candidate at most two edits away
    the distance is NULL and the list empty. A text has hundreds of shortened
    spellings, which Spark's size estimate does not see, so the join is told to
    sort and merge: else all of them could be gathered in the driver.
    """
    names = [*keys, "compared"]
    distinct = texts.select(*names).distinct()
    near = (
        distinct.withColumn("_short", F.explode(shortened(F.col("compared"))))
        .join(candidates.select(*keys, F.col("compared").alias("_other"), "stored", F.explode(shortened(F.col("compared"))).alias("_short")).hint("merge"), [*keys, "_short"])
        .withColumn("distance", F.levenshtein("compared", "_other", 2)).where("distance >= 0")
    )
    best = near.groupBy(*names).agg(F.min("distance").alias("distance"), F.collect_set(F.struct("distance", "stored")).alias("_near"))
    found = F.sort_array(F.transform(F.filter("_near", lambda n: n["distance"] == F.col("distance")), lambda n: n["stored"]))
    best = best.select(*names, "distance", found.alias("found"))
    return texts.join(best, names, "left").withColumn("found", F.coalesce("found", F.array().cast("array<string>")))
