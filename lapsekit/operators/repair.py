"""Correcting values that differ from a valid one only in case or surrounding spaces.

Corrections are found for the distinct values and written as a small table of
old and new values, so the rows themselves are joined once, and a value that
holds many of them does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.predicates import fold
from lapsekit.sinks.store import written


def corrections(rows: DataFrame, valid: DataFrame, column: str) -> DataFrame:
    """(old, new) for every distinct value of ``column`` that is not valid but matches exactly one valid value."""
    allowed = valid.select(F.col(column).alias("new")).where("new IS NOT NULL").distinct()
    matches = allowed.groupBy(fold("new").alias("folded")).agg(F.min("new").alias("new"), F.count(F.lit(1)).alias("n")).where("n = 1")
    stored = rows.select(F.col(column).alias("old")).where("old IS NOT NULL").distinct()
    wrong = stored.join(allowed, stored["old"] == allowed["new"], "left_anti")
    return written(wrong.join(matches, fold("old") == F.col("folded")).select("old", "new"), f"corrections-{column}")


def corrected(rows: DataFrame, valid: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``column`` corrected; ``<column>_stored`` keeps the value as it was.

    NULLs, valid values and values that match none or several valid ones stay.
    """
    found = corrections(rows, valid, column).withColumnsRenamed({"old": f"{column}_stored", "new": "_new"})
    joined = rows.withColumnRenamed(column, f"{column}_stored").join(found, f"{column}_stored", "left")
    return joined.withColumn(column, F.coalesce("_new", f"{column}_stored")).drop("_new")


def with_unknown_parents(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with ``reasons``: ``unknown_<column>`` for each non-NULL value that equals none of its parent's."""
    checked = rows
    for column, valid in parents.items():
        known = rows.select(column).distinct().join(valid.select(column).distinct(), column, "left_semi")
        checked = checked.join(written(known.withColumn(f"_known_{column}", F.lit(True)), f"known-{column}"), column, "left")
    unknown = [F.when(F.col(c).isNotNull() & F.col(f"_known_{c}").isNull(), F.lit(f"unknown_{c}")) for c in parents]
    return checked.select(*rows.columns, F.array_compact(F.array(*unknown)).alias("reasons"))
