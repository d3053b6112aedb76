"""Insert-if-absent loads and foreign-key checks, both anti joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.sinks.store import written


def missing_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key equals no target key (plain equality).

    A NULL key part never matches, so such rows are always missing; repeats
    within the source are kept. This is ``NOT EXISTS`` decorrelated into a
    left anti join. The target's keys are deduplicated and written first: a key
    repeated in a third of the target then costs one row, and a key that holds
    a third of the source is split over many tasks.
    """
    return source.join(written(target.select(*keys).distinct(), "keys"), list(keys), "left_anti")


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows plus the source rows it lacks, by column name."""
    return target.unionByName(missing_rows(source.select(*target.columns), target, keys))


def orphan_counts(child: DataFrame, parent: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct orphan key values of ``child`` with how many child rows carry each.

    Child keys are counted first, so map-side partial aggregation collapses a
    hot key to one row per task before anything is shuffled; only the
    distinct keys meet the parent in the anti join. A key with any NULL part
    passes the check.
    """
    cols = list(columns)
    counted = child.dropna(how="any", subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("orphan_rows"))
    return counted.join(parent.select(*cols).distinct(), cols, "left_anti")


def orphan_rows(child: DataFrame, parent: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row."""
    cols = list(columns)
    return child.dropna(how="any", subset=cols).join(written(parent.select(*cols).distinct(), "keys"), cols, "left_anti")
