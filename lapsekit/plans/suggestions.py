"""Suggested parents for values that break a foreign key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.predicates import fold
from lapsekit.operators.anti import orphan_counts
from lapsekit.operators.similar import nearest
from lapsekit.plans.integrity import CURRENT_KEYS, ForeignKey

KEYS = tuple(key for key in CURRENT_KEYS if len(key.columns) == 1)


def suggested_parents(tables: Mapping[str, DataFrame], keys: Sequence[ForeignKey] = KEYS) -> DataFrame:
    """Per key and distinct orphan value: the nearest parent values at most two edits away.

    Case and surrounding spaces do not count as edits. Only distinct orphan
    values take part, however many rows carry them.
    """
    orphans = reduce(DataFrame.unionByName, [
        orphan_counts(tables[k.child], tables[k.parent], k.columns).select(
            F.lit(k.child).alias("child_table"), F.lit(k.key_columns).alias("key_column"), F.col(k.key_columns).alias("key_value"),
            F.lit(k.parent).alias("parent"), fold(k.key_columns).alias("compared"))
        for k in keys
    ])
    parents = reduce(DataFrame.unionByName, [
        tables[parent].select(F.lit(parent).alias("parent"), F.col(column).alias("stored"), fold(column).alias("compared")).dropna().distinct()
        for parent, column in sorted({(k.parent, k.key_columns) for k in keys})
    ])
    return nearest(orphans, parents, ["parent"]).select("child_table", "key_column", "key_value", "distance", F.col("found").alias("suggestions"))


def _pairs_sql(key: ForeignKey) -> str:
    c, fold_sql = key.key_columns, "lower(trim({}, ' '))"
    return f"""
  SELECT '{key.child}' AS child_table, '{c}' AS key_column, o.{c} AS key_value, p.{c} AS parent,
         levenshtein({fold_sql.format(f"o.{c}")}, {fold_sql.format(f"p.{c}")}) AS distance
  FROM (SELECT DISTINCT {c} FROM {key.child} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {key.parent} WHERE {c} IS NOT NULL)) o
  CROSS JOIN (SELECT DISTINCT {c} FROM {key.parent} WHERE {c} IS NOT NULL) p"""


ORPHAN_KEY_SUGGESTIONS_SQL = f"""
WITH pairs AS ({" UNION ALL ".join(map(_pairs_sql, KEYS))}),
nearest AS (SELECT *, min(distance) OVER (PARTITION BY child_table, key_column, key_value) AS least FROM pairs)
SELECT child_table, key_column, key_value, CASE WHEN least <= 2 THEN CAST(least AS INTEGER) END AS distance,
       coalesce(list(parent ORDER BY parent) FILTER (WHERE distance = least AND least <= 2), []) AS suggestions
FROM nearest GROUP BY child_table, key_column, key_value, least
"""
