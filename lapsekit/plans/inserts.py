"""New rows for the live database from the legacy one, without those it would refuse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit import schemas
from lapsekit.operators.anti import missing_rows
from lapsekit.operators.identity import with_identity
from lapsekit.operators.repair import with_unknown_parents
from lapsekit.params import RunParams
from lapsekit.plans import migration
from lapsekit.sinks.store import Store, written
from lapsekit.sources.tables import conform

#: The tables that get new rows, parents first.
LOAD_ORDER = ("projects", "projectemails", "irb_submissions")
LIST_COLUMNS = (
    "project", "emailaddress", "regbody", "regulatory_binder_status", "submission_date", "expiry_date", "expirystatus",
    "needsattentionsent", "criticalsent",
)


@dataclass(frozen=True)
class Inserts:
    """Rows to insert into one table, with all its columns, and the refused ones with their reasons."""

    rows: DataFrame
    refused: DataFrame


def new_rows(tables: Mapping[str, DataFrame], params: RunParams) -> dict[str, Inserts]:
    """What an insert-if-absent load adds to each live table and its foreign keys allow.

    New projects count as parents of new contacts and approvals. NULL parts of
    these pass, and their repeated rows all stay; a project is inserted once.
    """
    codes = missing_rows(migration.map_projects(tables["legacy_projects"]), tables["projects"], ["project"])
    counted = written(codes.groupBy(*codes.columns).agg(F.count(F.lit(1)).alias("times")), "new-projects")
    surplus = counted.where(F.col("project").isNotNull() & (F.col("times") > 1)).withColumns(
        {"times": F.col("times") - 1, "reasons": F.array(F.lit("repeated_project"))})
    nulls = counted.where(F.col("project").isNull()).withColumn("reasons", F.array(F.lit("null_project")))
    found = {"projects": Inserts(counted.where(F.col("project").isNotNull()).select(*codes.columns), surplus.unionByName(nulls))}

    parents = {
        "project": tables["projects"].select("project").union(found["projects"].rows.select("project")),
        "emailaddress": tables["emails"], "regbody": tables["regbodies"],
    }
    contacts = missing_rows(tables["legacy_projectemails"], tables["projectemails"], ["project", "emailaddress"])
    approvals = missing_rows(migration.map_submissions(tables["projectbodies"], params), tables["irb_submissions"], ["project", "regbody"])
    for name, rows, columns in (("projectemails", contacts, ("project", "emailaddress")), ("irb_submissions", approvals, ("project", "regbody"))):
        checked = written(with_unknown_parents(rows, {c: parents[c] for c in columns}), f"new-{name}")
        found[name] = Inserts(checked.where(F.size("reasons") == 0).drop("reasons"), checked.where(F.size("reasons") > 0))
    top = tables["irb_submissions"].agg(F.max("submission_id")).first()[0] or 0
    numbered = conform(with_identity(found["irb_submissions"].rows, "submission_id", start=top + 1), schemas.IRB_SUBMISSIONS)
    found["irb_submissions"] = Inserts(numbered, found["irb_submissions"].refused)
    return found


def run_inserts(spark: SparkSession, tables: Mapping[str, DataFrame], params: RunParams, store: Store) -> dict[str, DataFrame]:
    """Write the rows to insert and, apart from them, the refused ones; return the former by table in load order."""
    found = new_rows(tables, params)
    for name, inserts in found.items():
        inserts.rows.write.mode("overwrite").parquet(store.table(f"inserts/{name}"))
        inserts.refused.write.mode("overwrite").parquet(store.table(f"refused/{name}"))
    return {name: spark.read.parquet(store.table(f"inserts/{name}")) for name in LOAD_ORDER}


def insert_list(inserts: Mapping[str, DataFrame]) -> DataFrame:
    """All rows to insert as one list, in the columns that tell them apart."""
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(order).alias("load_order"), F.lit(name).alias("table_name"),
                    *[(F.col(c) if c in rows.columns else F.lit(None).cast(_TYPES[c])).alias(c) for c in LIST_COLUMNS])
        for order, (name, rows) in enumerate(inserts.items(), 1)
    ])


_TYPES = {f.name: f.dataType for name in LOAD_ORDER for f in schemas.TABLES[name].fields}


def writeback(changes: DataFrame, inserts: Mapping[str, DataFrame]) -> DataFrame:
    """Keyed updates and inserts for the operational database, in one list.

    An update sets one column of one record; an insert carries the whole new
    row as JSON. Inserts apply in ``load_order``, so that parents come first.
    """
    updates = changes.select(F.lit("update").alias("operation"), F.lit(0).alias("load_order"), "table_name", "record_id", "column_name", "old_value", "new_value")
    added = [
        rows.select(F.lit("insert").alias("operation"), F.lit(order).alias("load_order"), F.lit(name).alias("table_name"),
                    F.to_json(F.struct(*rows.columns)).alias("new_row"))
        for order, (name, rows) in enumerate(inserts.items(), 1)
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [updates, *added])


LEGACY_INSERT_LIST_SQL = """
WITH new_projects AS (SELECT DISTINCT project FROM legacy_projects WHERE project IS NOT NULL AND project NOT IN (SELECT project FROM projects)),
parents AS (SELECT project FROM projects UNION ALL SELECT project FROM new_projects)
SELECT 1 AS load_order, 'projects' AS table_name, project, NULL::VARCHAR AS emailaddress, NULL::VARCHAR AS regbody,
  'Does not Exist' AS regulatory_binder_status, NULL::DATE AS submission_date, NULL::DATE AS expiry_date, NULL::VARCHAR AS expirystatus,
  NULL::INTEGER AS needsattentionsent, NULL::INTEGER AS criticalsent FROM new_projects
UNION ALL
SELECT 2, 'projectemails', l.project, l.emailaddress, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM legacy_projectemails l
WHERE NOT EXISTS (SELECT 1 FROM projectemails p WHERE p.project = l.project AND p.emailaddress = l.emailaddress)
  AND (l.project IS NULL OR l.project IN (SELECT project FROM parents)) AND (l.emailaddress IS NULL OR l.emailaddress IN (SELECT emailaddress FROM emails))
UNION ALL
SELECT 3, 'irb_submissions', b.project, NULL, b.regbody, NULL, b.submissiondate, b.expirydate, b.expirystatus, b.needsattentionsent, b.criticalsent FROM projectbodies b
WHERE NOT EXISTS (SELECT 1 FROM irb_submissions s WHERE s.project = b.project AND s.regbody = b.regbody)
  AND (b.project IS NULL OR b.project IN (SELECT project FROM parents)) AND (b.regbody IS NULL OR b.regbody IN (SELECT regbody FROM regbodies))
"""
