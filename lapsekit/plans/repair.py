"""Repairing live approvals and legacy lists that exact comparison would lose."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.predicates import fold
from lapsekit.operators.repair import corrected, with_unknown_parents
from lapsekit.params import RunParams
from lapsekit.plans import migration
from lapsekit.rules import CRITICAL, NEEDS_ATTENTION
from lapsekit.sinks.store import Store, written
from lapsekit.sinks.versions import VersionedTable
from lapsekit.sources.tables import FrameSource, TableSource

STATUSES = (NEEDS_ATTENTION.status, CRITICAL.status, CRITICAL.next_status)
REPAIRED = ("expirystatus", "project", "regbody")


def repaired_submissions(submissions: DataFrame, projects: DataFrame, regbodies: DataFrame) -> DataFrame:
    """Approvals with misspelled codes, boards and statuses corrected.

    ``repairs`` lists column, old and new value of every correction, by column
    name. Repairing the result again changes nothing.
    """
    statuses = submissions.sparkSession.createDataFrame([(s,) for s in STATUSES], "expirystatus string")
    rows = submissions
    for column, valid in zip(REPAIRED, (statuses, projects, regbodies), strict=True):
        rows = corrected(rows, valid, column)
    changes = [
        F.when(~F.col(c).eqNullSafe(F.col(f"{c}_stored")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_stored").alias("old_value"), F.col(c).alias("new_value")))
        for c in REPAIRED
    ]
    return rows.select(*submissions.columns, F.array_compact(F.array(*changes)).alias("repairs"))


def run_repair(spark: SparkSession, submissions: DataFrame, projects: DataFrame, regbodies: DataFrame, store: Store, state: str) -> DataFrame:
    """Write the repaired approvals as a new version, once per ``state`` of the tables, and the log of repairs."""
    versions = VersionedTable(spark, store.table("irb_submissions"))
    rows = versions.read(versions.write_once(repaired_submissions(submissions, projects, regbodies), f"repaired {state}"))
    log = VersionedTable(spark, store.table("repairs"))
    log.write_once(rows.select("submission_id", F.inline("repairs")), f"repaired {state}")
    return rows


# ------------------------------------------------------- legacy lists to load

#: Parent column of each list that children refer to.
PARENTS = {"project": "legacy_projects", "regbody": "regbodies", "emailaddress": "emails"}
#: Parent columns of each list of children.
CHILDREN = {"legacy_projectemails": ("project", "emailaddress"), "projectbodies": ("project", "regbody")}


@dataclass(frozen=True)
class CleanList:
    """A legacy list ready to load: its rows, those set aside with their reasons, and how many were merged."""

    rows: DataFrame
    quarantined: DataFrame
    merged: DataFrame


def clean_parents(rows: DataFrame, column: str) -> CleanList:
    """One row per group of values that match, in its most frequent spelling; NULLs are set aside."""
    spellings = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    groups = written(spellings.groupBy(fold(column).alias("folded")).agg(
        F.min_by(column, F.struct(-F.col("rows"), F.col(column))).alias(column), F.sum("rows").alias("rows")), f"clean-{column}")
    nulls = rows.where(F.col(column).isNull()).withColumn("reasons", F.array(F.lit(f"null_{column}")))
    return CleanList(groups.select(column), nulls, _merged(groups))


def clean_children(rows: DataFrame, parents: dict[str, DataFrame]) -> CleanList:
    """Rows whose parent columns hold the loaded parents' spelling, exact repeats merged.

    A row with a value that matches no parent is set aside; NULLs pass.
    """
    checked = rows
    for column, loaded in parents.items():
        checked = corrected(checked, loaded, column)
    checked = written(with_unknown_parents(checked, parents), "checked-children")
    groups = written(checked.where(F.size("reasons") == 0).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("rows")), "clean-children")
    aside = checked.where(F.size("reasons") > 0).select(*[F.col(f"{c}_stored").alias(c) if c in parents else c for c in rows.columns], "reasons")
    return CleanList(groups.select(*rows.columns), aside, _merged(groups))


def _merged(groups: DataFrame) -> DataFrame:
    return groups.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("long").alias("merged_rows"))


def clean_lists(legacy: TableSource) -> dict[str, CleanList]:
    """Every legacy list of the migration, cleaned so that no foreign key among them is broken."""
    parents = {column: clean_parents(legacy.read(name), column) for column, name in PARENTS.items()}
    lists = {name: parents[column] for column, name in PARENTS.items()}
    return lists | {name: clean_children(legacy.read(name), {c: parents[c].rows for c in columns}) for name, columns in CHILDREN.items()}


def repaired_migration(spark: SparkSession, legacy: TableSource, target: TableSource, root: str, params: RunParams) -> DataFrame:
    """Migrate the cleaned lists under ``root`` and publish the load; per table, what became of its legacy rows.

    The rows set aside are written to ``quarantine/<list>`` of the run, each with its reasons.
    """
    lists = clean_lists(legacy)
    run_id = migration.new_run_id()
    for name, clean in lists.items():
        clean.quarantined.write.parquet(f"{root}/runs/{run_id}/quarantine/{name}")
    result = migration.migrate(spark, FrameSource({name: clean.rows for name, clean in lists.items()}), target, root, params, run_id=run_id)
    loaded = result.summary.select("table_name", F.col("row_count").alias("loaded_rows"))
    counts = None
    for table, (name, _) in migration.SOURCES.items():
        aside = spark.read.parquet(f"{root}/runs/{run_id}/quarantine/{name}").agg(F.count(F.lit(1)).alias("quarantined_rows"))
        source = legacy.read(name).agg(F.count(F.lit(1)).alias("source_rows"))
        one = source.join(lists[name].merged).join(aside).withColumn("table_name", F.lit(table))
        counts = one if counts is None else counts.unionByName(one)
    return counts.join(loaded, "table_name").select("table_name", "source_rows", "loaded_rows", "merged_rows", "quarantined_rows")


# ------------------------------------------------------------- reference SQL

def _folded(column: str) -> str:
    return f"lower(trim({column}, ' '))"


def _repaired(column: str) -> str:
    return (f"CASE WHEN s.{column} IN (SELECT v FROM valid_{column}) THEN s.{column} ELSE coalesce("
            f"(SELECT min(v) FROM valid_{column} WHERE {_folded('v')} = {_folded('s.' + column)} HAVING count(*) = 1), s.{column}) END")


REPAIRED_SUBMISSIONS_SQL = f"""
WITH valid_project AS (SELECT DISTINCT project AS v FROM projects WHERE project IS NOT NULL),
valid_regbody AS (SELECT DISTINCT regbody AS v FROM regbodies WHERE regbody IS NOT NULL),
valid_expirystatus AS (SELECT * FROM (VALUES ('OK'), ('Needs Attention'), ('Critical')) t(v)),
repaired AS (
  SELECT submission_id, {", ".join(f"s.{c} AS old_{c}, {_repaired(c)} AS {c}" for c in REPAIRED)} FROM irb_submissions s
)
SELECT submission_id, project, regbody, expirystatus, list_filter([
  {", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in REPAIRED)}], lambda x: x IS NOT NULL) AS repaired
FROM repaired
"""


def _parent_sql(table: str, source: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, count(*) AS source_rows, count(DISTINCT {_folded(column)}) AS loaded_rows, "
            f"count({column}) - count(DISTINCT {_folded(column)}) AS merged_rows, count(*) - count({column}) AS quarantined_rows FROM {source}")


def _child_sql(table: str, source: str, columns: tuple[str, ...], others: tuple[str, ...]) -> str:
    known = " AND ".join(f"({c} IS NULL OR {_folded(c)} IN (SELECT {_folded(c)} FROM {PARENTS[c]} WHERE {c} IS NOT NULL))" for c in columns)
    values = ", ".join([*[f"{_folded(c)} AS {c}" for c in columns], *others])
    return (f"SELECT '{table}', (SELECT count(*) FROM {source}), count(*), (SELECT count(*) FROM {source} WHERE {known}) - count(*), "
            f"(SELECT count(*) FROM {source}) - (SELECT count(*) FROM {source} WHERE {known}) FROM (SELECT DISTINCT {values} FROM {source} WHERE {known})")


REPAIRED_MIGRATION_SQL = " UNION ALL ".join([
    _parent_sql("projects", "legacy_projects", "project"), _parent_sql("regbodies", "regbodies", "regbody"), _parent_sql("emails", "emails", "emailaddress"),
    _child_sql("projectemails", "legacy_projectemails", ("project", "emailaddress"), ()),
    _child_sql("irb_submissions", "projectbodies", ("project", "regbody"), ("submissiondate", "expirydate", "expirystatus", "needsattentionsent", "criticalsent")),
])
