"""Reload the new schema from the legacy one and publish only a clean load.

Every target table gets one disposition: kept as is, emptied (schema kept)
or reloaded from its legacy list with an insert-if-absent load. The load is
written under a new run folder; all fifteen foreign keys are checked on what
was written, and the run's manifest is written last and only when no key has
orphans. Readers take the newest run with a manifest, so a failed or
interrupted load leaves the previous run current, and a restart simply
starts a fresh run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit import schemas
from lapsekit.operators.anti import insert_missing, missing_rows
from lapsekit.operators.identity import with_identity
from lapsekit.operators.mapping import Literal, map_fields, with_defaults
from lapsekit.params import RunParams
from lapsekit.plans.contacts import folded_variants
from lapsekit.plans.integrity import SCHEMA_KEYS, ForeignKey, integrity_report
from lapsekit.sinks.store import try_read
from lapsekit.sources.tables import TableSource, conform, empty_table

KEEP = ("tblUsers", "tblNaviTabs", "tblTopTabs", "expirystatus", "document_categories")
EMPTY = (
    "sample_tracking", "mta_tracking", "mta_institutions", "sample_types", "informed_consents",
    "project_documents", "monitoring", "training", "sae", "investigators", "investigator_documents",
    "students", "student_documents", "audit_log", "tblAccessLog",
)
RELOAD = ("projects", "regbodies", "emails", "projectemails", "irb_submissions")

# Legacy table feeding each reloaded table, and the key the insert skips on.
SOURCES = {
    "projects": ("legacy_projects", ("project",)),
    "regbodies": ("regbodies", ("regbody",)),
    "emails": ("emails", ("emailaddress",)),
    "projectemails": ("legacy_projectemails", ("project", "emailaddress")),
    "irb_submissions": ("projectbodies", ("project", "regbody")),
}


def map_projects(legacy_projects: DataFrame) -> DataFrame:
    """Legacy projects with the binder status of a project new to the site."""
    return map_fields(legacy_projects, {"project": "project", "regulatory_binder_status": Literal("Does not Exist")})


def map_submissions(projectbodies: DataFrame, params: RunParams) -> DataFrame:
    """Legacy approval rows in the new approvals layout, without an identity yet.

    New fields get their defaults: board number ``UNKNOWN``, type
    ``Initial``, no protocol or approval date, the loading user, and the
    run time as creation and modification time.
    """
    mapped = map_fields(projectbodies, {
        "project": "project",
        "regbody": "regbody",
        "irb_number": Literal("UNKNOWN"),
        "submission_type": Literal("Initial"),
        "protocol_version": Literal(None, "string"),
        "protocol_version_date": Literal(None, "date"),
        "submission_date": "submissiondate",
        "approval_date": Literal(None, "date"),
        "expiry_date": "expirydate",
        "expirystatus": "expirystatus",
        "needsattentionsent": F.col("needsattentionsent").cast("int"),
        "criticalsent": F.col("criticalsent").cast("int"),
        "created_by": Literal(params.user),
    })
    return with_defaults(mapped, {"created_at": params.run_ts, "modified_at": params.run_ts})


def load_submissions(target: DataFrame, projectbodies: DataFrame, params: RunParams) -> DataFrame:
    """Insert-if-absent of mapped legacy approvals into ``target``.

    Legacy rows whose (project, regbody) the target lacks (a NULL part never
    matches) are added with ids above every existing id, numbered densely.
    """
    mapped = map_submissions(projectbodies, params)
    new = missing_rows(mapped, target, ["project", "regbody"])
    top = target.agg(F.max("submission_id").alias("m")).first()["m"] or 0
    numbered = with_identity(new, "submission_id", start=int(top) + 1)
    return target.unionByName(conform(numbered, schemas.IRB_SUBMISSIONS))


def migrate_submissions(projectbodies: DataFrame, params: RunParams) -> DataFrame:
    """Legacy approvals mapped into the emptied approvals table with ids 1..N."""
    numbered = with_identity(map_submissions(projectbodies, params), "submission_id", start=1)
    return conform(numbered, schemas.IRB_SUBMISSIONS)


def reload_table(name: str, legacy: Mapping[str, DataFrame], target: DataFrame, params: RunParams) -> DataFrame:
    """One reloaded table: the (emptied) target plus the legacy rows it lacks."""
    source_name, keys = SOURCES[name]
    src = legacy[source_name]
    if name == "irb_submissions":
        return load_submissions(target, src, params)
    if name == "projects":
        src = map_projects(src)
    return insert_missing(target, src.select(*target.columns), keys)


def new_run_id() -> str:
    """A run id that sorts by start time: UTC timestamp, then a random suffix."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class MigrationResult:
    run_id: str
    run_path: str
    report: DataFrame
    summary: DataFrame
    published: bool


def apply_dispositions(
    spark: SparkSession, target: TableSource, plan: Mapping[str, str], reloaded: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Each target table after its disposition: ``keep``, ``empty`` or ``reload``.

    Kept tables pass through with every stored column, emptied ones keep
    their columns and lose their rows, reloaded ones come from ``reloaded``.
    A table to keep that the site does not have yet is left out; one to
    empty is created.
    """
    out: dict[str, DataFrame] = {}
    for name, disposition in plan.items():
        if disposition == "keep":
            if target.exists(name):
                out[name] = target.stored(name)
        elif disposition == "empty":
            columns = target.stored(name).schema if target.exists(name) else schemas.TABLES.get(name, schemas.ID_ONLY)
            out[name] = empty_table(spark, columns)
        elif disposition == "reload":
            out[name] = reloaded[name]
        else:
            raise ValueError(f"unknown disposition {disposition!r} for {name}")
    return out


DISPOSITIONS = {**{n: "keep" for n in KEEP}, **{n: "empty" for n in EMPTY}, **{n: "reload" for n in RELOAD}}


def plan_tables(
    spark: SparkSession, legacy: TableSource, target: TableSource, params: RunParams, identities: bool = True,
) -> dict[str, DataFrame]:
    """Every target table after its disposition.

    With ``identities`` off, reloaded approvals keep a NULL id: enough for
    checking keys, and it skips numbering the rows.
    """
    legacy_tables = {src: legacy.read(src) for src, _ in SOURCES.values()}
    reloaded = {}
    for name in RELOAD:
        emptied = empty_table(spark, schemas.TABLES[name])
        if name == "irb_submissions" and not identities:
            mapped = map_submissions(legacy_tables["projectbodies"], params)
            reloaded[name] = conform(missing_rows(mapped, emptied, ["project", "regbody"]), schemas.IRB_SUBMISSIONS)
        else:
            reloaded[name] = reload_table(name, legacy_tables, emptied, params)
    return apply_dispositions(spark, target, DISPOSITIONS, reloaded)


def migrate(
    spark: SparkSession, legacy: TableSource, target: TableSource, root: str, params: RunParams,
    keys: tuple[ForeignKey, ...] = SCHEMA_KEYS, run_id: str | None = None,
) -> MigrationResult:
    """Run one migration under ``root``; publish it only when every key is clean."""
    run_id = run_id or new_run_id()
    run_path = f"{root}/runs/{run_id}"
    planned = plan_tables(spark, legacy, target, params)

    def write(item):
        name, df = item
        path = f"{run_path}/{name}"
        df.write.mode("overwrite").parquet(path)
        return name, spark.read.schema(df.schema).parquet(path)

    # The tables are independent plans: submit their writes as concurrent
    # Spark jobs so small and empty tables do not queue behind large ones.
    with ThreadPoolExecutor(max_workers=8) as pool:
        written = dict(pool.map(write, planned.items()))
    report = integrity_report(spark, written, keys)
    report.write.mode("overwrite").parquet(f"{run_path}/_integrity_report")
    report = spark.read.parquet(f"{run_path}/_integrity_report")
    broken = report.where(F.col("orphan_rows") > 0).limit(1).count() > 0
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = dict(zip(written, pool.map(lambda df: df.count(), written.values())))
    manifest = spark.createDataFrame([(run_id, n, f"{run_path}/{n}", counts[n]) for n in written], schemas.MANIFEST)
    if not broken:
        manifest.coalesce(1).write.mode("append").parquet(f"{root}/manifest")
    summary = manifest.where(F.col("table_name").isin(*RELOAD)).select("table_name", "row_count", F.lit(not broken).alias("published"))
    return MigrationResult(run_id, run_path, report, summary, not broken)


def current_run(spark: SparkSession, root: str) -> str | None:
    """Id of the newest published run, or ``None`` when none was published."""
    m = try_read(spark, f"{root}/manifest", schemas.MANIFEST)
    if m is None:
        return None
    row = m.agg(F.max("run_id").alias("r")).first()
    return row["r"] if row else None


def migrated_snapshot(spark: SparkSession, legacy: TableSource, params: RunParams) -> dict[str, DataFrame]:
    """The new schema as the migration would leave it (approval ids left out), without writing it."""
    return plan_tables(spark, legacy, legacy, params, identities=False)


# ------------------------------------------------------------ legacy reports

def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows beyond the first of each exact repeat, and repeated groups."""
    parts = []
    for name, df in tables.items():
        g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            g.agg(
                F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_rows"),
                F.count_if(F.col("_n") > 1).cast("long").alias("repeated_groups"),
            ).select(F.lit(name).alias("table_name"), "extra_rows", "repeated_groups")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconciliation(projectbodies: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per (project, regbody) on either side: row counts and latest expiry on each."""
    keys = ["project", "regbody"]
    nn = F.col("project").isNotNull() & F.col("regbody").isNotNull()
    legacy = projectbodies.where(nn).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("legacy_rows"), F.max("expirydate").alias("legacy_max_expiry")
    )
    current = submissions.where(nn).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("current_rows"), F.max("expiry_date").alias("current_max_expiry")
    )
    return legacy.join(current, keys, "full_outer").select(
        *keys,
        F.coalesce("legacy_rows", F.lit(0)).cast("long").alias("legacy_rows"),
        F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows"),
        "legacy_max_expiry", "current_max_expiry",
    )


def key_collisions(legacy_projects: DataFrame) -> DataFrame:
    """Legacy project codes that differ only in case or outer spaces."""
    return folded_variants(legacy_projects, "project")


def snapshot(spark: SparkSession, source: TableSource, names, root: str) -> DataFrame:
    """Copy tables from ``source`` into ``root`` as typed Parquet snapshots.

    Each table is read with its declared schema (in parallel key ranges for
    a JDBC source) and written as is; returns per table the rows written.
    """
    rows = []
    for name in names:
        path = f"{root}/{name}"
        source.read(name).write.mode("overwrite").parquet(path)
        rows.append((name, path))
    parts = [
        spark.read.schema(schemas.TABLES[n]).parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count", F.lit(p).alias("path")
        )
        for n, p in rows
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- reference SQL

LEGACY_PROJECTS_MISSING_SQL = """
SELECT project FROM legacy_projects l WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.project = l.project)
"""

LEGACY_CONTACTS_MISSING_SQL = """
SELECT project, emailaddress FROM legacy_projectemails l WHERE NOT EXISTS (
  SELECT 1 FROM projectemails p WHERE p.project = l.project AND p.emailaddress = l.emailaddress)
"""

LEGACY_APPROVALS_MISSING_SQL = """
SELECT project, regbody, submissiondate, expirydate, expirystatus, needsattentionsent, criticalsent
FROM projectbodies l WHERE NOT EXISTS (
  SELECT 1 FROM irb_submissions s WHERE s.project = l.project AND s.regbody = l.regbody)
"""

INSERT_MISSING_PROJECTS_SQL = """
SELECT project, regulatory_binder_status FROM projects
UNION ALL
SELECT project, 'Does not Exist' FROM legacy_projects l WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.project = l.project)
"""

INSERT_MISSING_CONTACTS_SQL = """
SELECT project, emailaddress FROM projectemails
UNION ALL
SELECT project, emailaddress FROM legacy_projectemails l WHERE NOT EXISTS (
  SELECT 1 FROM projectemails p WHERE p.project = l.project AND p.emailaddress = l.emailaddress)
"""

MIGRATE_PROJECTS_SQL = "SELECT project, 'Does not Exist' AS regulatory_binder_status FROM legacy_projects"

MIGRATE_PROJECTEMAILS_SQL = "SELECT project, emailaddress FROM legacy_projectemails"

MIGRATION_RECONCILIATION_SQL = """
WITH l AS (SELECT project, regbody, count(*) AS n, max(expirydate) AS m FROM projectbodies
           WHERE project IS NOT NULL AND regbody IS NOT NULL GROUP BY project, regbody),
c AS (SELECT project, regbody, count(*) AS n, max(expiry_date) AS m FROM irb_submissions
      WHERE project IS NOT NULL AND regbody IS NOT NULL GROUP BY project, regbody)
SELECT coalesce(l.project, c.project) AS project, coalesce(l.regbody, c.regbody) AS regbody,
       CAST(coalesce(l.n, 0) AS BIGINT) AS legacy_rows, CAST(coalesce(c.n, 0) AS BIGINT) AS current_rows,
       l.m AS legacy_max_expiry, c.m AS current_max_expiry
FROM l FULL OUTER JOIN c ON l.project = c.project AND l.regbody = c.regbody
"""

LEGACY_DUPLICATE_ROWS_SQL = """
WITH b AS (SELECT count(*) AS n FROM legacy_projectemails GROUP BY project, emailaddress),
c AS (SELECT count(*) AS n FROM projectbodies
      GROUP BY project, regbody, submissiondate, expirydate, expirystatus, needsattentionsent, criticalsent)
SELECT 'legacy_projects' AS table_name, CAST(sum(n - 1) AS BIGINT) AS extra_rows, CAST(count_if(n > 1) AS BIGINT) AS repeated_groups FROM (SELECT project, count(*) AS n FROM legacy_projects GROUP BY project) t
UNION ALL
SELECT 'legacy_projectemails', CAST(sum(n - 1) AS BIGINT), CAST(count_if(n > 1) AS BIGINT) FROM b
UNION ALL
SELECT 'projectbodies', CAST(sum(n - 1) AS BIGINT), CAST(count_if(n > 1) AS BIGINT) FROM c
"""

LEGACY_KEY_COLLISIONS_SQL = """
WITH f AS (SELECT project, lower(trim(project, ' ')) AS folded FROM legacy_projects WHERE project IS NOT NULL)
SELECT folded, list(DISTINCT project ORDER BY project) AS variants, CAST(count(*) AS BIGINT) AS row_count
FROM f GROUP BY folded HAVING count(DISTINCT project) >= 2
"""

LEGACY_MIGRATION_SQL = """
WITH counts AS (
  SELECT 'projects' AS table_name, (SELECT count(*) FROM legacy_projects) AS row_count
  UNION ALL SELECT 'regbodies', (SELECT count(*) FROM regbodies)
  UNION ALL SELECT 'emails', (SELECT count(*) FROM emails)
  UNION ALL SELECT 'projectemails', (SELECT count(*) FROM legacy_projectemails)
  UNION ALL SELECT 'irb_submissions', (SELECT count(*) FROM projectbodies)
), orphans AS (
  SELECT (SELECT count(*) FROM projectbodies c WHERE c.project IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM legacy_projects p WHERE p.project = c.project))
       + (SELECT count(*) FROM projectbodies c WHERE c.regbody IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM regbodies p WHERE p.regbody = c.regbody))
       + (SELECT count(*) FROM legacy_projectemails c WHERE c.project IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM legacy_projects p WHERE p.project = c.project))
       + (SELECT count(*) FROM legacy_projectemails c WHERE c.emailaddress IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM emails p WHERE p.emailaddress = c.emailaddress)) AS n
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, (SELECT n = 0 FROM orphans) AS published FROM counts
"""
