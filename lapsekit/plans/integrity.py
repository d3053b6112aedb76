"""Foreign-key checks: every broken key reported at once, with its orphan values.

A key with any NULL part passes, as a database foreign key does. Keys are
counted per distinct value before the anti join, so a value carried by a
third of the child rows costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit import schemas
from lapsekit.operators.anti import orphan_counts
from lapsekit.sources.tables import conform


@dataclass(frozen=True)
class ForeignKey:
    """Child columns referencing the same-named columns of the parent."""

    child: str
    columns: tuple[str, ...]
    parent: str

    @property
    def key_columns(self) -> str:
        return ",".join(self.columns)


# The keys among the live tables that carry data.
CURRENT_KEYS = (
    ForeignKey("irb_submissions", ("project",), "projects"),
    ForeignKey("irb_submissions", ("regbody",), "regbodies"),
    ForeignKey("projectemails", ("project",), "projects"),
    ForeignKey("projectemails", ("emailaddress",), "emails"),
    ForeignKey("mta_tracking", ("project",), "projects"),
    ForeignKey("mta_tracking", ("regbody",), "regbodies"),
    ForeignKey("sample_tracking", ("project", "mta_institution"), "mta_tracking"),
)

# The fifteen keys of the new schema.
SCHEMA_KEYS = (
    ForeignKey("sample_tracking", ("project", "mta_institution"), "mta_tracking"),
    ForeignKey("sample_tracking", ("sample_type",), "sample_types"),
    ForeignKey("mta_tracking", ("mta_institution",), "mta_institutions"),
    ForeignKey("mta_tracking", ("project",), "projects"),
    ForeignKey("mta_tracking", ("regbody",), "regbodies"),
    ForeignKey("informed_consents", ("project",), "projects"),
    ForeignKey("informed_consents", ("regbody",), "regbodies"),
    ForeignKey("irb_submissions", ("project",), "projects"),
    ForeignKey("irb_submissions", ("regbody",), "regbodies"),
    ForeignKey("project_documents", ("project",), "projects"),
    ForeignKey("projectemails", ("project",), "projects"),
    ForeignKey("projectemails", ("emailaddress",), "emails"),
    ForeignKey("monitoring", ("project",), "projects"),
    ForeignKey("training", ("project",), "projects"),
    ForeignKey("sae", ("project",), "projects"),
)


def integrity_report(spark: SparkSession, tables: Mapping[str, DataFrame], keys: Sequence[ForeignKey]) -> DataFrame:
    """One row per key: orphan child rows, zero for a clean key."""
    parts = []
    for fk in keys:
        counts = orphan_counts(tables[fk.child], tables[fk.parent], fk.columns)
        parts.append(
            counts.agg(F.coalesce(F.sum("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows")).select(
                F.lit(fk.child).alias("child_table"), F.lit(fk.parent).alias("parent_table"),
                F.lit(fk.key_columns).alias("key_columns"), "orphan_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, schemas.INTEGRITY_REPORT)


def orphan_keys(tables: Mapping[str, DataFrame], keys: Sequence[ForeignKey]) -> DataFrame:
    """One row per key and distinct orphan value, with the child rows carrying it."""
    parts = []
    for fk in keys:
        counts = orphan_counts(tables[fk.child], tables[fk.parent], fk.columns)
        parts.append(
            counts.select(
                F.lit(fk.child).alias("child_table"), F.lit(fk.key_columns).alias("key_columns"),
                F.array(*[F.col(c).cast("string") for c in fk.columns]).alias("key_value"),
                F.col("orphan_rows").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- reference SQL

def _report_sql(keys: Sequence[ForeignKey], names: Mapping[str, str]) -> str:
    parts = []
    for fk in keys:
        child, parent = names.get(fk.child, fk.child), names.get(fk.parent, fk.parent)
        nn = " AND ".join(f"c.{c} IS NOT NULL" for c in fk.columns)
        eq = " AND ".join(f"p.{c} = c.{c}" for c in fk.columns)
        parts.append(
            f"SELECT '{fk.child}' AS child_table, '{fk.parent}' AS parent_table, '{fk.key_columns}' AS key_columns, "
            f"CAST(count(*) AS BIGINT) AS orphan_rows FROM {child} c WHERE {nn} "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {eq})"
        )
    return "\nUNION ALL\n".join(parts)


def _orphan_keys_sql(keys: Sequence[ForeignKey]) -> str:
    parts = []
    for fk in keys:
        nn = " AND ".join(f"c.{c} IS NOT NULL" for c in fk.columns)
        eq = " AND ".join(f"p.{c} = c.{c}" for c in fk.columns)
        value = "[" + ", ".join(f"CAST(c.{c} AS VARCHAR)" for c in fk.columns) + "]"
        parts.append(
            f"SELECT '{fk.child}' AS child_table, '{fk.key_columns}' AS key_columns, {value} AS key_value, "
            f"CAST(count(*) AS BIGINT) AS orphan_rows FROM {fk.child} c WHERE {nn} "
            f"AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE {eq}) GROUP BY {', '.join('c.' + c for c in fk.columns)}"
        )
    return "\nUNION ALL\n".join(parts)


FK_INTEGRITY_REPORT_SQL = _report_sql(CURRENT_KEYS, {})
FK_ORPHAN_KEYS_SQL = _orphan_keys_sql(CURRENT_KEYS)

SAMPLE_TRANSFER_ORPHANS_SQL = """
SELECT sample_id, project, mta_institution FROM sample_tracking s
WHERE project IS NOT NULL AND mta_institution IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM mta_tracking m WHERE m.project = s.project AND m.mta_institution = s.mta_institution)
"""

# The migrated snapshot: reloaded tables from the legacy lists, the rest empty.
_EMPTY_PROJECT = "(SELECT CAST(NULL AS VARCHAR) AS project, CAST(NULL AS VARCHAR) AS regbody, CAST(NULL AS VARCHAR) AS mta_institution, CAST(NULL AS VARCHAR) AS sample_type WHERE false)"
MIGRATION_KEY_REPORT_SQL = _report_sql(SCHEMA_KEYS, {
    "projects": "legacy_projects",
    "projectemails": "legacy_projectemails",
    "irb_submissions": "projectbodies",
    "sample_tracking": _EMPTY_PROJECT, "mta_tracking": _EMPTY_PROJECT, "mta_institutions": _EMPTY_PROJECT,
    "sample_types": _EMPTY_PROJECT, "informed_consents": _EMPTY_PROJECT, "project_documents": _EMPTY_PROJECT,
    "monitoring": _EMPTY_PROJECT, "training": _EMPTY_PROJECT, "sae": _EMPTY_PROJECT,
})
