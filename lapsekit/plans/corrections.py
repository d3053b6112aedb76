"""Closed run days whose outcomes changed through late delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit import schemas
from lapsekit.functions.text import stable_id
from lapsekit.operators.outcomes import REMINDER_KEY
from lapsekit.plans.closing import apply_changes
from lapsekit.rules import CERTIFICATE_RULES, CERTIFICATES
from lapsekit.sinks.outbox import append_new
from lapsekit.sinks.store import Store, written
from lapsekit.sinks.versions import VersionedTable
from lapsekit.sources.tables import conform


def late_corrections(deliveries: DataFrame) -> DataFrame:
    """One row per notice whose outcome is another now than when its run day was closed.

    A day closes at its end: attempts of a later calendar day were not known
    then. Both outcomes come from one aggregation, so a replayed copy of a
    report counts for nothing, and the first successful or failed attempt
    tells when the outcome changed.
    """
    ok = F.coalesce("ok", F.lit(False))
    known = F.to_date("attempted_at") <= F.col("run_date")
    outcomes = deliveries.where(F.col("kind") == "reminder").groupBy(*REMINDER_KEY).agg(
        F.when(F.bool_or(known & ok), "delivered").when(F.bool_or(known), "failed").otherwise("pending").alias("outcome_at_close"),
        F.when(F.bool_or(ok), "delivered").otherwise("failed").alias("outcome_now"),
        F.coalesce(F.min(F.when(ok, F.col("attempted_at"))), F.min("attempted_at")).alias("changed_at"))
    return outcomes.where("outcome_at_close <> outcome_now")


def late_flags(corrections: DataFrame) -> DataFrame:
    """The sent flags of certificates whose notice turned out delivered, as a change list."""
    flags = {(rule.job, c.name): rule.flag_column(c) for rule in CERTIFICATE_RULES for c in CERTIFICATES}
    names = F.create_map(*[F.lit(part) for (job, cert), flag in flags.items() for part in (f"{job} {cert}", flag)])
    return corrections.where(F.col("outcome_now") == "delivered").select(
        F.lit("investigators").alias("table_name"), F.col("investigator_id").alias("record_id"),
        names[F.concat_ws(" ", "job", "cert")].alias("column_name"), F.lit("1").alias("new_value"),
    ).dropna().distinct()


def run_corrections(spark: SparkSession, deliveries: DataFrame, investigators: DataFrame, store: Store, state: str) -> DataFrame:
    """Append the corrections that are not on record yet and set the flags that follow from them.

    The outcomes as known at each close stay in the table of corrections, and
    the investigators' flags are set in a new version of that table.
    """
    found = written(late_corrections(deliveries), "corrections")
    first, last = found.agg(F.min("run_date"), F.max("run_date")).first()
    if first is not None:
        named = found.withColumn("correction_id", stable_id(*found.columns))
        jobs = [r["job"] for r in found.select("job").distinct().collect()]
        append_new(conform(named, schemas.CORRECTIONS), f"{store.root}/corrections", "correction_id", schemas.CORRECTIONS, jobs, first, last)
    versions = VersionedTable(spark, store.table("investigators"))
    versions.write_once(apply_changes(investigators, late_flags(found), "investigators"), f"corrected {state}")
    return found


LATE_REPORT_CORRECTIONS_SQL = """
SELECT * FROM (
  SELECT run_date, job, project, regbody, expiry_date, investigator_id, cert,
    CASE WHEN count(*) FILTER (WHERE ok AND attempted_at::DATE <= run_date) > 0 THEN 'delivered'
         WHEN count(*) FILTER (WHERE attempted_at::DATE <= run_date) > 0 THEN 'failed' ELSE 'pending' END AS outcome_at_close,
    CASE WHEN count(*) FILTER (WHERE ok) > 0 THEN 'delivered' ELSE 'failed' END AS outcome_now,
    coalesce(min(attempted_at) FILTER (WHERE ok), min(attempted_at)) AS changed_at
  FROM deliveries WHERE kind = 'reminder' GROUP BY ALL
) WHERE outcome_at_close <> outcome_now
"""
