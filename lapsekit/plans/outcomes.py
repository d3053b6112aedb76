"""The day's notices of all four jobs against the delivery reports.

Board notices match reports on (job, project, regbody, expiry_date) and
certificate notices on (job, investigator_id, cert), NULL matching NULL;
reports are summarised per key before the join, so retries and replayed
copies count once and a report matching no notice is simply ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit import schemas
from lapsekit.functions.text import stable_id
from lapsekit.operators.outcomes import with_outcomes
from lapsekit.params import RunParams
from lapsekit.plans import certificates, escalation
from lapsekit.plans.messages import append_audit
from lapsekit.rules import CERTIFICATE_RULES, ESCALATION_RULES, JOBS
from lapsekit.sinks.store import Store, written
from lapsekit.sources.tables import conform
from lapsekit.functions.dates import timestamp_literal

BOARD_KEY = ("job", "project", "regbody", "expiry_date")
CERT_KEY = ("job", "investigator_id", "cert")
ALL_KEY = ("job", "project", "regbody", "expiry_date", "investigator_id", "cert")


def day_notice_keys(tables: Mapping[str, DataFrame], params: RunParams) -> tuple[DataFrame, DataFrame]:
    """Keys of the day's board notices and certificate notices."""
    board = None
    for rule in ESCALATION_RULES:
        k = escalation.notice_key_rows(tables["irb_submissions"], tables["projectemails"], rule, params).withColumn("job", F.lit(rule.job))
        board = k if board is None else board.unionByName(k)
    cert = None
    for rule in CERTIFICATE_RULES:
        k = certificates.due_certificates(tables["investigators"], rule, params).select(F.lit(rule.job).alias("job"), "investigator_id", "cert")
        cert = k if cert is None else cert.unionByName(k)
    return board, cert


def day_outcomes(tables: Mapping[str, DataFrame], params: RunParams) -> DataFrame:
    """One row per notice of the day: outcome, distinct attempts, first success, last error."""
    d = tables["deliveries"].where((F.col("kind") == "reminder") & (F.col("run_date") == F.lit(params.as_of)))
    board, cert = day_notice_keys(tables, params)
    b = with_outcomes(board, d.where(F.col("job").isin(*[r.job for r in ESCALATION_RULES])), BOARD_KEY)
    c = with_outcomes(cert, d.where(F.col("job").isin(*[r.job for r in CERTIFICATE_RULES])), CERT_KEY)
    cols = [*ALL_KEY, "outcome", "attempts", "first_ok_at", "last_error"]
    return b.unionByName(c, allowMissingColumns=True).select(*cols)


def day_audit_events(spark: SparkSession, tables: Mapping[str, DataFrame], params: RunParams) -> DataFrame:
    """Audit events of the day: per notice sent/failed/pending, per job heartbeat and rows updated.

    Rows updated: a board stage changes every due row once any of its
    notices was delivered (each due row then moves, so the count is the due
    count); a certificate job changes each investigator with a delivered
    notice.
    """
    outcomes = written(day_outcomes(tables, params), "outcomes")
    event = F.when(F.col("outcome") == "delivered", F.lit("sent")).otherwise(F.col("outcome"))
    notice_events = outcomes.select(
        F.lit(params.as_of).alias("run_date"), "job", event.alias("event"),
        "project", "regbody", "expiry_date", "investigator_id", "cert",
        F.lit(None).cast("long").alias("row_count"),
        F.when(F.col("outcome") == "failed", F.col("last_error")).alias("detail"),
    )
    per_job = outcomes.groupBy("job").agg(
        F.count(F.lit(1)).alias("_notices"),
        F.count_if(F.col("outcome") == "delivered").alias("_delivered"),
        F.count_distinct(F.when(F.col("outcome") == "delivered", F.col("investigator_id"))).alias("_inv"),
    )
    jobs = spark.createDataFrame([(r.job,) for r in (*ESCALATION_RULES, *CERTIFICATE_RULES)], "job string")
    per_job = jobs.join(per_job, "job", "left").fillna(0, ["_notices", "_delivered", "_inv"])
    due_rows = None
    for rule in ESCALATION_RULES:
        c = escalation.due_submissions(tables["irb_submissions"], rule, params).agg(F.count(F.lit(1)).alias("_due")).select(F.lit(rule.job).alias("job"), "_due")
        due_rows = c if due_rows is None else due_rows.unionByName(c)
    per_job = per_job.join(due_rows, "job", "left")
    updated = F.when(F.col("job").isin(*[r.job for r in ESCALATION_RULES]),
                     F.when(F.col("_delivered") > 0, F.col("_due")).otherwise(F.lit(0))).otherwise(F.col("_inv"))
    job_events = per_job.select(
        F.lit(params.as_of).alias("run_date"), "job", F.lit("updated").alias("event"),
        F.lit(None).cast("string").alias("project"), F.lit(None).cast("string").alias("regbody"),
        F.lit(None).cast("date").alias("expiry_date"), F.lit(None).cast("long").alias("investigator_id"),
        F.lit(None).cast("string").alias("cert"), updated.cast("long").alias("row_count"),
        F.lit(None).cast("string").alias("detail"),
    ).unionByName(
        per_job.where(F.col("_notices") == 0).select(
            F.lit(params.as_of).alias("run_date"), "job", F.lit("heartbeat").alias("event"),
            F.lit(None).cast("string").alias("project"), F.lit(None).cast("string").alias("regbody"),
            F.lit(None).cast("date").alias("expiry_date"), F.lit(None).cast("long").alias("investigator_id"),
            F.lit(None).cast("string").alias("cert"), F.lit(None).cast("long").alias("row_count"),
            F.lit(None).cast("string").alias("detail"),
        )
    )
    return notice_events.unionByName(job_events)


AUDIT_COLUMNS = ("run_date", "job", "event", "project", "regbody", "expiry_date", "investigator_id", "cert", "row_count", "detail")


def run_day_audit(spark: SparkSession, tables: Mapping[str, DataFrame], params: RunParams, store: Store) -> DataFrame:
    """Append the day's audit events and return those that hold for the tables as given.

    A rerun adds none. When late reports have changed an outcome or a count, the
    new event is added and the earlier one stays in the trail.
    """
    events = written(day_audit_events(spark, tables, params), "events")
    ided = events.withColumn(
        "event_id", stable_id("run_date", "job", "event", "project", "regbody", "expiry_date", "investigator_id", "cert", "row_count")
    ).withColumn("event_ts", timestamp_literal(params.run_ts))
    append_audit(conform(ided, schemas.AUDIT_EVENTS), store.audit, params, *JOBS)
    return events.select(*AUDIT_COLUMNS)


# ------------------------------------------------------------- reference SQL

def _due_irb(window: int, status: str, flag: str) -> str:
    return (
        f"expiry_date IS NOT NULL AND date_diff('day', DATE '2002-01-01', expiry_date) <= {window} "
        f"AND expirystatus = '{status}' AND {flag} = 0"
    )


_CONTACTED = "project IN (SELECT project FROM projectemails WHERE emailaddress IS NOT NULL)"


def _due_cert(hi: int, family: str) -> str:
    parts = [
        f"SELECT investigator_id, '{c}' AS cert, {p}_expiry_date AS e, {p}_{family}_day_sent AS s, email_address FROM investigators"
        for c, p in (("APL", "apl"), ("GCP", "gcp"), ("HSP", "hsp"))
    ]
    return (
        "SELECT investigator_id, cert FROM (" + " UNION ALL ".join(parts) + ") l "
        f"WHERE e IS NOT NULL AND email_address IS NOT NULL AND trim(email_address, ' ') <> '' "
        f"AND date_diff('day', DATE '2002-01-01', e) BETWEEN 0 AND {hi} AND (s IS NULL OR s = 0)"
    )


DAY_NOTICES_SQL = f"""
  SELECT DISTINCT 'needs_attention' AS job, project, regbody, expiry_date, CAST(NULL AS BIGINT) AS investigator_id,
         CAST(NULL AS VARCHAR) AS cert FROM irb_submissions
  WHERE {_due_irb(61, 'OK', 'needsattentionsent')} AND {_CONTACTED}
  UNION ALL
  SELECT DISTINCT 'critical', project, regbody, expiry_date, NULL, NULL FROM irb_submissions
  WHERE {_due_irb(31, 'Needs Attention', 'criticalsent')} AND {_CONTACTED}
  UNION ALL
  SELECT 'cert_reminder', NULL, NULL, NULL, investigator_id, cert FROM ({_due_cert(30, '60')}) a
  UNION ALL
  SELECT 'cert_final', NULL, NULL, NULL, investigator_id, cert FROM ({_due_cert(7, '30')}) b
"""

_ATTEMPTS = """
  SELECT n.job, n.project, n.regbody, n.expiry_date, n.investigator_id, n.cert, d.attempt_id, d.ok, d.error, d.attempted_at
  FROM notices n LEFT JOIN (SELECT * FROM deliveries WHERE kind = 'reminder' AND run_date = DATE '2002-01-01') d
    ON d.job = n.job AND (
      (n.job IN ('needs_attention', 'critical') AND d.project IS NOT DISTINCT FROM n.project
        AND d.regbody IS NOT DISTINCT FROM n.regbody AND d.expiry_date IS NOT DISTINCT FROM n.expiry_date)
      OR (n.job IN ('cert_reminder', 'cert_final') AND d.investigator_id IS NOT DISTINCT FROM n.investigator_id
        AND d.cert IS NOT DISTINCT FROM n.cert))
"""

NOTICE_OUTCOMES_SQL = f"""
WITH notices AS ({DAY_NOTICES_SQL}), a AS ({_ATTEMPTS})
SELECT job, project, regbody, expiry_date, investigator_id, cert,
       CASE WHEN bool_or(coalesce(ok, false)) THEN 'delivered'
            WHEN count(attempt_id) > 0 THEN 'failed' ELSE 'pending' END AS outcome,
       CAST(count(DISTINCT attempt_id) AS BIGINT) AS attempts,
       min(CASE WHEN ok THEN attempted_at END) AS first_ok_at
FROM a GROUP BY job, project, regbody, expiry_date, investigator_id, cert
"""

REMINDER_AUDIT_EVENTS_SQL = f"""
WITH notices AS ({DAY_NOTICES_SQL}), a AS ({_ATTEMPTS}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job, project, regbody, expiry_date, investigator_id, cert
                               ORDER BY attempted_at DESC NULLS LAST, attempt_id DESC NULLS LAST) AS rn
  FROM a
),
o AS (
  SELECT job, project, regbody, expiry_date, investigator_id, cert,
         CASE WHEN bool_or(coalesce(ok, false)) THEN 'sent'
              WHEN count(attempt_id) > 0 THEN 'failed' ELSE 'pending' END AS event,
         max(CASE WHEN rn = 1 THEN error END) AS last_error
  FROM ranked GROUP BY job, project, regbody, expiry_date, investigator_id, cert
),
jobs AS (SELECT * FROM (VALUES ('needs_attention'), ('critical'), ('cert_reminder'), ('cert_final')) j(job)),
due AS (
  SELECT 'needs_attention' AS job, count(*) AS n FROM irb_submissions WHERE {_due_irb(61, 'OK', 'needsattentionsent')}
  UNION ALL SELECT 'critical', count(*) FROM irb_submissions WHERE {_due_irb(31, 'Needs Attention', 'criticalsent')}
),
upd AS (
  SELECT jobs.job, CASE
    WHEN jobs.job IN ('needs_attention', 'critical') THEN
      CASE WHEN EXISTS (SELECT 1 FROM o WHERE o.job = jobs.job AND o.event = 'sent')
           THEN (SELECT n FROM due WHERE due.job = jobs.job) ELSE 0 END
    ELSE (SELECT count(DISTINCT investigator_id) FROM o WHERE o.job = jobs.job AND o.event = 'sent') END AS n
  FROM jobs
)
SELECT DATE '2002-01-01' AS run_date, job, event, project, regbody, expiry_date, investigator_id, cert,
       CAST(NULL AS BIGINT) AS row_count, CASE WHEN event = 'failed' THEN last_error END AS detail
FROM o
UNION ALL
SELECT DATE '2002-01-01', job, 'updated', NULL, NULL, NULL, NULL, NULL, CAST(n AS BIGINT), NULL FROM upd
UNION ALL
SELECT DATE '2002-01-01', job, 'heartbeat', NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM jobs
WHERE NOT EXISTS (SELECT 1 FROM notices n WHERE n.job = jobs.job)
"""
