"""Reports over the mail tool's delivery reports.

Report rows are attempts: retries add rows, replayed copies repeat a row
with the same ``attempt_id``, some arrive days late and out of order, and
heartbeats have NULL keys. Every count here is over distinct attempts or
distinct notices, so copies never inflate it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.dates import month_start
from lapsekit.operators.outcomes import NOTICE_KEY, REMINDER_KEY
from lapsekit.operators.sequence import latest_per_group
from lapsekit.rules import CERTIFICATES, JOBS


def reminders(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("kind") == "reminder")


def _ok() -> F.Column:
    return F.coalesce(F.col("ok"), F.lit(False))


def per_notice(deliveries: DataFrame, keys=REMINDER_KEY) -> DataFrame:
    """One row per notice key (NULL equals NULL): delivered flag and distinct attempts."""
    return deliveries.groupBy(*keys).agg(
        F.max(_ok()).alias("delivered"), F.count_distinct("attempt_id").alias("attempts")
    )


def delivered_counts(deliveries: DataFrame) -> DataFrame:
    """Per run day and job: distinct reminder notices reported and delivered."""
    n = per_notice(reminders(deliveries))
    return n.groupBy("run_date", "job").agg(
        F.count(F.lit(1)).alias("notices"), F.count_if("delivered").alias("delivered")
    )


def heartbeat_days(deliveries: DataFrame, start: dt.date, end: dt.date, jobs=JOBS) -> DataFrame:
    """(run day, job) pairs in the calendar with no delivered reminder.

    The calendar is generated from the date range (its size is the number
    of days times jobs, independent of the data); days with a delivery are
    removed by an anti join against the distinct delivered (day, job) pairs.
    """
    spark = deliveries.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date"))
    grid = days.select("run_date", F.explode(F.array(*[F.lit(j) for j in jobs])).alias("job"))
    ok_days = reminders(deliveries).where(F.col("ok") == F.lit(True)).select("run_date", "job").distinct()
    return grid.join(ok_days, ["run_date", "job"], "left_anti")


def failure_rates(deliveries: DataFrame) -> DataFrame:
    """Monthly per job: notices, delivered, failed, distinct attempts and failure rate."""
    r = reminders(deliveries)
    n = per_notice(r).groupBy("job", month_start("run_date").alias("run_month")).agg(
        F.count(F.lit(1)).alias("notices"), F.count_if("delivered").alias("delivered")
    )
    a = r.groupBy("job", month_start("run_date").alias("run_month")).agg(F.count_distinct("attempt_id").alias("attempts"))
    return n.join(a, ["job", "run_month"], "inner").select(
        "job", "run_month", "notices", "delivered",
        (F.col("notices") - F.col("delivered")).alias("failed"), "attempts",
        ((F.col("notices") - F.col("delivered")) / F.col("notices")).cast("double").alias("failure_rate"),
    )


def retry_summary(deliveries: DataFrame) -> DataFrame:
    """Per job: notices by the number of tries up to the first success (NULL: never).

    Attempts are first collapsed to one row per attempt id. The position of
    the first success is the number of attempts ordered at or before it,
    computed with aggregates only: the earliest successful (time, id) per
    notice, then a count of attempts not after it. No window sorts a group.
    """
    attempts = reminders(deliveries).groupBy(*REMINDER_KEY, "attempt_id").agg(
        F.min("attempted_at").alias("attempted_at"), F.max(_ok()).alias("ok")
    )
    firsts = attempts.groupBy(*REMINDER_KEY).agg(
        F.min(F.when(F.col("ok"), F.struct("attempted_at", "attempt_id"))).alias("_first")
    ).select(*[F.col(k).alias(f"_f_{k}") for k in REMINDER_KEY], "_first")
    joined = attempts.join(firsts, [attempts[k].eqNullSafe(firsts[f"_f_{k}"]) for k in REMINDER_KEY], "inner").select(
        *REMINDER_KEY, "attempted_at", "attempt_id", "_first"
    )
    upto = F.struct("attempted_at", "attempt_id") <= F.col("_first")
    tries = joined.groupBy(*REMINDER_KEY).agg(
        F.max(F.col("_first").isNotNull()).alias("_has"), F.count_if(F.coalesce(upto, F.lit(False))).alias("_t")
    )
    return tries.select("job", F.when(F.col("_has"), F.col("_t").cast("int")).alias("tries")).groupBy("job", "tries").agg(
        F.count(F.lit(1)).alias("notices")
    )


def latest_status(deliveries: DataFrame) -> DataFrame:
    """Per notice (heartbeats included): the values of its latest attempt."""
    return latest_per_group(
        deliveries, list(NOTICE_KEY), ["attempted_at", "attempt_id"], ["attempt_id", "ok", "error", "attempted_at"]
    )


def late_reports(deliveries: DataFrame, min_days: int = 2) -> DataFrame:
    """Per job: attempts reported ``min_days`` or more after their run day."""
    days_late = F.datediff(F.to_date("attempted_at"), "run_date")
    late = deliveries.select("job", "attempt_id", days_late.alias("days_late")).where(F.col("days_late") >= min_days)
    return late.groupBy("job").agg(
        F.count_distinct("attempt_id").alias("late_attempts"), F.max("days_late").cast("int").alias("max_days_late")
    )


def unmatched_reports(deliveries: DataFrame, submissions: DataFrame, investigators: DataFrame) -> DataFrame:
    """Per job: reminder report rows, and those matching no approval or certificate.

    Board reports match on (project, regbody, expiry_date) null-safely
    against the distinct approval keys; certificate reports match the
    investigator's expiry date of the named certificate. Each side is a
    keyed left join against deduplicated keys, so no report is multiplied.
    """
    r = reminders(deliveries)
    irb_keys = submissions.select("project", "regbody", "expiry_date").distinct().withColumn("_m", F.lit(True))
    board = r.where(F.col("job").isin("needs_attention", "critical"))
    b = board.join(
        irb_keys.select(*[F.col(c).alias(f"_k_{c}") for c in ("project", "regbody", "expiry_date")], "_m"),
        [board[c].eqNullSafe(F.col(f"_k_{c}")) for c in ("project", "regbody", "expiry_date")],
        "left",
    ).select("job", F.col("_m").isNotNull().alias("matched"))
    entries = F.array(*[F.struct(F.lit(c.name).alias("cert"), F.col(c.expiry).alias("expiry")) for c in CERTIFICATES])
    cert_keys = investigators.select("investigator_id", F.inline(entries)).select(
        F.col("investigator_id").alias("_k_id"), F.col("cert").alias("_k_cert"), F.col("expiry").alias("_k_exp")
    ).where(F.col("_k_exp").isNotNull())
    cert = r.where(F.col("job").isin("cert_reminder", "cert_final"))
    c = cert.join(
        cert_keys,
        (cert["investigator_id"] == F.col("_k_id")) & (cert["cert"] == F.col("_k_cert")) & (cert["expiry_date"] == F.col("_k_exp")),
        "left",
    ).select("job", F.col("_k_id").isNotNull().alias("matched"))
    other = r.where(~F.coalesce(F.col("job").isin(*JOBS), F.lit(False))).select("job", F.lit(False).alias("matched"))
    allr = b.unionByName(c).unionByName(other)
    return allr.groupBy("job").agg(
        F.count(F.lit(1)).alias("report_rows"), F.count_if(~F.col("matched")).alias("unmatched_rows")
    )


def certificate_reminder_history(deliveries: DataFrame) -> DataFrame:
    """Per investigator and certificate with a delivered reminder: when each job first got through.

    From successful reminder reports of the certificate jobs: the first run
    day with a delivered thirty-day reminder, the first with a delivered
    final reminder (NULL when none), and the distinct delivered attempts.
    """
    ok = deliveries.where(
        (F.col("kind") == "reminder") & (F.col("ok") == F.lit(True))
        & F.col("job").isin("cert_reminder", "cert_final") & F.col("investigator_id").isNotNull()
        & F.col("cert").isin(*[c.name for c in CERTIFICATES])
    )
    return ok.groupBy("investigator_id", "cert").agg(
        F.min(F.when(F.col("job") == "cert_reminder", F.col("run_date"))).alias("first_reminder_delivered"),
        F.min(F.when(F.col("job") == "cert_final", F.col("run_date"))).alias("first_final_delivered"),
        F.count_distinct("attempt_id").alias("delivered_attempts"),
    )


# ------------------------------------------------------------- reference SQL

_NKEY = "run_date, job, project, regbody, expiry_date, investigator_id, cert"

DELIVERED_COUNTS_SQL = f"""
WITH n AS (SELECT {_NKEY}, bool_or(coalesce(ok, false)) AS delivered FROM deliveries
           WHERE kind = 'reminder' GROUP BY {_NKEY})
SELECT run_date, job, CAST(count(*) AS BIGINT) AS notices, CAST(count_if(delivered) AS BIGINT) AS delivered
FROM n GROUP BY run_date, job
"""

HEARTBEAT_DAYS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2001-01-01', DATE '2002-01-02', INTERVAL 1 DAY) t(d)),
jobs AS (SELECT * FROM (VALUES ('needs_attention'), ('critical'), ('cert_reminder'), ('cert_final')) j(job))
SELECT days.run_date, jobs.job FROM days, jobs
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.run_date = days.run_date AND d.job = jobs.job
                  AND d.kind = 'reminder' AND d.ok)
"""

DELIVERY_FAILURE_RATES_SQL = f"""
WITH r AS (SELECT * FROM deliveries WHERE kind = 'reminder'),
n AS (SELECT {_NKEY}, bool_or(coalesce(ok, false)) AS delivered FROM r GROUP BY {_NKEY}),
a AS (SELECT job, CAST(date_trunc('month', run_date) AS DATE) AS run_month, count(DISTINCT attempt_id) AS attempts
      FROM r GROUP BY 1, 2),
m AS (SELECT job, CAST(date_trunc('month', run_date) AS DATE) AS run_month, count(*) AS notices,
             count_if(delivered) AS delivered FROM n GROUP BY 1, 2)
SELECT m.job, m.run_month, CAST(notices AS BIGINT) AS notices, CAST(delivered AS BIGINT) AS delivered,
       CAST(notices - delivered AS BIGINT) AS failed, CAST(attempts AS BIGINT) AS attempts,
       CAST((notices - delivered) AS DOUBLE) / notices AS failure_rate
FROM m JOIN a USING (job, run_month)
"""

RETRY_SUMMARY_SQL = f"""
WITH a AS (SELECT DISTINCT {_NKEY}, attempt_id, attempted_at, coalesce(ok, false) AS ok
           FROM deliveries WHERE kind = 'reminder'),
o AS (SELECT *, row_number() OVER (PARTITION BY {_NKEY} ORDER BY attempted_at, attempt_id) AS pos FROM a),
t AS (SELECT job, CAST(min(CASE WHEN ok THEN pos END) AS INTEGER) AS tries FROM o GROUP BY {_NKEY})
SELECT job, tries, CAST(count(*) AS BIGINT) AS notices FROM t GROUP BY job, tries
"""

LATEST_DELIVERY_STATUS_SQL = """
SELECT run_date, job, kind, project, regbody, expiry_date, investigator_id, cert, attempt_id, ok, error, attempted_at
FROM (SELECT *, row_number() OVER (PARTITION BY run_date, job, kind, project, regbody, expiry_date, investigator_id, cert
                                   ORDER BY attempted_at DESC, attempt_id DESC) AS rn FROM deliveries) t
WHERE rn = 1
"""

LATE_DELIVERY_REPORTS_SQL = """
WITH l AS (SELECT job, attempt_id, date_diff('day', run_date, CAST(attempted_at AS DATE)) AS days_late FROM deliveries)
SELECT job, CAST(count(DISTINCT attempt_id) AS BIGINT) AS late_attempts, CAST(max(days_late) AS INTEGER) AS max_days_late
FROM l WHERE days_late >= 2 GROUP BY job
"""

UNMATCHED_DELIVERY_REPORTS_SQL = """
WITH r AS (SELECT * FROM deliveries WHERE kind = 'reminder'),
m AS (
  SELECT job, CASE
    WHEN job IN ('needs_attention', 'critical') THEN EXISTS (
      SELECT 1 FROM irb_submissions s WHERE s.project IS NOT DISTINCT FROM r.project
        AND s.regbody IS NOT DISTINCT FROM r.regbody AND s.expiry_date IS NOT DISTINCT FROM r.expiry_date)
    WHEN job IN ('cert_reminder', 'cert_final') THEN EXISTS (
      SELECT 1 FROM investigators i WHERE i.investigator_id = r.investigator_id AND (
        (r.cert = 'APL' AND i.apl_expiry_date = r.expiry_date) OR
        (r.cert = 'GCP' AND i.gcp_expiry_date = r.expiry_date) OR
        (r.cert = 'HSP' AND i.hsp_expiry_date = r.expiry_date)))
    ELSE false END AS matched
  FROM r)
SELECT job, CAST(count(*) AS BIGINT) AS report_rows, CAST(count_if(NOT matched) AS BIGINT) AS unmatched_rows
FROM m GROUP BY job
"""

DELIVERIES_STREAM_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM deliveries)
SELECT run_date, job, kind, project, regbody, expiry_date, investigator_id, cert,
       CAST(count(*) AS BIGINT) AS attempts, bool_or(coalesce(ok, false)) AS delivered, max(attempted_at) AS last_attempt_at
FROM a GROUP BY run_date, job, kind, project, regbody, expiry_date, investigator_id, cert
"""

DELIVERIES_HOURLY_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM deliveries)
SELECT job, date_trunc('hour', attempted_at) AS window_start, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count_if(coalesce(ok, false)) AS BIGINT) AS delivered
FROM a GROUP BY job, date_trunc('hour', attempted_at)
"""

DELIVERIES_STREAM_FLAG_UPDATES_SQL = """
WITH s AS (SELECT DISTINCT investigator_id, job, cert FROM deliveries
           WHERE kind = 'reminder' AND ok AND cert IN ('APL', 'GCP', 'HSP') AND job IN ('cert_reminder', 'cert_final'))
SELECT i.investigator_id, i.name, i.email_address, i.apl_expiry_date, i.gcp_expiry_date, i.hsp_expiry_date,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.investigator_id = i.investigator_id AND s.job = 'cert_reminder' AND s.cert = 'APL') THEN 1 ELSE i.apl_60_day_sent END AS apl_60_day_sent,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.investigator_id = i.investigator_id AND s.job = 'cert_reminder' AND s.cert = 'GCP') THEN 1 ELSE i.gcp_60_day_sent END AS gcp_60_day_sent,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.investigator_id = i.investigator_id AND s.job = 'cert_reminder' AND s.cert = 'HSP') THEN 1 ELSE i.hsp_60_day_sent END AS hsp_60_day_sent,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.investigator_id = i.investigator_id AND s.job = 'cert_final' AND s.cert = 'APL') THEN 1 ELSE i.apl_30_day_sent END AS apl_30_day_sent,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.investigator_id = i.investigator_id AND s.job = 'cert_final' AND s.cert = 'GCP') THEN 1 ELSE i.gcp_30_day_sent END AS gcp_30_day_sent,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.investigator_id = i.investigator_id AND s.job = 'cert_final' AND s.cert = 'HSP') THEN 1 ELSE i.hsp_30_day_sent END AS hsp_30_day_sent
FROM investigators i
"""

CERTIFICATE_REMINDER_HISTORY_SQL = """
SELECT investigator_id, cert,
       min(CASE WHEN job = 'cert_reminder' THEN run_date END) AS first_reminder_delivered,
       min(CASE WHEN job = 'cert_final' THEN run_date END) AS first_final_delivered,
       CAST(count(DISTINCT attempt_id) AS BIGINT) AS delivered_attempts
FROM deliveries
WHERE kind = 'reminder' AND ok AND job IN ('cert_reminder', 'cert_final') AND investigator_id IS NOT NULL
  AND cert IN ('APL', 'GCP', 'HSP')
GROUP BY investigator_id, cert
"""
