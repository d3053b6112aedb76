"""What became of the reminders: how boards answered, and whether flags and reports agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.operators.reshape import unpivot_certificates
from lapsekit.rules import CERTIFICATE_RULES, CRITICAL, NEEDS_ATTENTION


def _reached(deliveries: DataFrame, job: str | None = None) -> DataFrame:
    """Reports of reminders that arrived, of one job or all."""
    arrived = deliveries.where((F.col("kind") == "reminder") & F.col("ok"))
    return arrived.where(F.col("job") == job) if job else arrived


def board_response_times(deliveries: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per board: first-stage notices, those answered by a later approval, and the days that took.

    An approval answers every notice sent on or before both its submission
    and its approval. Approvals are therefore reduced to the earliest one per
    study, board and day up to which they count, and each notice takes the
    earliest from its own day on, in one running minimum. A study with most
    of the rows thus costs no more than a row per day, and no pairs are built.
    """
    key = ["project", "regbody"]
    notices = (
        _reached(deliveries, NEEDS_ATTENTION.job).where("project is not null and regbody is not null")
        .groupBy(*key, "expiry_date").agg(F.min("run_date").alias("day")).select(*key, "day", F.lit(None).cast("date").alias("approved"), F.lit(True).alias("notice"))
    )
    approvals = (
        submissions.where("submission_date is not null and approval_date is not null")
        .groupBy(*key, F.least("submission_date", "approval_date").alias("day")).agg(F.min("approval_date").alias("approved"))
        .withColumn("notice", F.lit(False))
    )
    from_day_on = Window.partitionBy(*key).orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answered = notices.unionByName(approvals).withColumn("answer", F.min("approved").over(from_day_on)).where("notice")
    days = F.datediff("answer", "day")
    return answered.groupBy("regbody").agg(
        F.count(F.lit(1)).alias("notices"), F.count(days).alias("answered"), F.avg(days).alias("mean_days"), F.median(days).alias("median_days"))


def _disagreements(records: DataFrame, reached: DataFrame, keys: list[str], flags: dict[str, str], record_id: str, cert: Column) -> DataFrame:
    """Records whose flag of a job (``flags`` maps jobs to columns) contradicts the reports that reached someone."""
    per_key = reached.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(*[F.max(F.col("job") == job).alias(f"_{job}") for job in flags])
    same = [records[k].eqNullSafe(per_key[f"_{k}"]) for k in keys]

    def finding(job: str) -> Column:
        delivered, marked = F.coalesce(f"_{job}", F.lit(False)), F.coalesce(F.col(flags[job]) == 1, F.lit(False))
        return F.when(marked & ~delivered, "never_delivered").when(delivered & ~marked, "flag_missing")

    findings = F.array(*[F.struct(F.lit(job).alias("job"), finding(job).alias("finding")) for job in flags])
    return (
        records.join(per_key, same, "left").select(F.col(record_id).alias("record_id"), cert.alias("cert"), "expiry_date", F.inline(findings))
        .where("finding is not null").select("job", "record_id", "cert", "expiry_date", "finding")
    )


def sent_flag_audit(submissions: DataFrame, investigators: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Records marked as reminded that no reminder reached, and reminders that arrived but left no mark.

    Reports collapse to one row per notice key before they meet the records.
    """
    stages = {rule.job: rule.flag for rule in (NEEDS_ATTENTION, CRITICAL)}
    reminders = {rule.job: rule.flag for rule in CERTIFICATE_RULES}
    reached = _reached(deliveries)
    return _disagreements(
        submissions, reached.where(F.col("job").isin(*stages)), ["project", "regbody", "expiry_date"], stages, "submission_id", F.lit(None).cast("string")
    ).union(_disagreements(
        unpivot_certificates(investigators), reached.where(F.col("job").isin(*reminders)), ["investigator_id", "cert", "expiry_date"], reminders,
        "investigator_id", F.col("cert")))


# ------------------------------------------------------------- reference SQL

BOARD_RESPONSE_TIMES_SQL = """
WITH notices AS (
    SELECT project, regbody, expiry_date, min(run_date) AS day FROM deliveries
    WHERE job = 'needs_attention' AND kind = 'reminder' AND ok AND project IS NOT NULL AND regbody IS NOT NULL GROUP BY ALL
), answers AS (
    SELECT n.regbody, n.project, n.expiry_date, date_diff('day', n.day, min(i.approval_date)) AS days
    FROM notices n LEFT JOIN irb_submissions i
      ON i.project = n.project AND i.regbody = n.regbody AND i.approval_date >= n.day AND i.submission_date >= n.day
    GROUP BY n.regbody, n.project, n.expiry_date, n.day
)
SELECT regbody, count(*) AS notices, count(days) AS answered, avg(days) AS mean_days, median(days) AS median_days FROM answers GROUP BY regbody
"""

SENT_FLAG_AUDIT_SQL = """
WITH records AS (
    SELECT 'needs_attention' AS job, submission_id AS record_id, NULL::VARCHAR AS cert, expiry_date, project, regbody, needsattentionsent AS flag FROM irb_submissions
    UNION ALL SELECT 'critical', submission_id, NULL, expiry_date, project, regbody, criticalsent FROM irb_submissions
    UNION ALL SELECT 'cert_reminder', investigator_id, 'APL', apl_expiry_date, NULL, NULL, apl_60_day_sent FROM investigators
    UNION ALL SELECT 'cert_reminder', investigator_id, 'GCP', gcp_expiry_date, NULL, NULL, gcp_60_day_sent FROM investigators
    UNION ALL SELECT 'cert_reminder', investigator_id, 'HSP', hsp_expiry_date, NULL, NULL, hsp_60_day_sent FROM investigators
    UNION ALL SELECT 'cert_final', investigator_id, 'APL', apl_expiry_date, NULL, NULL, apl_30_day_sent FROM investigators
    UNION ALL SELECT 'cert_final', investigator_id, 'GCP', gcp_expiry_date, NULL, NULL, gcp_30_day_sent FROM investigators
    UNION ALL SELECT 'cert_final', investigator_id, 'HSP', hsp_expiry_date, NULL, NULL, hsp_30_day_sent FROM investigators
), reached AS (
    SELECT DISTINCT job, expiry_date,
           CASE WHEN job IN ('needs_attention', 'critical') THEN project END AS project,
           CASE WHEN job IN ('needs_attention', 'critical') THEN regbody END AS regbody,
           CASE WHEN job IN ('cert_reminder', 'cert_final') THEN investigator_id END AS investigator_id,
           CASE WHEN job IN ('cert_reminder', 'cert_final') THEN cert END AS cert, true AS delivered
    FROM deliveries WHERE kind = 'reminder' AND ok
), joined AS (
    SELECT r.*, coalesce(d.delivered, false) AS delivered, coalesce(r.flag = 1, false) AS marked
    FROM records r LEFT JOIN reached d
      ON d.job = r.job AND d.expiry_date IS NOT DISTINCT FROM r.expiry_date
     AND d.project IS NOT DISTINCT FROM r.project AND d.regbody IS NOT DISTINCT FROM r.regbody
     AND d.cert IS NOT DISTINCT FROM r.cert
     AND d.investigator_id IS NOT DISTINCT FROM CASE WHEN r.job IN ('cert_reminder', 'cert_final') THEN r.record_id END
)
SELECT job, record_id, cert, expiry_date, CASE WHEN marked THEN 'never_delivered' ELSE 'flag_missing' END AS finding
FROM joined WHERE marked <> delivered
"""
