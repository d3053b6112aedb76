"""Reports over the approvals table: current state, lapses, gaps, timing, quality."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.dates import month_start
from lapsekit.functions.predicates import fold, in_stage
from lapsekit.operators.sequence import consecutive_pairs, latest_per_group
from lapsekit.operators.anti import orphan_counts
from lapsekit.params import RunParams
from lapsekit.rules import ESCALATION_RULES, EscalationRule
from lapsekit.sinks.store import written


def current_approval(submissions: DataFrame) -> DataFrame:
    """Per (project, regbody): the latest-expiring row, ties by greatest id; NULL dates lowest."""
    return latest_per_group(
        submissions, ["project", "regbody"], ["expiry_date", "submission_id"],
        ["submission_id", "expiry_date", "expirystatus"],
    )


def lapsed_approvals(submissions: DataFrame, params: RunParams) -> DataFrame:
    """Study-board pairs whose latest dated approval ended before the run day."""
    dated = submissions.where(F.col("project").isNotNull() & F.col("regbody").isNotNull() & F.col("expiry_date").isNotNull())
    latest = latest_per_group(dated, ["project", "regbody"], ["expiry_date", "submission_id"], ["submission_id", "expiry_date"])
    return latest.where(F.col("expiry_date") < F.lit(params.as_of)).select(
        "project", "regbody", "submission_id", "expiry_date",
        F.datediff(F.lit(params.as_of), "expiry_date").alias("days_lapsed"),
    )


def renewal_gaps(submissions: DataFrame) -> DataFrame:
    """Consecutive approvals of a study at a board with a gap between them.

    Rows are ordered by expiry date, then id, within each (project,
    regbody); a gap is a next submission dated after the previous approval
    expired. Pairing uses a global position join, so the hot study is
    spread over all tasks instead of one window partition.
    """
    rows = submissions.where(
        F.col("project").isNotNull() & F.col("regbody").isNotNull()
        & F.col("submission_date").isNotNull() & F.col("expiry_date").isNotNull()
    ).select("project", "regbody", "expiry_date", "submission_id", "submission_date")
    pairs = consecutive_pairs(rows, ["project", "regbody"], ["expiry_date", "submission_id"])
    return pairs.where(F.col("next_submission_date") > F.col("prev_expiry_date")).select(
        F.col("prev_project").alias("project"), F.col("prev_regbody").alias("regbody"),
        "prev_submission_id", "next_submission_id",
        F.datediff("next_submission_date", "prev_expiry_date").alias("gap_days"),
    )


def time_to_approval(submissions: DataFrame) -> DataFrame:
    """Per board: approvals, mean and exact median days from submission to approval.

    ``percentile`` keeps a count per distinct day value, which is bounded by
    the date range, and merges partial results from every task.
    """
    d = F.datediff("approval_date", "submission_date")
    rows = submissions.where(
        F.col("submission_date").isNotNull() & F.col("approval_date").isNotNull()
        & (F.col("approval_date") >= F.col("submission_date"))
    ).select("regbody", d.alias("d"))
    return rows.groupBy("regbody").agg(
        F.count(F.lit(1)).alias("approvals"),
        F.avg("d").cast("double").alias("mean_days"),
        F.percentile("d", 0.5).cast("double").alias("median_days"),
    )


def expiry_calendar(submissions: DataFrame, year: int = 2002) -> DataFrame:
    """Approvals expiring per board and month of ``year``, whatever their status."""
    rows = submissions.where(
        (F.col("expiry_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("expiry_date") <= F.lit(dt.date(year, 12, 31)))
    )
    return rows.groupBy("regbody", month_start("expiry_date").alias("expiry_month")).agg(
        F.count(F.lit(1)).alias("expiring")
    )


def renewal_calendar_by_stage(submissions: DataFrame, rules: Sequence[EscalationRule] = ESCALATION_RULES) -> DataFrame:
    """Approvals per board, expiry month and status, and how many still await their stage's notice.

    Past months count too, since overdue approvals are still reminded.
    """
    waiting = reduce(or_, [in_stage("expirystatus", rule.status, rule.flag) for rule in rules])
    return (
        submissions.where(F.col("expiry_date").isNotNull())
        .groupBy("regbody", month_start("expiry_date").alias("expiry_month"), "expirystatus")
        .agg(F.count(F.lit(1)).alias("expiring"), F.count_if(F.coalesce(waiting, F.lit(False))).alias("awaiting_notice"))
    )


def expiry_quantiles(submissions: DataFrame, params: RunParams, accuracy: int = 10_000) -> DataFrame:
    """Per board: row count and approximate median and 90th percentile of days to expiry.

    ``percentile_approx`` is a mergeable sketch; ``accuracy`` 10,000 bounds
    the rank error by n / 10,000.
    """
    days = F.datediff("expiry_date", F.lit(params.as_of))
    rows = submissions.where(F.col("expiry_date").isNotNull()).select("regbody", days.alias("days"))
    q = rows.groupBy("regbody").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("regbody", "row_count", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days"))


def stage_summary(submissions: DataFrame) -> DataFrame:
    """Rows per combination of status and both sent flags (NULL is a value)."""
    return submissions.groupBy("expirystatus", "needsattentionsent", "criticalsent").agg(
        F.count(F.lit(1)).alias("submissions")
    )


def regbody_variants(submissions: DataFrame, regbodies: DataFrame) -> DataFrame:
    """Board names matching no board exactly, mapped to the board they fold to.

    Names are counted first, so only distinct names meet the board list.
    """
    names = submissions.where(F.col("regbody").isNotNull()).groupBy("regbody").agg(F.count(F.lit(1)).alias("row_count"))
    boards = regbodies.select("regbody")
    unknown = names.join(boards, "regbody", "left_anti")
    canon = boards.select(F.col("regbody").alias("canonical"), fold("regbody").alias("_f"))
    return unknown.join(canon, fold(unknown["regbody"]) == canon["_f"], "left").select("regbody", "canonical", "row_count")


# ------------------------------------------------------------------ quality

STATUSES = ("OK", "Needs Attention", "Critical")
QUALITY_RULES = (
    "null_project", "orphan_project", "null_regbody", "orphan_regbody", "null_expiry_date",
    "unknown_status", "bad_flag", "expiry_before_submission", "modified_before_created",
)


def _flag_ok(c: str):
    return F.col(c).isNotNull() & F.col(c).isin(0, 1)


def _row_rules() -> dict:
    """Rules decided by the row alone."""
    return {
        "null_project": F.col("project").isNull(),
        "null_regbody": F.col("regbody").isNull(),
        "null_expiry_date": F.col("expiry_date").isNull(),
        "unknown_status": F.col("expirystatus").isNull() | ~F.col("expirystatus").isin(*STATUSES),
        "bad_flag": ~(_flag_ok("needsattentionsent") & _flag_ok("criticalsent")),
        "expiry_before_submission": F.coalesce(F.col("expiry_date") < F.col("submission_date"), F.lit(False)),
        "modified_before_created": F.coalesce(F.col("modified_at") < F.col("created_at"), F.lit(False)),
    }


def _orphan_values(submissions: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` that the parent lacks, marked and written, so that joins can split a frequent value."""
    return written(orphan_counts(submissions, parent, [column]).select(column, F.lit(True).alias(f"_orphan_{column}")), "orphans")


def rule_checks(submissions: DataFrame, projects: DataFrame, regbodies: DataFrame) -> DataFrame:
    """Each approval row with one boolean column per quality rule.

    Foreign-key rules first reduce the approvals to their distinct orphan
    values (a per-value count with map-side partial aggregation, so a hot
    study costs one row per task), then mark rows by joining that small set.
    """
    j = submissions.join(_orphan_values(submissions, projects, "project"), "project", "left").join(
        _orphan_values(submissions, regbodies, "regbody"), "regbody", "left"
    )
    checks = dict(_row_rules())
    checks["orphan_project"] = F.col("_orphan_project").isNotNull()
    checks["orphan_regbody"] = F.col("_orphan_regbody").isNotNull()
    return j.select(*submissions.columns, *[F.coalesce(checks[k], F.lit(False)).alias(f"_rule_{k}") for k in QUALITY_RULES])


def quality_report(submissions: DataFrame, projects: DataFrame, regbodies: DataFrame) -> DataFrame:
    """Violating rows per rule, all nine rules listed.

    Row rules are counted in one pass over the table; the foreign-key rules
    are sums over the distinct orphan values, so the table itself is never
    joined or shuffled.
    """
    rules = _row_rules()
    counts = submissions.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in rules.items()])
    row_part = counts.selectExpr(
        f"stack({len(rules)}, " + ", ".join(f"'{r}', `{r}`" for r in rules) + ") AS (rule_name, violations)"
    )
    fk = []
    for rule, parent, col in (("orphan_project", projects, "project"), ("orphan_regbody", regbodies, "regbody")):
        fk.append(orphan_counts(submissions, parent, [col]).agg(
            F.coalesce(F.sum("orphan_rows"), F.lit(0)).alias("violations")
        ).select(F.lit(rule).alias("rule_name"), "violations"))
    return row_part.unionByName(fk[0]).unionByName(fk[1]).select("rule_name", F.col("violations").cast("long"))


def with_reasons(submissions: DataFrame, projects: DataFrame, regbodies: DataFrame) -> DataFrame:
    """Every approval row with ``reasons`` (broken rules, sorted) and ``valid``."""
    checked = rule_checks(submissions, projects, regbodies)
    names = sorted(QUALITY_RULES)
    reasons = F.filter(
        F.array(*[F.when(F.col(f"_rule_{r}"), F.lit(r)) for r in names]), lambda x: x.isNotNull()
    )
    return checked.select(*submissions.columns, reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0)


# ------------------------------------------------------------- reference SQL

CURRENT_APPROVAL_PER_STUDY_SQL = """
SELECT project, regbody, submission_id, expiry_date, expirystatus FROM (
  SELECT *, row_number() OVER (PARTITION BY project, regbody
                               ORDER BY expiry_date DESC NULLS LAST, submission_id DESC) AS rn
  FROM irb_submissions) t
WHERE rn = 1
"""

LAPSED_APPROVALS_SQL = """
SELECT project, regbody, submission_id, expiry_date,
       CAST(date_diff('day', expiry_date, DATE '2002-01-01') AS INTEGER) AS days_lapsed
FROM (
  SELECT *, row_number() OVER (PARTITION BY project, regbody ORDER BY expiry_date DESC, submission_id DESC) AS rn
  FROM irb_submissions
  WHERE project IS NOT NULL AND regbody IS NOT NULL AND expiry_date IS NOT NULL) t
WHERE rn = 1 AND expiry_date < DATE '2002-01-01'
"""

RENEWAL_GAPS_SQL = """
WITH o AS (
  SELECT project, regbody, submission_id, submission_date, expiry_date,
         lag(submission_id) OVER w AS prev_id, lag(expiry_date) OVER w AS prev_expiry
  FROM irb_submissions
  WHERE project IS NOT NULL AND regbody IS NOT NULL AND submission_date IS NOT NULL AND expiry_date IS NOT NULL
  WINDOW w AS (PARTITION BY project, regbody ORDER BY expiry_date, submission_id)
)
SELECT project, regbody, prev_id AS prev_submission_id, submission_id AS next_submission_id,
       CAST(date_diff('day', prev_expiry, submission_date) AS INTEGER) AS gap_days
FROM o WHERE prev_id IS NOT NULL AND submission_date > prev_expiry
"""

TIME_TO_APPROVAL_SQL = """
SELECT regbody, CAST(count(*) AS BIGINT) AS approvals, avg(d)::DOUBLE AS mean_days,
       quantile_cont(d, 0.5)::DOUBLE AS median_days
FROM (SELECT regbody, date_diff('day', submission_date, approval_date) AS d FROM irb_submissions
      WHERE submission_date IS NOT NULL AND approval_date IS NOT NULL AND approval_date >= submission_date) t
GROUP BY regbody
"""

EXPIRY_CALENDAR_SQL = """
SELECT regbody, CAST(date_trunc('month', expiry_date) AS DATE) AS expiry_month, CAST(count(*) AS BIGINT) AS expiring
FROM irb_submissions WHERE expiry_date BETWEEN DATE '2002-01-01' AND DATE '2002-12-31'
GROUP BY regbody, date_trunc('month', expiry_date)
"""

RENEWAL_CALENDAR_BY_STAGE_SQL = """
SELECT regbody, CAST(date_trunc('month', expiry_date) AS DATE) AS expiry_month, expirystatus, count(*) AS expiring,
       count(*) FILTER ((expirystatus = 'OK' AND needsattentionsent = 0) OR (expirystatus = 'Needs Attention' AND criticalsent = 0)) AS awaiting_notice
FROM irb_submissions WHERE expiry_date IS NOT NULL GROUP BY regbody, date_trunc('month', expiry_date), expirystatus
"""

IRB_STAGE_SUMMARY_SQL = """
SELECT expirystatus, needsattentionsent, criticalsent, CAST(count(*) AS BIGINT) AS submissions
FROM irb_submissions GROUP BY expirystatus, needsattentionsent, criticalsent
"""

REGBODY_VARIANTS_SQL = """
SELECT s.regbody, (SELECT r.regbody FROM regbodies r
                   WHERE lower(trim(r.regbody, ' ')) = lower(trim(s.regbody, ' '))) AS canonical,
       CAST(count(*) AS BIGINT) AS row_count
FROM irb_submissions s
WHERE s.regbody IS NOT NULL AND s.regbody NOT IN (SELECT regbody FROM regbodies)
GROUP BY s.regbody
"""

_RULES_SQL = """
SELECT s.submission_id,
  s.project IS NULL AS null_project,
  s.project IS NOT NULL AND s.project NOT IN (SELECT project FROM projects) AS orphan_project,
  s.regbody IS NULL AS null_regbody,
  s.regbody IS NOT NULL AND s.regbody NOT IN (SELECT regbody FROM regbodies) AS orphan_regbody,
  s.expiry_date IS NULL AS null_expiry_date,
  s.expirystatus IS NULL OR s.expirystatus NOT IN ('OK', 'Needs Attention', 'Critical') AS unknown_status,
  s.needsattentionsent IS NULL OR s.needsattentionsent NOT IN (0, 1)
    OR s.criticalsent IS NULL OR s.criticalsent NOT IN (0, 1) AS bad_flag,
  coalesce(s.expiry_date < s.submission_date, false) AS expiry_before_submission,
  coalesce(s.modified_at < s.created_at, false) AS modified_before_created
FROM irb_submissions s
"""

SUBMISSIONS_QUALITY_REPORT_SQL = f"""
WITH r AS ({_RULES_SQL})
SELECT rule_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'null_project' AS rule_name, count_if(null_project) AS violations FROM r
  UNION ALL SELECT 'orphan_project', count_if(orphan_project) FROM r
  UNION ALL SELECT 'null_regbody', count_if(null_regbody) FROM r
  UNION ALL SELECT 'orphan_regbody', count_if(orphan_regbody) FROM r
  UNION ALL SELECT 'null_expiry_date', count_if(null_expiry_date) FROM r
  UNION ALL SELECT 'unknown_status', count_if(unknown_status) FROM r
  UNION ALL SELECT 'bad_flag', count_if(bad_flag) FROM r
  UNION ALL SELECT 'expiry_before_submission', count_if(expiry_before_submission) FROM r
  UNION ALL SELECT 'modified_before_created', count_if(modified_before_created) FROM r) t
"""

QUARANTINE_BAD_SUBMISSIONS_SQL = f"""
WITH r AS ({_RULES_SQL}),
l AS (
  SELECT submission_id, list_filter([
    CASE WHEN bad_flag THEN 'bad_flag' END,
    CASE WHEN expiry_before_submission THEN 'expiry_before_submission' END,
    CASE WHEN modified_before_created THEN 'modified_before_created' END,
    CASE WHEN null_expiry_date THEN 'null_expiry_date' END,
    CASE WHEN null_project THEN 'null_project' END,
    CASE WHEN null_regbody THEN 'null_regbody' END,
    CASE WHEN orphan_project THEN 'orphan_project' END,
    CASE WHEN orphan_regbody THEN 'orphan_regbody' END,
    CASE WHEN unknown_status THEN 'unknown_status' END], lambda x: x IS NOT NULL) AS reasons
  FROM r
)
SELECT submission_id, len(reasons) = 0 AS valid, reasons FROM l
"""
