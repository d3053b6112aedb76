"""Overviews for coordinators and boards: one record per study, and how many studies are covered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.contacts import contact_rows
from lapsekit.operators.sequence import latest_per_group
from lapsekit.sinks.store import written


def study_overview(projects: DataFrame, submissions: DataFrame, projectemails: DataFrame, agreements: DataFrame, samples: DataFrame) -> DataFrame:
    """Every study with its current approval at each board, its contacts and its transfer agreements.

    Each list is built by itself, from rows reduced to one per entry, before
    it meets the studies.
    """
    current = latest_per_group(
        submissions.where("project IS NOT NULL"), ["project", "regbody"], ["expiry_date", "submission_id"], ["submission_id", "expiry_date", "expirystatus"])
    approvals = current.groupBy("project").agg(
        F.sort_array(F.collect_list(F.struct("regbody", "submission_id", "expiry_date", "expirystatus"))).alias("approvals"))
    contacts = contact_rows(projectemails).groupBy("project").agg(F.sort_array(F.collect_set("emailaddress")).alias("contacts"))
    key = ["project", "mta_institution"]
    counted = agreements.join(samples.groupBy(*key).agg(F.count(F.lit(1)).alias("samples")), key, "left").fillna(0, ["samples"])
    transfers = counted.groupBy("project").agg(F.sort_array(F.collect_list(F.struct("mta_institution", "regbody", "samples"))).alias("agreements"))
    rows = projects.select("project", "regulatory_binder_status")
    for lists in (approvals, contacts, transfers):
        name = lists.columns[1]
        rows = rows.join(lists, "project", "left").withColumn(name, F.coalesce(name, F.array().cast(lists.schema[name].dataType)))
    return rows


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def coverage_by_month(submissions: DataFrame, regbodies: DataFrame, first: dt.date, months: int) -> DataFrame:
    """Studies with a valid approval at each board's month ends, and how many were gained and lost since the month before.

    ``first`` is a day of the first month; up to 62 months. A study's months at a board are the
    bits of one number, so its approvals, however many and overlapping, are
    combined by OR in every task before they are shuffled.
    """
    before = first.year * 12 + first.month - 1  # bit 0: the month before the first
    start, end = F.coalesce("approval_date", "submission_date"), F.col("expiry_date")
    low = F.greatest(_month(start) - before, F.lit(0))
    high = F.least(_month(F.date_add(end, 1)) - 1 - before, F.lit(months))
    one = F.lit(1).cast("long")
    bits = F.call_function("shiftleft", one, high + 1) - F.call_function("shiftleft", one, low)
    valid = submissions.where(F.col("project").isNotNull() & F.col("regbody").isNotNull() & start.isNotNull() & (end >= start) & (low <= high))
    studies = valid.groupBy("regbody", "project").agg(F.bit_or(bits).alias("months"))

    month = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month")
    now, earlier = F.getbit("months", F.col("month")) == 1, F.getbit("months", F.col("month") - 1) == 1
    counts = studies.select("regbody", "months", month).groupBy("regbody", "month").agg(
        F.count_if(now).alias("covered"), F.count_if(now & ~earlier).alias("gained"), F.count_if(earlier & ~now).alias("lost"))
    month_end = F.last_day(F.add_months(F.lit(first), F.col("month") - 1)).alias("month_end")
    grid = regbodies.select("regbody", month)
    return grid.join(written(counts, "coverage"), ["regbody", "month"], "left").fillna(0, ["covered", "gained", "lost"]).select(
        "regbody", month_end, "covered", "gained", "lost")


STUDY_OVERVIEW_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY project, regbody ORDER BY expiry_date DESC NULLS LAST, submission_id DESC) AS n FROM irb_submissions
), approvals AS (
  SELECT project, list({'regbody': regbody, 'submission_id': submission_id, 'expiry_date': expiry_date, 'expirystatus': expirystatus} ORDER BY regbody NULLS FIRST) AS approvals
  FROM ranked WHERE n = 1 GROUP BY project
), contacts AS (
  SELECT project, list(DISTINCT emailaddress ORDER BY emailaddress) AS contacts FROM projectemails WHERE emailaddress IS NOT NULL GROUP BY project
), agreements AS (
  SELECT project, list({'mta_institution': mta_institution, 'regbody': regbody, 'samples': (
    SELECT count(*) FROM sample_tracking s WHERE s.project = m.project AND s.mta_institution = m.mta_institution)} ORDER BY mta_institution) AS agreements
  FROM mta_tracking m GROUP BY project
)
SELECT p.project, p.regulatory_binder_status, coalesce(a.approvals, []) AS approvals, coalesce(c.contacts, []) AS contacts, coalesce(t.agreements, []) AS agreements
FROM projects p LEFT JOIN approvals a USING (project) LEFT JOIN contacts c USING (project) LEFT JOIN agreements t USING (project)
"""

APPROVAL_COVERAGE_BY_MONTH_SQL = """
WITH ends AS (SELECT last_day(CAST(d AS DATE)) AS month_end FROM range(DATE '1998-12-01', DATE '2002-01-01', INTERVAL 1 MONTH) t(d)),
covered AS (
  SELECT DISTINCT s.regbody, s.project, e.month_end FROM irb_submissions s JOIN ends e
    ON e.month_end BETWEEN coalesce(s.approval_date, s.submission_date) AND s.expiry_date WHERE s.project IS NOT NULL
), moves AS (
  SELECT regbody, month_end, 1 AS covered, NOT EXISTS (SELECT 1 FROM covered b WHERE b.regbody = a.regbody AND b.project = a.project
    AND b.month_end = last_day(a.month_end - INTERVAL 1 MONTH)) AS gained, false AS lost FROM covered a
  UNION ALL
  SELECT regbody, last_day(CAST(month_end + INTERVAL 1 DAY AS DATE)), 0, false, true FROM covered a WHERE NOT EXISTS (SELECT 1 FROM covered b
    WHERE b.regbody = a.regbody AND b.project = a.project AND b.month_end = last_day(CAST(a.month_end + INTERVAL 1 DAY AS DATE)))
)
SELECT r.regbody, e.month_end, CAST(coalesce(sum(m.covered), 0) AS BIGINT) AS covered, count(*) FILTER (WHERE m.gained) AS gained, count(*) FILTER (WHERE m.lost) AS lost
FROM regbodies r CROSS JOIN ends e LEFT JOIN moves m ON m.regbody = r.regbody AND m.month_end = e.month_end
WHERE e.month_end >= DATE '1999-01-31' GROUP BY ALL
"""
