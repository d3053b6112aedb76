"""Reminder load ahead: what falls due on each coming day, per job.

For planning mail volume and staff time, each approval or certificate is
counted on the day it first becomes due under its job's rule, on the tables
as given (no delivery assumed). A board rule's window has no lower bound,
so an approval is first due on ``max(as_of, expiry - window)``; a
certificate rule's window is ``expiry - hi .. expiry - lo``, so a
certificate is first due on ``max(as_of, expiry - hi)`` if that is not past
``expiry - lo``. Which expiries fall due within the horizon is a range of
dates, so the files are read for these only.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.dates import due_between, due_within
from lapsekit.functions.predicates import has_content, in_stage, unsent
from lapsekit.operators.reshape import unpivot_certificates
from lapsekit.params import RunParams
from lapsekit.plans.certificates import window_prefilter
from lapsekit.rules import CERTIFICATE_RULES, ESCALATION_RULES


def due_forecast(submissions: DataFrame, investigators: DataFrame, params: RunParams, days: int = 30) -> DataFrame:
    """Per day from the run day to ``days`` later and per job: items first due that day."""
    start, end = params.as_of, params.as_of + dt.timedelta(days=days)
    parts = []
    for rule in ESCALATION_RULES:
        first = F.greatest(F.lit(start), F.date_sub("expiry_date", rule.window_days))
        rows = submissions.where(due_within("expiry_date", end, rule.window_days) & in_stage("expirystatus", rule.status, rule.flag))
        parts.append(rows.select(first.alias("day"), F.lit(rule.job).alias("job")))
    rules = [replace(rule, hi=rule.hi + days) for rule in CERTIFICATE_RULES]
    long = unpivot_certificates(investigators.where(window_prefilter(rules, params) & has_content("email_address")))
    for rule in CERTIFICATE_RULES:
        first = F.greatest(F.lit(start), F.date_sub("expiry_date", rule.hi))
        rows = long.where(due_between("expiry_date", start, rule.lo, rule.hi + days) & unsent(rule.flag))
        parts.append(rows.select(first.alias("day"), F.lit(rule.job).alias("job")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.groupBy("day", "job").agg(F.count(F.lit(1)).alias("newly_due"))


# ------------------------------------------------------------- reference SQL

# Brute force: every day of the horizon is tested against the rule itself;
# an item counts on a day when it is due that day and was not due the day
# before (or the day is the run day).
def _irb_due(day: str, window: int, status: str, flag: str) -> str:
    return (f"(expiry_date IS NOT NULL AND date_diff('day', {day}, expiry_date) <= {window} "
            f"AND expirystatus = '{status}' AND {flag} = 0)")


def _cert_due(day: str, lo: int, hi: int) -> str:
    return f"(e IS NOT NULL AND date_diff('day', {day}, e) BETWEEN {lo} AND {hi} AND (s IS NULL OR s = 0))"


def _certs_sql(family: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {p}_expiry_date AS e, {p}_{family}_day_sent AS s FROM investigators "
        f"WHERE email_address IS NOT NULL AND trim(email_address, ' ') <> ''"
        for p in ("apl", "gcp", "hsp")
    )


_DAYS = "SELECT CAST(d AS DATE) AS d FROM range(DATE '2002-01-01', DATE '2002-02-01', INTERVAL 1 DAY) t(d)"
_PREV = "(days.d - INTERVAL 1 DAY)"
DUE_FORECAST_SQL = f"""
WITH days AS ({_DAYS}),
na AS (SELECT days.d AS day, 'needs_attention' AS job FROM days, irb_submissions
       WHERE {_irb_due('days.d', 61, 'OK', 'needsattentionsent')}
         AND (days.d = DATE '2002-01-01' OR NOT {_irb_due(_PREV, 61, 'OK', 'needsattentionsent')})),
cr AS (SELECT days.d, 'critical' FROM days, irb_submissions
       WHERE {_irb_due('days.d', 31, 'Needs Attention', 'criticalsent')}
         AND (days.d = DATE '2002-01-01' OR NOT {_irb_due(_PREV, 31, 'Needs Attention', 'criticalsent')})),
c1 AS (SELECT days.d, 'cert_reminder' FROM days, ({_certs_sql('60')}) c
       WHERE {_cert_due('days.d', 0, 30)} AND (days.d = DATE '2002-01-01' OR NOT {_cert_due(_PREV, 0, 30)})),
c2 AS (SELECT days.d, 'cert_final' FROM days, ({_certs_sql('30')}) c
       WHERE {_cert_due('days.d', 0, 7)} AND (days.d = DATE '2002-01-01' OR NOT {_cert_due(_PREV, 0, 7)})),
u AS (SELECT * FROM na UNION ALL SELECT * FROM cr UNION ALL SELECT * FROM c1 UNION ALL SELECT * FROM c2)
SELECT day, job, CAST(count(*) AS BIGINT) AS newly_due FROM u GROUP BY day, job
"""
