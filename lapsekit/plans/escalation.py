"""Approval escalation: renewal notices per study, board and expiry date.

First stage (``NEEDS_ATTENTION``): approvals in status OK ending within 61
days. Second stage (``CRITICAL``): approvals in Needs Attention ending within
31 days. Overdue approvals stay due until escalated. Each distinct
(project, regbody, expiry_date) of due approvals with at least one contact
is one notice to all of the project's contacts plus the administrator; the
stage's state changes only once deliveries report back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.dates import due_within
from lapsekit.functions.predicates import in_stage
from lapsekit.functions.text import iso_date, notice_id, render
from lapsekit.operators.contacts import contacted_projects
from lapsekit.operators.grouping import group_recipients, notice_keys, with_admin, without_known
from lapsekit.operators.outcomes import day_reports
from lapsekit.operators.ranking import with_global_rank
from lapsekit.operators.state import advance_all, advance_delivered
from lapsekit.params import RunParams
from lapsekit.plans import messages
from lapsekit import schemas
from lapsekit.rules import CRITICAL, NEEDS_ATTENTION, EscalationRule
from lapsekit.sinks.outbox import write_outbox
from lapsekit.sinks.store import Store
from lapsekit.sinks.versions import VersionedTable

NOTICE_KEY = ("project", "regbody", "expiry_date")
NOTICE_COLUMNS = (
    "run_date", "job", "kind", "project", "regbody", "expiry_date", "sender",
    "recipients", "notice_rank", "subject", "body",
)


def due_condition(rule: EscalationRule, params: RunParams) -> Column:
    """Due under ``rule`` on the run day: window, status and flag exactly 0."""
    return (
        F.col("expiry_date").isNotNull()
        & due_within("expiry_date", params.as_of, rule.window_days)
        & in_stage("expirystatus", rule.status, rule.flag)
    )


def due_submissions(submissions: DataFrame, rule: EscalationRule, params: RunParams) -> DataFrame:
    """Approval rows due under ``rule``; the predicate reaches the Parquet scan."""
    return submissions.where(due_condition(rule, params))


def escalation_notices(
    submissions: DataFrame, projectemails: DataFrame, rule: EscalationRule, params: RunParams, known: DataFrame | None = None,
) -> DataFrame:
    """The stage's notices for the run day, one per notice key, ranked; those in ``known`` (by ``notice_id``) are left out.

    Due rows are first reduced to one row per key (with their count), so a
    study with thousands of due rows is collapsed map-side before any
    shuffle. The keys are ranked by themselves. Contacts are attached per
    project afterwards, and the recipient list is expanded without
    materialising the (due row, contact) pairs.
    """
    keyed = notice_keys(due_submissions(submissions, rule, params).select(*NOTICE_KEY), NOTICE_KEY)
    reachable = keyed.join(contacted_projects(projectemails), "project", "left_semi")
    ranked = with_global_rank(reachable, ["expiry_date", "project", "regbody"], name="notice_rank")
    identity = notice_id(F.lit(rule.job), F.lit(params.as_of), F.lit("reminder"), *NOTICE_KEY)
    if known is not None:
        ranked = without_known(ranked, identity, known)
    return group_recipients(ranked, projectemails).select(
        identity.alias("notice_id"),
        F.lit(params.as_of).alias("run_date"),
        F.lit(rule.job).alias("job"),
        F.lit("reminder").alias("kind"),
        *NOTICE_KEY,
        F.lit(params.sender).alias("sender"),
        with_admin("recipients", params.admin).alias("recipients"),
        F.col("notice_rank").cast("int").alias("notice_rank"),
        render(rule.subject, "project", "regbody").alias("subject"),
        render(rule.body, "project", "regbody", iso_date("expiry_date")).alias("body"),
        "due_rows",
    )


def run_notices(
    spark: SparkSession, submissions: DataFrame, projectemails: DataFrame,
    rule: EscalationRule, params: RunParams, store: Store,
) -> DataFrame:
    """Write the stage's notices, or its heartbeat, to the outbox and audit trail.

    Returns the notices due on the tables as given. A rerun for the same day
    adds no outbox rows and no audit events; after a change to the tables it
    adds the new notices only.
    """
    notices = escalation_notices(submissions, projectemails, rule, params).drop("due_rows")
    beat = messages.heartbeat(notices, rule.job, rule.heartbeat_subject, rule.heartbeat_body, params)
    out = notices.unionByName(beat, allowMissingColumns=True)
    write_outbox(out, store.outbox, [rule.job], params.as_of)
    events = messages.message_events(out, params).unionByName(
        messages.run_event(spark, rule.job, "notices", notices.count(), params)
    )
    messages.append_audit(events, store.audit, params, rule.job)
    return notices


def delivered_keys(notices: DataFrame, deliveries: DataFrame, rule: EscalationRule, params: RunParams) -> DataFrame:
    """Notice keys of the day with a successful reminder report (NULL matches NULL)."""
    ok = day_reports(deliveries, rule.job, params.as_of).where(F.col("ok") == F.lit(True))
    ok_keys = ok.select(*[F.col(k).alias(f"_d_{k}") for k in NOTICE_KEY]).distinct()
    cond = None
    for k in NOTICE_KEY:
        c = notices[k].eqNullSafe(ok_keys[f"_d_{k}"])
        cond = c if cond is None else cond & c
    return notices.join(ok_keys, cond, "left_semi").select(*NOTICE_KEY)


def notice_key_rows(submissions: DataFrame, projectemails: DataFrame, rule: EscalationRule, params: RunParams) -> DataFrame:
    """Distinct keys of the stage's notices, without rendering messages."""
    keys = due_submissions(submissions, rule, params).select(*NOTICE_KEY).distinct()
    return keys.join(contacted_projects(projectemails), "project", "left_semi")


def advance(
    submissions: DataFrame, projectemails: DataFrame, deliveries: DataFrame,
    rule: EscalationRule, params: RunParams, scope: str = "all_due",
) -> DataFrame:
    """The approvals table after the stage's deliveries are known.

    ``scope="all_due"``: once any notice of the day was delivered, every due
    row (with or without contact) moves to the next stage; with none
    delivered nothing changes. ``scope="delivered"``: only due rows whose own
    notice was delivered move, so none escalates without a reminder.
    """
    return _advance(submissions, projectemails, deliveries, rule, params, scope)[0]


def moved_submissions(
    submissions: DataFrame, projectemails: DataFrame, deliveries: DataFrame, rule: EscalationRule, params: RunParams, scope: str = "all_due",
) -> DataFrame:
    """The rows that :func:`advance` moves, as they were before."""
    return _advance(submissions, projectemails, deliveries, rule, params, scope)[1]


def _advance(submissions, projectemails, deliveries, rule, params, scope):
    keys = delivered_keys(notice_key_rows(submissions, projectemails, rule, params), deliveries, rule, params)
    due = due_condition(rule, params)
    if scope == "all_due":
        fired = keys.limit(1).count() > 0
        moved = due_submissions(submissions, rule, params) if fired else submissions.limit(0)
        return advance_all(submissions, due, rule, fired), moved
    if scope == "delivered":
        d = due_submissions(submissions, rule, params)
        k2 = keys.select(*[F.col(k).alias(f"_k_{k}") for k in NOTICE_KEY])
        moved = d.join(k2, [d[k].eqNullSafe(k2[f"_k_{k}"]) for k in NOTICE_KEY], "left_semi")
        return advance_delivered(submissions, due, rule, keys), moved
    raise ValueError(f"unknown scope {scope!r}")


def run_advance(
    spark: SparkSession, submissions: DataFrame, projectemails: DataFrame, deliveries: DataFrame,
    rule: EscalationRule, params: RunParams, store: Store, scope: str = "all_due",
) -> DataFrame:
    """Write the advanced approvals as a new table version; audit the changed-row count.

    The input table is only read, never overwritten. A due row always
    changes when it moves (its status and flag were not yet the new ones),
    so the changed count is the count of moved rows: no join of the old
    and new table is needed. Returns the new version as read back.
    """
    after, moved = _advance(submissions, projectemails, deliveries, rule, params, scope)
    table = VersionedTable(spark, store.table("irb_submissions"))
    version = table.write(after, note=f"{rule.job} {scope} {params.as_of}")
    messages.append_audit(messages.run_event(spark, rule.job, "updated", moved.count(), params), store.audit, params, rule.job)
    return table.read(version)


# ------------------------------------------------------------- reference SQL

def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _due_sql(rule: EscalationRule) -> str:
    return (
        f"expiry_date IS NOT NULL AND date_diff('day', DATE '2002-01-01', expiry_date) <= {rule.window_days} "
        f"AND expirystatus = {_lit(rule.status)} AND {rule.flag} = 0"
    )


def _notices_sql(rule: EscalationRule) -> str:
    return f"""
WITH due AS (
  SELECT project, regbody, expiry_date FROM irb_submissions WHERE {_due_sql(rule)}
), pairs AS (
  SELECT d.project, d.regbody, d.expiry_date, c.emailaddress
  FROM due d JOIN projectemails c ON c.project = d.project
  WHERE c.emailaddress IS NOT NULL
), keyed AS (
  SELECT project, regbody, expiry_date, list(emailaddress ORDER BY emailaddress) AS addrs
  FROM pairs GROUP BY project, regbody, expiry_date
)
SELECT DATE '2002-01-01' AS run_date, {_lit(rule.job)} AS job, 'reminder' AS kind,
       project, regbody, expiry_date, 'reminders@example.org' AS sender,
       list_append(addrs, 'admin@example.org') AS recipients,
       CAST(row_number() OVER (ORDER BY expiry_date, project, regbody NULLS FIRST) AS INTEGER) AS notice_rank,
       printf({_lit(rule.subject)}, project, coalesce(regbody, '')) AS subject,
       printf({_lit(rule.body)}, project, coalesce(regbody, ''), strftime(expiry_date, '%Y-%m-%d')) AS body
FROM keyed
"""


def _advance_sql(rule: EscalationRule, scope: str) -> str:
    cols = schemas.IRB_SUBMISSIONS.fieldNames()
    if scope == "all_due":
        hit = f"({_due_sql(rule)}) AND (SELECT count(*) > 0 FROM delivered)"
    else:
        hit = (
            f"({_due_sql(rule)}) AND EXISTS (SELECT 1 FROM delivered k WHERE k.project = s.project "
            "AND k.regbody IS NOT DISTINCT FROM s.regbody AND k.expiry_date = s.expiry_date)"
        )
    select = []
    for c in cols:
        if c == "expirystatus":
            select.append(f"CASE WHEN {hit} THEN {_lit(rule.next_status)} ELSE expirystatus END AS expirystatus")
        elif c == rule.flag:
            select.append(f"CASE WHEN {hit} THEN 1 ELSE {c} END AS {c}")
        else:
            select.append(c)
    return f"""
WITH notices AS (
  SELECT DISTINCT project, regbody, expiry_date FROM irb_submissions
  WHERE {_due_sql(rule)}
    AND project IN (SELECT project FROM projectemails WHERE emailaddress IS NOT NULL)
), delivered AS (
  SELECT * FROM notices n WHERE EXISTS (
    SELECT 1 FROM deliveries d
    WHERE d.job = {_lit(rule.job)} AND d.kind = 'reminder' AND d.run_date = DATE '2002-01-01' AND d.ok
      AND d.project IS NOT DISTINCT FROM n.project AND d.regbody IS NOT DISTINCT FROM n.regbody
      AND d.expiry_date IS NOT DISTINCT FROM n.expiry_date)
)
SELECT {", ".join(select)} FROM irb_submissions s
"""


NEEDS_ATTENTION_NOTICES_SQL = _notices_sql(NEEDS_ATTENTION)
CRITICAL_NOTICES_SQL = _notices_sql(CRITICAL)
NEEDS_ATTENTION_ADVANCE_SQL = _advance_sql(NEEDS_ATTENTION, "all_due")
NEEDS_ATTENTION_ADVANCE_DELIVERED_SQL = _advance_sql(NEEDS_ATTENTION, "delivered")
CRITICAL_ADVANCE_SQL = _advance_sql(CRITICAL, "all_due")
CRITICAL_ADVANCE_DELIVERED_SQL = _advance_sql(CRITICAL, "delivered")
