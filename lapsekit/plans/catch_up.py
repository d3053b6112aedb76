"""Replaying missed run days after an outage, in one pass.

Replaying day by day would be one full job per day, each on the state the
previous day left. Because every notice counts as delivered and state only
moves forward, the replay has a closed form:

* A stage fires on day ``d`` exactly when some contacted row first becomes
  due on ``d`` (a row due earlier would already have fired its stage), so
  the stage's firing days are the distinct first-due days of contacted
  rows.
* Every due row, with or without contact, advances on the first firing day
  on or after its own first-due day.

Firing days lie in the replayed date range, so each stage has at most one
per day of the range: a list whose size is fixed by the range, not by the
data. Each row's advance day is the first firing day on or after its own
first-due day, an array expression over that list. The second stage sees
the rows the first advanced on the same day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.text import notice_id, render, iso_date
from lapsekit.operators.contacts import contacted_projects
from lapsekit.operators.grouping import group_recipients, notice_keys, with_admin
from lapsekit.params import RunParams
from lapsekit.plans import certificates
from lapsekit.rules import CRITICAL, NEEDS_ATTENTION, EscalationRule
from lapsekit.sinks.outbox import write_outbox
from lapsekit.sinks.store import Store, written
from lapsekit.sinks.versions import VersionedTable
from lapsekit.sources.tables import conform
from lapsekit import schemas


def firing_days(rows: DataFrame, first_due: Column, eligible: Column, end: dt.date) -> list[dt.date]:
    """The stage's firing days: distinct first-due days of eligible contacted rows up to ``end``.

    At most one value per day of the replayed range, so the list is bounded
    by the range length whatever the data size.
    """
    days = rows.where(F.col("_contacted") & F.coalesce(eligible, F.lit(False))).select(first_due.alias("d"))
    return sorted(r["d"] for r in days.where(F.col("d") <= F.lit(end)).distinct().collect())


def next_firing(days: list[dt.date], first_due: Column) -> Column:
    """The first firing day on or after ``first_due`` (NULL when none).

    A CASE over the sorted days: plain generated code, one comparison per
    firing day at most.
    """
    out = None
    for d in days:
        out = F.when(first_due <= F.lit(d), F.lit(d)) if out is None else out.when(first_due <= F.lit(d), F.lit(d))
    return out if out is not None else F.lit(None).cast("date")


def escalation_replay(
    submissions: DataFrame, projectemails: DataFrame, start: dt.date, end: dt.date,
    first: EscalationRule = NEEDS_ATTENTION, second: EscalationRule = CRITICAL, keep: Sequence[str] = (),
) -> DataFrame:
    """Per approval row: the day each stage advanced it (NULL if never) and its final state, with the columns ``keep``.

    Two small aggregations over the contacted rows find each stage's firing
    days; the result itself is one projection over the table, with no join
    and no shuffle.
    """
    # Written by itself, so that the join with it can split the approvals of a very large study.
    contacted = written(contacted_projects(projectemails).withColumn("_contacted", F.lit(True)), "contacted")
    with_contact = submissions.join(contacted, "project", "left").withColumn(
        "_contacted", F.coalesce("_contacted", F.lit(False))
    )
    e = F.col("expiry_date")
    elig1 = F.coalesce(e.isNotNull() & (F.col("expirystatus") == first.status) & (F.col(first.flag) == 0), F.lit(False))
    t1 = F.greatest(F.lit(start), F.date_sub(e, first.window_days))
    fires1 = firing_days(with_contact, t1, elig1, end)
    avail = (
        F.when((F.col("expirystatus") == second.status) & (F.col(second.flag) == 0), F.lit(start))
        .when(F.col("na_date").isNotNull() & (F.col(second.flag) == 0), F.col("na_date"))
    )
    elig2 = F.coalesce(e.isNotNull() & F.col("_avail").isNotNull(), F.lit(False))
    t2 = F.greatest(F.col("_avail"), F.date_sub(e, second.window_days))

    def staged(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_t1", t1)
            .withColumn("na_date", F.when(elig1, next_firing(fires1, F.col("_t1"))))
            .withColumn("_avail", avail)
            .withColumn("_t2", t2)
        )

    fires2 = firing_days(staged(with_contact), F.col("_t2"), elig2, end)
    rows = staged(submissions).withColumn("critical_date", F.when(elig2, next_firing(fires2, F.col("_t2"))))
    return rows.select(
        "submission_id", "project", "regbody", "expiry_date",
        F.when(F.col("critical_date").isNotNull(), F.lit(second.next_status))
        .when(F.col("na_date").isNotNull(), F.lit(first.next_status))
        .otherwise(F.col("expirystatus")).alias("expirystatus"),
        F.when(F.col("na_date").isNotNull(), F.lit(1)).otherwise(F.col(first.flag)).cast("int").alias(first.flag),
        F.when(F.col("critical_date").isNotNull(), F.lit(1)).otherwise(F.col(second.flag)).cast("int").alias(second.flag),
        "na_date", "critical_date", *keep,
    )


def spans(start: dt.date, end: dt.date, days: int) -> list[tuple[dt.date, dt.date]]:
    """First and last day of the parts of ``start`` to ``end``, each of at most ``days`` days."""
    firsts = [start + dt.timedelta(days=n) for n in range(0, (end - start).days + 1, days)]
    return [(first, min(end, first + dt.timedelta(days=days - 1))) for first in firsts]


def resumed_escalation(
    submissions: DataFrame, projectemails: DataFrame, end: dt.date, params: RunParams, store: Store, state: str, days: int = 31,
) -> Iterator[tuple[dt.date, DataFrame]]:
    """Replay both stages from the run day to ``end``, some days at a time; yields each part's last day and the state after it.

    Each part starts from the table version that the one before it left. Its
    notices are in the outbox before its version counts, so a restart on the
    same ``state`` of the tables goes on after the last completed part.
    """
    versions = VersionedTable(submissions.sparkSession, store.table("escalation_replay"))
    never = F.lit(None).cast("date")
    rows = submissions.withColumns({"na_date": never, "critical_date": never})
    for first, last in spans(params.as_of, end, days):
        before = {"na_date": "na_before", "critical_date": "critical_before"}
        note = f"{state} {first} to {last}"
        if versions.find(note) is None:
            replayed = escalation_replay(rows.withColumnsRenamed(before), projectemails, first, last, keep=tuple(before.values()))
            after = replayed.withColumns({new: F.coalesce(old, new) for new, old in before.items()}).drop(*before.values())
            jobs = [NEEDS_ATTENTION.job, CRITICAL.job]
            versions.write(after, note, before=lambda r, first=first, last=last: write_outbox(
                replay_notices(r, projectemails, params, since=first), store.outbox, jobs, first, last))
        rows = versions.read(versions.find(note))
        yield last, rows


def resumed_certificates(
    investigators: DataFrame, end: dt.date, params: RunParams, store: Store, state: str, days: int = 31,
) -> Iterator[tuple[dt.date, DataFrame]]:
    """Replay the certificate runs like :func:`resumed_escalation`; yields each part's last day and its notices."""
    versions = VersionedTable(investigators.sparkSession, store.table("certificate_replay"))
    for first, last in spans(params.as_of, end, days):
        sent = certificates.catch_up(investigators, params.as_of, last).where(F.col("run_date") >= F.lit(first))
        yield last, versions.read(versions.write_once(sent, f"{state} {first} to {last}"))


def replay_notices(replayed: DataFrame, projectemails: DataFrame, params: RunParams, since: dt.date | None = None,
                   first: EscalationRule = NEEDS_ATTENTION, second: EscalationRule = CRITICAL) -> DataFrame:
    """Outbox rows of every replayed day from ``since``: each stage's notices on each firing day."""
    parts = []
    for rule, day in ((first, "na_date"), (second, "critical_date")):
        replays = F.col(day).isNotNull() if since is None else F.col(day) >= F.lit(since)
        due = replayed.where(replays).select(F.col(day).alias("run_date"), "project", "regbody", "expiry_date")
        keyed = notice_keys(due, ["run_date", "project", "regbody", "expiry_date"])
        with_r = group_recipients(keyed, projectemails)
        parts.append(with_r.select(
            notice_id(F.lit(rule.job), F.col("run_date"), F.lit("reminder"), "project", "regbody", "expiry_date").alias("notice_id"),
            "run_date", F.lit(rule.job).alias("job"), F.lit("reminder").alias("kind"),
            "project", "regbody", "expiry_date", F.lit(params.sender).alias("sender"),
            with_admin("recipients", params.admin).alias("recipients"),
            render(rule.subject, "project", "regbody").alias("subject"),
            render(rule.body, "project", "regbody", iso_date("expiry_date")).alias("body"),
        ))
    return conform(parts[0].unionByName(parts[1]), schemas.OUTBOX)
