"""Outbox rows and audit events shared by the reminder jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit import schemas
from lapsekit.functions.text import notice_id, stable_id
from lapsekit.params import RunParams
from lapsekit.sinks.outbox import append_new
from lapsekit.sources.tables import conform
from lapsekit.functions.dates import timestamp_literal

KEY_COLUMNS = ("project", "regbody", "expiry_date", "investigator_id", "cert")


def heartbeat(notices: DataFrame, job: str, subject: str, body: str, params: RunParams) -> DataFrame:
    """One heartbeat message to the monitor when ``notices`` is empty, else no row.

    A global count has a partial phase in every task, so this never gathers
    the notices themselves.
    """
    empty = notices.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
    return conform(
        empty.select(
            notice_id(F.lit(job), F.lit(params.as_of), F.lit("heartbeat")).alias("notice_id"),
            F.lit(params.as_of).alias("run_date"),
            F.lit(job).alias("job"),
            F.lit("heartbeat").alias("kind"),
            F.lit(params.sender).alias("sender"),
            F.array(F.lit(params.monitor)).alias("recipients"),
            F.lit(subject).alias("subject"),
            F.lit(body).alias("body"),
        ),
        schemas.OUTBOX,
    )


def message_events(messages: DataFrame, params: RunParams) -> DataFrame:
    """One 'queued' audit event per outbox message (notice or heartbeat)."""
    event = F.when(F.col("kind") == "heartbeat", F.lit("heartbeat")).otherwise(F.lit("queued"))
    return conform(
        messages.select(
            stable_id(F.col("notice_id"), event).alias("event_id"),
            "run_date", "job", event.alias("event"),
            timestamp_literal(params.run_ts).alias("event_ts"),
            "notice_id", *KEY_COLUMNS,
            F.array_join("recipients", ";").alias("recipients"),
        ),
        schemas.AUDIT_EVENTS,
    )


def run_event(spark, job: str, event: str, row_count: int | None, params: RunParams, detail: str | None = None) -> DataFrame:
    """A job-level audit event (run start, notice count, rows updated), one for each ``detail``."""
    named = [F.lit(part) for part in (job, params.as_of, event, detail) if part is not None]
    df = spark.range(1).select(
        stable_id(*named).alias("event_id"),
        F.lit(params.as_of).alias("run_date"),
        F.lit(job).alias("job"),
        F.lit(event).alias("event"),
        timestamp_literal(params.run_ts).alias("event_ts"),
        F.lit(row_count).cast("long").alias("row_count"),
        F.lit(detail).cast("string").alias("detail"),
    )
    return conform(df, schemas.AUDIT_EVENTS)


def append_audit(events: DataFrame, path: str, params: RunParams, *jobs: str) -> None:
    """Append audit events of ``jobs`` on the run day that are not yet recorded (by ``event_id``)."""
    append_new(events, path, "event_id", schemas.AUDIT_EVENTS, jobs, params.as_of)
