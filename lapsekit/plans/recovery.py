"""Recovering reminders that nobody received although their records are marked as reminded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.params import RunParams
from lapsekit.plans import closing, daily, follow_up
from lapsekit.rules import CERTIFICATE_RULES, CERTIFICATES, CRITICAL, NEEDS_ATTENTION
from lapsekit.sinks.outbox import write_outbox
from lapsekit.sinks.store import Store, written
from lapsekit.sinks.versions import VersionedTable


def resets(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Changes that take back every sent flag no delivery report confirms, and the stage it stood for.

    An approval whose both notices were lost goes back two stages.
    """
    lost = written(follow_up.sent_flag_audit(tables["irb_submissions"], tables["investigators"], tables["deliveries"]).where(
        F.col("finding") == "never_delivered"), "never-delivered")
    flags = {f"{rule.job} {c.name}": rule.flag_column(c) for rule in CERTIFICATE_RULES for c in CERTIFICATES}
    names = F.create_map(*[F.lit(part) for pair in flags.items() for part in pair])
    people = lost.where("cert IS NOT NULL").select(
        F.lit("investigators").alias("table_name"), "record_id", names[F.concat_ws(" ", "job", "cert")].alias("column_name"),
        F.lit("1").alias("old_value"), F.lit("0").alias("new_value"))

    jobs = lost.where("cert IS NULL").groupBy("record_id").agg(F.collect_set("job").alias("jobs"))
    rows = tables["irb_submissions"].select(F.col("submission_id").alias("record_id"), "expirystatus").join(jobs, "record_id")
    status = F.col("expirystatus")
    for rule in (CRITICAL, NEEDS_ATTENTION):
        status = F.when(F.array_contains("jobs", rule.job) & (status == rule.next_status), F.lit(rule.status)).otherwise(status)

    def change(column: str, old, new, changed):
        return F.when(changed, F.struct(F.lit(column).alias("column_name"), old.alias("old_value"), new.alias("new_value")))

    changes = [change(rule.flag, F.lit("1"), F.lit("0"), F.array_contains("jobs", rule.job)) for rule in (NEEDS_ATTENTION, CRITICAL)]
    changes.append(change("expirystatus", F.col("expirystatus"), status, ~status.eqNullSafe(F.col("expirystatus"))))
    approvals = rows.select(F.lit("irb_submissions").alias("table_name"), "record_id", F.inline(F.array_compact(F.array(*changes))))
    return people.unionByName(approvals)


def missed_reminders(spark: SparkSession, tables: Mapping[str, DataFrame], params: RunParams, store: Store, state: str) -> DataFrame:
    """Reset the unconfirmed records in new table versions and send the notices that are due only then.

    The resets are kept with their old and new values.
    """
    log = VersionedTable(spark, store.table("resets"))
    changes = log.read(log.write_once(resets(tables), state))
    reset = dict(tables)
    for name in closing.CHANGED:
        versions = VersionedTable(spark, store.table(name))
        reset[name] = versions.read(versions.write_once(closing.apply_changes(tables[name], changes, name), f"reset {state}"))
    given = daily.day_messages(spark, tables, params, store, state).select("job", "notice_id")
    owed = daily.day_messages(spark, reset, params, store, f"{state}+owed", known=given).where(F.col("kind") == "reminder")
    write_outbox(owed, store.outbox, [rule.job for rule in daily.ORDER], params.as_of)
    return owed
