"""Closing a run day, so that the next one starts from the state it left.

A day's delivery reports decide which approvals advance and which certificate
flags are set. These changes are worked out from the due records alone and
kept as one keyed list, which the operational database can apply as well;
applied to the tables, they give the state that the next day's jobs read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit import schemas
from lapsekit.params import RunParams
from lapsekit.plans import certificates, daily, escalation
from lapsekit.plans.daily import FIRST_STATE
from lapsekit.rules import CERTIFICATE_RULES, CERTIFICATES, ESCALATION_RULES, CertificateRule, EscalationRule
from lapsekit.sinks.store import Store, try_read
from lapsekit.sinks.tables import append_table
from lapsekit.sinks.versions import VersionedTable

#: Key of each table that a run day changes, and the columns that change.
CHANGED = {
    "irb_submissions": ("submission_id", ("expirystatus", *[r.flag for r in ESCALATION_RULES])),
    "investigators": ("investigator_id", tuple(r.flag_column(c) for r in CERTIFICATE_RULES for c in CERTIFICATES)),
}


def _change(column: str, old: Column, new: object) -> Column:
    return F.struct(F.lit(column).alias("column_name"), old.cast("string").alias("old_value"), F.lit(str(new)).alias("new_value"))


def escalation_changes(tables: Mapping[str, DataFrame], rule: EscalationRule, params: RunParams) -> DataFrame:
    """Status and flag of every approval that the stage's deliveries move.

    Only due rows are read. Each of them changes both values, as it was in the
    stage before with its flag at 0.
    """
    moved = escalation.moved_submissions(tables["irb_submissions"], tables["projectemails"], tables["deliveries"], rule, params)
    changes = F.array(_change("expirystatus", F.col("expirystatus"), rule.next_status), _change(rule.flag, F.col(rule.flag), 1))
    return moved.select(F.lit("irb_submissions").alias("table_name"), F.col("submission_id").alias("record_id"), F.inline(changes))


def certificate_changes(tables: Mapping[str, DataFrame], rule: CertificateRule, params: RunParams) -> DataFrame:
    """The rule's flag of every certificate whose reminder was delivered."""
    due = certificates.due_certificates(tables["investigators"], rule, params).select(*certificates.NOTICE_KEY, F.col(rule.flag).alias("old"))
    outcomes = certificates.delivered_notices(due, tables["deliveries"], rule, params)
    flag = F.create_map(*[F.lit(part) for c in CERTIFICATES for part in (c.name, rule.flag_column(c))])[F.col("cert")]
    return outcomes.where(F.col("outcome") == "delivered").select(
        F.lit("investigators").alias("table_name"), F.col("investigator_id").alias("record_id"), flag.alias("column_name"),
        F.col("old").cast("string").alias("old_value"), F.lit("1").alias("new_value"))


def day_changes(tables: Mapping[str, DataFrame], params: RunParams) -> DataFrame:
    """Every value that the day's deliveries change, one row per record and column.

    The four jobs work on the tables as given and never change the same
    value: an approval is in one stage, and each certificate rule has flags of its own.
    """
    parts = [escalation_changes(tables, rule, params) for rule in ESCALATION_RULES]
    parts += [certificate_changes(tables, rule, params) for rule in CERTIFICATE_RULES]
    return reduce(DataFrame.unionByName, parts)


def apply_changes(rows: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """``rows`` of ``table`` with each listed value set; applying a list twice changes nothing more."""
    key, columns = CHANGED[table]
    new = changes.where(F.col("table_name") == table).groupBy("record_id").agg(
        F.map_from_entries(F.collect_set(F.struct("column_name", "new_value"))).alias("_new"))
    joined = rows.join(new, F.col(key) == F.col("record_id"), "left")
    types = {f.name: f.dataType for f in rows.schema}
    return joined.select(*[
        F.when(F.map_contains_key("_new", c), F.col("_new")[c].cast(types[c])).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in rows.columns
    ])


def recorded_changes(spark: SparkSession, tables: Mapping[str, DataFrame], params: RunParams, store: Store, state: str = FIRST_STATE) -> DataFrame:
    """The day's change list, worked out and written once per run day and ``state`` of the tables."""
    path = f"{store.root}/day_changes"

    def kept() -> DataFrame | None:
        every = try_read(spark, path, schemas.DAY_CHANGES)
        return None if every is None else every.where((F.col("run_date") == F.lit(params.as_of)) & (F.col("state") == state))

    found = kept()
    if found is None or found.isEmpty():
        changes = day_changes(tables, params).withColumns({"run_date": F.lit(params.as_of), "state": F.lit(state)})
        append_table(changes, store.root, "day_changes", ("run_date", "state"))
        found = kept()
    return found.drop("run_date", "state")


def close_day(spark: SparkSession, tables: Mapping[str, DataFrame], params: RunParams, store: Store, state: str = FIRST_STATE) -> dict[str, DataFrame]:
    """The tables as the day leaves them, the changed ones written as new versions.

    A day closed before on the same ``state`` is not closed again: its versions are
    read back.
    """
    changes = recorded_changes(spark, tables, params, store, state)
    closed = dict(tables)
    for name in CHANGED:
        versions = VersionedTable(spark, store.table(name))
        closed[name] = versions.read(versions.write_once(apply_changes(tables[name], changes, name), f"closed {params.as_of} {state}"))
    return closed


def next_day(spark: SparkSession, tables: Mapping[str, DataFrame], params: RunParams, store: Store, state: str = FIRST_STATE) -> DataFrame:
    """Close ``params``' day, run all four jobs of the following day on what it left, and return their messages.

    The messages go to the store's outbox, none twice.
    """
    closed = close_day(spark, tables, params, store, state)
    following = params.on(params.as_of + dt.timedelta(days=1))
    after = f"{state}+{params.as_of}"
    daily.run_day(spark, closed, following, store, state=after)
    return daily.day_messages(spark, closed, following, store, after)
