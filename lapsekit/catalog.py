"""Named jobs over a folder of tables: each takes ``(spark, root)``.

``root`` holds one Parquet file (or folder) per table, named after the
table. Every function reads what it needs with declared schemas, runs with
the run parameters given as ``params`` (by default the standard ones:
reporting day 2002-01-01, run time 06:00, user ``migration``) and returns a
DataFrame. Jobs that write (outbox, audit
trail, table versions, published loads, stream state) write to the store that
all runs of the job over the same folder share, and return what is there, as
read back: a rerun adds nothing twice and a restart goes on where it stopped.
"""

from __future__ import annotations

import datetime as dt
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit import schemas
from lapsekit.operators.anti import insert_missing, missing_rows, orphan_rows
from lapsekit.params import DEFAULT, RunParams
from lapsekit.plans import (
    approvals, catch_up, certificates, closing, contacts, corrections, daily, deliveries, digests, escalation, follow_up, forecast, identities,
    inserts, integrity, mailboxes, message_parts, migration, outcomes, overview, people, pseudonyms, recovery, repair, suggestions, transfers,
)
from lapsekit.rules import CRITICAL, FINAL, NEEDS_ATTENTION, REMINDER
from lapsekit.sinks.outbox import read_outbox
from lapsekit.sinks.store import Store, written
from lapsekit.sinks.versions import VersionedTable
from lapsekit.sources.tables import ParquetSource, empty_table
from lapsekit.streaming import deliveries as streams

P = DEFAULT
#: Legacy approvals submitted from this day on are found by the second load only.
SECOND_LOAD = dt.date(2001, 7, 1)


def _src(spark: SparkSession, root: str) -> ParquetSource:
    return ParquetSource(spark, root)


def _tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    s = _src(spark, root)
    return {n: s.read(n) for n in names}


def _new_version(spark: SparkSession, root: str, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the next version of table ``name``; read it back."""
    table = VersionedTable(spark, Store.lasting(spark, root, name).table(name))
    return table.read(table.write(df, note=name))


# ---------------------------------------------------------------- escalation

def needs_attention_notices(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """First-stage renewal notices of the day, appended to the outbox (or its heartbeat)."""
    t = _tables(spark, root, "irb_submissions", "projectemails")
    out = escalation.run_notices(spark, t["irb_submissions"], t["projectemails"], NEEDS_ATTENTION, params, Store.lasting(spark, root, "needs_attention"))
    return out.select(*escalation.NOTICE_COLUMNS)


def critical_notices(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Second-stage renewal notices of the day, appended to the outbox (or its heartbeat)."""
    t = _tables(spark, root, "irb_submissions", "projectemails")
    out = escalation.run_notices(spark, t["irb_submissions"], t["projectemails"], CRITICAL, params, Store.lasting(spark, root, "critical"))
    return out.select(*escalation.NOTICE_COLUMNS)


def _advance(spark, root, rule, scope, params=P):
    t = _tables(spark, root, "irb_submissions", "projectemails", "deliveries")
    store = Store.lasting(spark, root, rule.job if scope == "all_due" else f"{rule.job}_{scope}")
    return escalation.run_advance(
        spark, t["irb_submissions"], t["projectemails"], t["deliveries"], rule, params, store, scope
    ).select(*schemas.IRB_SUBMISSIONS.fieldNames())


def needs_attention_advance(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Approvals after the first stage: every due row moves once any notice was delivered."""
    return _advance(spark, root, NEEDS_ATTENTION, "all_due", params)


def needs_attention_advance_delivered(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Approvals after the first stage, moving only rows whose own notice was delivered."""
    return _advance(spark, root, NEEDS_ATTENTION, "delivered", params)


def critical_advance(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Approvals after the second stage: every due row moves once any notice was delivered."""
    return _advance(spark, root, CRITICAL, "all_due", params)


def critical_advance_delivered(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Approvals after the second stage, moving only rows whose own notice was delivered."""
    return _advance(spark, root, CRITICAL, "delivered", params)


def due_submission_contacts(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Pairs of first-stage due approvals and their project's contact rows."""
    t = _tables(spark, root, "irb_submissions", "projectemails")
    return contacts.due_submission_contacts(t["irb_submissions"], t["projectemails"], params)


def due_without_contact(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """First-stage due approvals no notice can reach."""
    t = _tables(spark, root, "irb_submissions", "projectemails")
    return contacts.due_without_contact(t["irb_submissions"], t["projectemails"], params)


def notice_keys_repeated(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """First-stage notice keys standing for two or more due approvals."""
    return contacts.notice_keys_repeated(_src(spark, root).read("irb_submissions"), params)


def regbody_workload(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Per board: the day's first- and second-stage notices."""
    t = _tables(spark, root, "irb_submissions", "projectemails")
    return contacts.regbody_workload(t["irb_submissions"], t["projectemails"], params)


def escalation_catch_up(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Both stages replayed for the 90 days from the run day; each day's notices go to the outbox once."""
    names = ("irb_submissions", "projectemails")
    parts = catch_up.resumed_escalation(
        *_tables(spark, root, *names).values(), params.as_of + dt.timedelta(days=89), params,
        Store.lasting(spark, root, "escalation_catch_up"), _src(spark, root).state(*names))
    for _, result in parts:
        pass
    return result.select("submission_id", "expirystatus", "needsattentionsent", "criticalsent", "na_date", "critical_date")


def contact_digest(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Per contact address: the day's first-stage notices it receives."""
    t = _tables(spark, root, "irb_submissions", "projectemails")
    return contacts.contact_digest(t["irb_submissions"], t["projectemails"], params)


def approx_distinct_recipients(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Estimated distinct addresses the first-stage notices reach per board."""
    t = _tables(spark, root, "irb_submissions", "projectemails")
    return contacts.approx_distinct_recipients(t["irb_submissions"], t["projectemails"], params)


def projects_without_contacts(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Projects without a contact, with their approvals and due approvals."""
    t = _tables(spark, root, "projects", "projectemails", "irb_submissions")
    return contacts.projects_without_contacts(t["projects"], t["projectemails"], t["irb_submissions"], params)


def contact_coverage(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Per board: first-stage due approvals and the share a notice can reach."""
    t = _tables(spark, root, "irb_submissions", "projectemails")
    return contacts.contact_coverage(t["irb_submissions"], t["projectemails"], params)


def address_variants(spark: SparkSession, root: str) -> DataFrame:
    """Contact addresses stored in several case or space variants."""
    return contacts.address_variants(_src(spark, root).read("projectemails"))


# -------------------------------------------------------------- certificates

def _cert_notices(spark, root, rule, params=P):
    inv = _src(spark, root).read("investigators")
    out = certificates.run_notices(spark, inv, rule, params, Store.lasting(spark, root, rule.job))
    return out.select(*certificates.NOTICE_COLUMNS)


def cert_reminder_notices(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Thirty-day certificate reminders of the day, appended to the outbox."""
    return _cert_notices(spark, root, REMINDER, params)


def cert_final_notices(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Final certificate reminders of the day, appended to the outbox."""
    return _cert_notices(spark, root, FINAL, params)


def _mark(spark, root, rule, params=P):
    t = _tables(spark, root, "investigators", "deliveries")
    return certificates.run_mark_sent(spark, t["investigators"], t["deliveries"], rule, params, Store.lasting(spark, root, rule.job)).select(
        *schemas.INVESTIGATORS.fieldNames()
    )


def cert_reminder_mark_sent(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Investigators after the thirty-day reminders' deliveries set their flags."""
    return _mark(spark, root, REMINDER, params)


def cert_final_mark_sent(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Investigators after the final reminders' deliveries set their flags."""
    return _mark(spark, root, FINAL, params)


def certificates_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per investigator and certificate."""
    return certificates.certificates_long(_src(spark, root).read("investigators"))


def cert_due_counts(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Reminders owed per certificate job and certificate, zeros shown."""
    return certificates.due_counts(_src(spark, root).read("investigators"), [REMINDER, FINAL], params)


def uncontactable_investigators(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Investigators owed a reminder whose address is missing or blank."""
    return certificates.uncontactable(_src(spark, root).read("investigators"), params)


def flags_blocking_renewal(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Sent flags that would suppress the next reminder of a renewed certificate."""
    return certificates.flags_blocking_renewal(_src(spark, root).read("investigators"), params)


def cert_status_summary(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Investigators per certificate and status bucket."""
    return certificates.status_summary(_src(spark, root).read("investigators"), params)


def cert_catch_up(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Certificate runs of the 31 days from the run day replayed, every notice delivered."""
    src = _src(spark, root)
    parts = catch_up.resumed_certificates(
        src.read("investigators"), params.as_of + dt.timedelta(days=30), params, Store.lasting(spark, root, "cert_catch_up"), src.state("investigators"))
    return reduce(DataFrame.unionByName, [notices for _, notices in parts])


def shared_mailboxes(spark: SparkSession, root: str) -> DataFrame:
    """Mailboxes shared by several investigators."""
    return certificates.shared_mailboxes(_src(spark, root).read("investigators"))


# ----------------------------------------------------------------- integrity

CURRENT = ("irb_submissions", "projects", "regbodies", "projectemails", "emails", "mta_tracking", "sample_tracking")


def fk_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows per foreign key among the live tables."""
    return integrity.integrity_report(spark, _tables(spark, root, *CURRENT), integrity.CURRENT_KEYS)


def fk_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orphan values per broken key, with their row counts."""
    return integrity.orphan_keys(_tables(spark, root, *CURRENT), integrity.CURRENT_KEYS)


def orphan_key_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The parents that misspelled codes, boards and addresses probably mean."""
    return suggestions.suggested_parents(_tables(spark, root, *CURRENT))


def sample_transfer_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Samples with no transfer agreement for their study and institution."""
    t = _tables(spark, root, "sample_tracking", "mta_tracking")
    return orphan_rows(t["sample_tracking"], t["mta_tracking"], ["project", "mta_institution"]).select(
        "sample_id", "project", "mta_institution"
    )


def samples_without_approval(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Agreements with samples whose study lacks a valid approval: material that must not be shipped."""
    t = _tables(spark, root, "sample_tracking", "mta_tracking", "irb_submissions")
    return transfers.samples_without_approval(t["sample_tracking"], t["mta_tracking"], t["irb_submissions"], params)


def submissions_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations per approval quality rule."""
    t = _tables(spark, root, "irb_submissions", "projects", "regbodies")
    return approvals.quality_report(t["irb_submissions"], t["projects"], t["regbodies"])


def repaired_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Approvals with misspelled study codes, boards and statuses corrected, as a new table version."""
    names = ("irb_submissions", "projects", "regbodies")
    t = _tables(spark, root, *names)
    rows = repair.run_repair(spark, *t.values(), Store.lasting(spark, root, "repair"), _src(spark, root).state(*names))
    return rows.select("submission_id", "project", "regbody", "expirystatus", F.transform("repairs", lambda r: r["column_name"]).alias("repaired"))


def quarantine_bad_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Approvals split into a clean table and a quarantine table, each row there with the rules it breaks."""
    t = _tables(spark, root, "irb_submissions", "projects", "regbodies")
    checked = approvals.with_reasons(t["irb_submissions"], t["projects"], t["regbodies"])
    store = Store.fresh(spark, "quarantine")
    parts = []
    for name, valid in (("clean_submissions", True), ("quarantined_submissions", False)):
        checked.where(F.col("valid") == F.lit(valid)).write.parquet(store.table(name))
        parts.append(spark.read.parquet(store.table(name)).select("submission_id", F.lit(valid).alias("valid"), "reasons"))
    return parts[0].union(parts[1])


# ----------------------------------------------------------------- migration

def legacy_projects_missing(spark: SparkSession, root: str) -> DataFrame:
    """Legacy project rows absent from the live project table."""
    t = _tables(spark, root, "legacy_projects", "projects")
    return missing_rows(t["legacy_projects"], t["projects"], ["project"])


def legacy_contacts_missing(spark: SparkSession, root: str) -> DataFrame:
    """Legacy contact rows whose (project, address) the live table lacks."""
    t = _tables(spark, root, "legacy_projectemails", "projectemails")
    return missing_rows(t["legacy_projectemails"], t["projectemails"], ["project", "emailaddress"])


def legacy_approvals_missing(spark: SparkSession, root: str) -> DataFrame:
    """Legacy approval rows whose (project, regbody) has no live approval."""
    t = _tables(spark, root, "projectbodies", "irb_submissions")
    return missing_rows(t["projectbodies"], t["irb_submissions"], ["project", "regbody"])


def insert_missing_projects(spark: SparkSession, root: str) -> DataFrame:
    """Live projects plus the missing legacy ones, as a new table version."""
    t = _tables(spark, root, "projects", "legacy_projects")
    return _new_version(spark, root, insert_missing(t["projects"], migration.map_projects(t["legacy_projects"]), ["project"]), "projects")


def insert_missing_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Live contacts plus the missing legacy pairs, as a new table version."""
    t = _tables(spark, root, "projectemails", "legacy_projectemails")
    return _new_version(spark, root, insert_missing(t["projectemails"], t["legacy_projectemails"], ["project", "emailaddress"]), "projectemails")


def insert_missing_approvals(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Live approvals plus mapped legacy rows for pairs they lack, as a new table version."""
    t = _tables(spark, root, "irb_submissions", "projectbodies")
    return _new_version(spark, root, migration.load_submissions(t["irb_submissions"], t["projectbodies"], params), "irb_submissions")


def regbody_variants(spark: SparkSession, root: str) -> DataFrame:
    """Board names in approvals that match no board, with their canonical board."""
    t = _tables(spark, root, "irb_submissions", "regbodies")
    return approvals.regbody_variants(t["irb_submissions"], t["regbodies"])


def migrate_projects(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Projects reloaded from the legacy list into the emptied table."""
    t = _tables(spark, root, "legacy_projects")
    emptied = empty_table(spark, schemas.PROJECTS)
    return migration.reload_table("projects", t, emptied, params)


def migrate_projectemails(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Contacts reloaded from the legacy list into the emptied table."""
    t = _tables(spark, root, "legacy_projectemails")
    emptied = empty_table(spark, schemas.PROJECTEMAILS)
    return migration.reload_table("projectemails", t, emptied, params)


def migrate_irb_submissions(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Legacy approvals mapped into the new approvals table with ids 1..N."""
    return migration.migrate_submissions(_src(spark, root).read("projectbodies"), params)


def second_migration(spark: SparkSession, root: str) -> DataFrame:
    """Legacy approvals migrated twice: the second load keeps the ids that the first one gave."""
    src = _src(spark, root)
    rows = src.read("projectbodies").withColumnsRenamed({"submissiondate": "submission_date", "expirydate": "expiry_date"})
    register = identities.IdRegister(spark, f"{Store.lasting(spark, root, 'approval_ids').root}/{src.state('projectbodies')}")
    register.load(rows.where(F.col("submission_date") < F.lit(SECOND_LOAD)), 1)
    return register.load(rows, 2).select("submission_id", *rows.columns, "load")


def migration_key_report(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """The fifteen schema keys checked on the migrated snapshot."""
    snap = migration.migrated_snapshot(spark, _src(spark, root), params)
    return integrity.integrity_report(spark, snap, integrity.SCHEMA_KEYS)


def legacy_migration(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Full migration run: reload, check all keys, publish only when clean."""
    src = _src(spark, root)
    result = migration.migrate(spark, src, src, Store.lasting(spark, root, "migration").root, params)
    return result.summary


def repaired_migration(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Migration of the legacy lists with spellings unified, repeats merged and unmatched rows set aside."""
    src = _src(spark, root)
    return repair.repaired_migration(spark, src, src, Store.lasting(spark, root, "repaired_migration").root, params)


def migration_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Legacy against live approvals per (project, regbody)."""
    t = _tables(spark, root, "projectbodies", "irb_submissions")
    return migration.reconciliation(t["projectbodies"], t["irb_submissions"])


def legacy_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats in each legacy table."""
    return migration.duplicate_rows(_tables(spark, root, "legacy_projects", "legacy_projectemails", "projectbodies"))


def legacy_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Legacy project codes that collide ignoring case and outer spaces."""
    return migration.key_collisions(_src(spark, root).read("legacy_projects"))


LEGACY_TABLES = ("legacy_projects", "legacy_projectemails", "projectbodies", "regbodies", "emails")


def legacy_snapshot_extract(spark: SparkSession, root: str) -> DataFrame:
    """Typed snapshots of the legacy tables, copied before any migration runs."""
    return migration.snapshot(spark, _src(spark, root), LEGACY_TABLES, Store.fresh(spark, "legacy_snapshot").table("snapshots"))


def _inserts(spark: SparkSession, root: str, params: RunParams, name: str) -> dict[str, DataFrame]:
    t = _tables(spark, root, *CURRENT, "legacy_projects", "legacy_projectemails", "projectbodies")
    return inserts.run_inserts(spark, t, params, Store.fresh(spark, name))


def legacy_insert_list(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """New projects, contacts and approvals from the legacy lists that the live database accepts."""
    return inserts.insert_list(_inserts(spark, root, params, "insert_list"))


def state_writeback(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """The day's changed values as keyed updates, and new legacy rows as inserts, for the operational database."""
    return inserts.writeback(day_close_changes(spark, root, params), _inserts(spark, root, params, "writeback"))


# ---------------------------------------------------------------- approvals

def irb_stage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Approvals per status and sent flags combination."""
    return approvals.stage_summary(_src(spark, root).read("irb_submissions"))


def expiry_calendar(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Approvals expiring per board and month of the run day's year."""
    return approvals.expiry_calendar(_src(spark, root).read("irb_submissions"), params.as_of.year)


def renewal_calendar_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Approvals expiring per board, month and stage, and those still to be reminded."""
    return approvals.renewal_calendar_by_stage(_src(spark, root).read("irb_submissions"))


def current_approval_per_study(spark: SparkSession, root: str) -> DataFrame:
    """The latest-expiring approval of each study at each board."""
    return approvals.current_approval(_src(spark, root).read("irb_submissions"))


def lapsed_approvals(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Study-board pairs whose current approval has expired."""
    return approvals.lapsed_approvals(_src(spark, root).read("irb_submissions"), params)


def renewal_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods without a valid approval between consecutive approvals."""
    return approvals.renewal_gaps(_src(spark, root).read("irb_submissions"))


def time_to_approval(spark: SparkSession, root: str) -> DataFrame:
    """Days from submission to approval per board."""
    return approvals.time_to_approval(_src(spark, root).read("irb_submissions"))


def approx_expiry_quantiles(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Approximate median and 90th percentile of days to expiry per board."""
    return approvals.expiry_quantiles(_src(spark, root).read("irb_submissions"), params)


# ---------------------------------------------------------------- deliveries

def _deliveries(spark, root):
    return _src(spark, root).read("deliveries")


def unmatched_delivery_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reminder reports per job matching no approval or certificate."""
    t = _tables(spark, root, "deliveries", "irb_submissions", "investigators")
    return deliveries.unmatched_reports(t["deliveries"], t["irb_submissions"], t["investigators"])


def delivered_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run day and job: reminder notices reported and delivered."""
    return deliveries.delivered_counts(_deliveries(spark, root))


def heartbeat_days(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Run days of the year up to and including the run day on which a job delivered no reminder."""
    end = params.as_of
    return deliveries.heartbeat_days(_deliveries(spark, root), _year_before(end), end)


def _year_before(d: dt.date) -> dt.date:
    """The same calendar day one year earlier (28 February for 29 February)."""
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def delivery_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly delivery health per job."""
    return deliveries.failure_rates(_deliveries(spark, root))


def retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Notices per job by the number of tries up to the first success."""
    return deliveries.retry_summary(_deliveries(spark, root))


def late_report_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Notices of closed run days whose outcome changed through later reports."""
    names = ("deliveries", "investigators")
    return corrections.run_corrections(
        spark, *_tables(spark, root, *names).values(), Store.lasting(spark, root, "corrections"), _src(spark, root).state(*names))


def latest_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    """The latest attempt of every reported notice."""
    return deliveries.latest_status(_deliveries(spark, root))


def late_delivery_reports(spark: SparkSession, root: str) -> DataFrame:
    """Attempts reported two or more days after their run, per job."""
    return deliveries.late_reports(_deliveries(spark, root))


def bounced_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Mailboxes that mail bounced from, and whether they are dead, to correct contact lists."""
    t = _tables(spark, root, "delivery_recipients", "deliveries")
    return mailboxes.bounced_addresses(t["delivery_recipients"], t["deliveries"])


def certificate_reminder_history(spark: SparkSession, root: str) -> DataFrame:
    """Per investigator and certificate: first delivered reminder and final reminder."""
    return deliveries.certificate_reminder_history(_deliveries(spark, root))


def notice_outcomes(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """The day's notices of all four jobs: delivered, failed or pending."""
    t = _tables(spark, root, "irb_submissions", "projectemails", "investigators", "deliveries")
    return outcomes.day_outcomes(t, params).drop("last_error")


def reminder_audit_events(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """The day's audit trail, appended to the audit table (a rerun adds nothing)."""
    t = _tables(spark, root, "irb_submissions", "projectemails", "investigators", "deliveries")
    return outcomes.run_day_audit(spark, t, params, Store.lasting(spark, root, "audit"))


def due_forecast(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Items first falling due on each of the next 30 days, per job."""
    t = _tables(spark, root, "irb_submissions", "investigators")
    return forecast.due_forecast(t["irb_submissions"], t["investigators"], params)


# ------------------------------------------------------------------- daily

DAY_TABLES = ("irb_submissions", "projectemails", "investigators")


def daily_reminder_run(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """All four reminder jobs of the day in order; per job notices and heartbeat."""
    state = _src(spark, root).state(*DAY_TABLES)
    return daily.run_until_complete(spark, _tables(spark, root, *DAY_TABLES), params, Store.lasting(spark, root, "daily"), state=state)


def day_close_changes(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Every status and sent flag that the day's delivery reports change, as one keyed list."""
    names = (*DAY_TABLES, "deliveries")
    return closing.recorded_changes(
        spark, _tables(spark, root, *names), params, Store.lasting(spark, root, "day_close"), _src(spark, root).state(*names))


def next_day_run(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """The messages of the day after ``params``' one, built on the records as that day left them."""
    names = (*DAY_TABLES, "deliveries")
    out = closing.next_day(
        spark, _tables(spark, root, *names), params, Store.lasting(spark, root, "next_day"), _src(spark, root).state(*names))
    return _keyed(out, "run_date", "job", "kind")


def _keyed(messages: DataFrame, *first: str) -> DataFrame:
    """Outbox rows by their notice key; certificate notices have no expiry date in it."""
    board = F.col("job").isin(NEEDS_ATTENTION.job, CRITICAL.job)
    return messages.select(
        *first, "project", "regbody", F.when(board, F.col("expiry_date")).alias("expiry_date"), "investigator_id", "cert", "recipients")


def _stops():
    """Stop the run three times: mid-append in two jobs, and once between a job's append and its record."""
    pending = {("critical", "write"): 0.5, ("cert_reminder", "audit"): 1.0, ("cert_final", "write"): 0.3}

    def stop(job: str, point: str):
        return pending.pop((job, point), None)

    return stop


def outbox_resume_after_stop(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """The day's outbox after a run that was stopped three times and resumed."""
    t, state, store = _tables(spark, root, *DAY_TABLES), _src(spark, root).state(*DAY_TABLES), Store.lasting(spark, root, "resume")
    daily.run_until_complete(spark, t, params, store, stop=_stops(), state=state)
    sent = read_outbox(spark, store.outbox, params.as_of).select("notice_id")
    due = daily.day_messages(spark, t, params, store, state).where(F.col("kind") == "reminder")
    return _keyed(due.join(sent, "notice_id"), "job")


def notice_digest_messages(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """One outbox message per contact address for all its first-stage notices."""
    t = _tables(spark, root, "irb_submissions", "projectemails")
    return digests.run_digests(spark, t["irb_submissions"], t["projectemails"], params, Store.lasting(spark, root, digests.JOB))


def notice_message_parts(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """First-stage notices as messages of at most 50 addresses."""
    t = _tables(spark, root, "irb_submissions", "projectemails")
    return message_parts.run_parts(spark, *t.values(), params, Store.lasting(spark, root, message_parts.JOB))


# --------------------------------------------------------------- follow-up

def board_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Days from a first-stage notice to the study's next approval, per board."""
    t = _tables(spark, root, "deliveries", "irb_submissions")
    return follow_up.board_response_times(t["deliveries"], t["irb_submissions"])


def sent_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sent flags that contradict the delivery reports."""
    t = _tables(spark, root, "irb_submissions", "investigators", "deliveries")
    return follow_up.sent_flag_audit(t["irb_submissions"], t["investigators"], t["deliveries"])


def due_reaching_nobody(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """First-stage notices that only dead mailboxes receive."""
    t = _tables(spark, root, "irb_submissions", "projectemails", "delivery_recipients", "deliveries")
    return mailboxes.due_reaching_nobody(t["irb_submissions"], t["projectemails"], t["delivery_recipients"], t["deliveries"], params)


def investigator_certificate_history(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Certificate notices that a year of daily runs sends, per investigator and certificate."""
    inv = _src(spark, root).read("investigators")
    return certificates.notice_history(inv, params.as_of, params.as_of + dt.timedelta(days=364))


def missed_reminders(spark: SparkSession, root: str, params: RunParams = P) -> DataFrame:
    """Notices still owed for records marked as reminded although no report confirms it."""
    names = (*DAY_TABLES, "deliveries")
    out = recovery.missed_reminders(
        spark, _tables(spark, root, *names), params, Store.lasting(spark, root, "missed_reminders"), _src(spark, root).state(*names))
    return _keyed(out, "run_date", "job", "kind")


# ------------------------------------------------------------ people, studies

def repaired_contacts(spark: SparkSession, root: str) -> DataFrame:
    """The contact list with valid spellings, repeats merged, and unusable rows in a table of their own."""
    names = ("projectemails", "projects", "emails", "delivery_recipients", "deliveries")
    state, store = _src(spark, root).state(*names), Store.lasting(spark, root, "repaired_contacts")
    aside, clean = VersionedTable(spark, store.table("contacts_set_aside")), VersionedTable(spark, store.table("projectemails"))
    checked = written(people.checked_contacts(*_tables(spark, root, *names).values()), "contacts")
    aside.write_once(checked.where(F.size("reasons") > 0), state)
    return clean.read(clean.write_once(people.merged_contacts(checked), state))


def merged_investigators(spark: SparkSession, root: str) -> DataFrame:
    """Investigators registered more than once merged into one record each, as a new table version."""
    return _new_version(spark, root, people.merged_investigators(_src(spark, root).read("investigators")), "merged_investigators")


def pseudonymised_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copies of seven tables without real names and addresses; the secret behind them is kept nowhere."""
    store = Store.fresh(spark, "pseudonymised")
    for name, rows in pseudonyms.pseudonymised(_tables(spark, root, *pseudonyms.TABLES), secrets.token_hex(32)).items():
        rows.write.parquet(f"{store.root}/{name}.parquet")
    return _src(spark, store.root).read("investigators")


def study_overview(spark: SparkSession, root: str) -> DataFrame:
    """One record per study: current approvals, contacts and transfer agreements."""
    return overview.study_overview(*_tables(spark, root, "projects", "irb_submissions", "projectemails", "mta_tracking", "sample_tracking").values())


def approval_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Studies covered, gained and lost per board and month end, 1999 to 2001."""
    return overview.coverage_by_month(*_tables(spark, root, "irb_submissions", "regbodies").values(), first=dt.date(1999, 1, 1), months=36)


# --------------------------------------------------------------- streaming

def _arrivals(spark: SparkSession, root: str, name: str) -> tuple[str, Store]:
    """The folder of reports to stream, topped up with those that are new in the table, and the stream's store."""
    store = Store.lasting(spark, root, name)
    return streams.collect_arrivals(_deliveries(spark, root), store), store


def deliveries_stream_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Notice outcomes kept current from the streamed delivery reports."""
    out = streams.run_outcomes(spark, *_arrivals(spark, root, "stream_outcomes"))
    return out.select(
        "run_date", "job", "kind", "project", "regbody", "expiry_date", "investigator_id", "cert",
        F.col("attempts").cast("long"), "delivered", "last_attempt_at",
    )


def deliveries_stream_flag_updates(spark: SparkSession, root: str) -> DataFrame:
    """Investigators with certificate flags upserted from the streamed reports."""
    inv = _src(spark, root).read("investigators")
    out = streams.run_flag_updates(spark, inv, *_arrivals(spark, root, "stream_flags"))
    return out.select(*schemas.INVESTIGATORS.fieldNames())


def deliveries_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and successes per job and hour from the streamed reports."""
    out = streams.run_hourly_counts(spark, *_arrivals(spark, root, "stream_hourly"))
    return out.select("job", "window_start", F.col("attempts").cast("long"), F.col("delivered").cast("long"))
