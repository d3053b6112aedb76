"""Run days that build on each other, and results after the tables have changed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_over, reference_sql, spark_rows
from lapsekit import catalog
from lapsekit.params import DEFAULT
from lapsekit.plans import certificates, closing, escalation
from lapsekit.rules import CRITICAL, FINAL, NEEDS_ATTENTION, REMINDER
from lapsekit.sinks.outbox import read_outbox
from lapsekit.sinks.store import Store
from lapsekit.sinks.versions import VersionedTable
from lapsekit.sources.tables import ParquetSource

NAMES = ("irb_submissions", "projectemails", "investigators", "deliveries")
DAY_JOBS = ["needs_attention_notices", "critical_notices", "cert_reminder_notices", "cert_final_notices", "daily_reminder_run", "outbox_resume_after_stop",
            "reminder_audit_events", "day_close_changes"]


def _four_jobs(tables, params):
    """Approvals and investigators after the four state jobs, each worked out on ``tables``."""
    subs, pe, inv, d = (tables[n] for n in NAMES)
    first = escalation.advance(subs, pe, d, NEEDS_ATTENTION, params)
    second = {r["submission_id"]: r for r in escalation.advance(subs, pe, d, CRITICAL, params).collect()}
    before = {r["submission_id"]: r for r in subs.collect()}
    approvals = [r if r != before[r["submission_id"]] else second[r["submission_id"]] for r in first.collect()]
    people = certificates.apply_deliveries(certificates.apply_deliveries(inv, d, REMINDER, params), d, FINAL, params)
    return sorted(map(repr, approvals)), sorted(map(repr, people.collect()))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_applying_the_change_list_gives_the_four_jobs_results(spark, request, folder):
    source = ParquetSource(spark, request.getfixturevalue(folder))
    tables = {n: source.read(n) for n in NAMES}
    changes = catalog.day_close_changes(spark, source.root)
    once = {n: closing.apply_changes(tables[n], changes, n) for n in closing.CHANGED}
    approvals, people = _four_jobs(tables, DEFAULT)
    assert sorted(map(repr, once["irb_submissions"].collect())) == approvals
    assert sorted(map(repr, once["investigators"].collect())) == people
    assert changes.count() > 0 and changes.where(F.col("old_value").eqNullSafe(F.col("new_value"))).count() == 0
    for name, rows in once.items():
        assert spark_rows(closing.apply_changes(rows, changes, name)) == spark_rows(rows)


def test_each_day_starts_from_what_the_last_one_left(spark, sf0001, tmp_path):
    source, store = ParquetSource(spark, sf0001), Store(str(tmp_path / "days"))
    tables = {n: source.read(n) for n in NAMES}
    second = DEFAULT.on(dt.date(2002, 1, 2))
    expected = closing.daily.day_messages(
        spark, tables | {n: closing.apply_changes(tables[n], closing.day_changes(tables, DEFAULT), n) for n in closing.CHANGED}, second, Store(str(tmp_path / "plain")))
    for _ in range(2):  # running either day twice changes nothing
        got = closing.next_day(spark, tables, DEFAULT, store)
        assert spark_rows(got) == spark_rows(expected)
        sent = read_outbox(spark, store.outbox)
        assert sent.count() == sent.select("notice_id").distinct().count() == got.count()
        assert {VersionedTable(spark, store.table(n)).latest_version() for n in closing.CHANGED} == {1}
    # Reports of the second day, made up for the test: everything was delivered.
    reports = got.where("kind = 'reminder'").select(
        (F.monotonically_increasing_id() + 10**12).alias("attempt_id"), "run_date", "job", "kind", "project", "regbody", "expiry_date", "investigator_id", "cert",
        F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"), F.lit(second.run_ts.isoformat(" ")).cast("timestamp_ntz").alias("attempted_at"))
    closed = closing.close_day(spark, tables, DEFAULT, store) | {"deliveries": tables["deliveries"].unionByName(reports)}
    third = closing.next_day(spark, closed, second, store, "second day")
    keys = ["job", "project", "regbody", "expiry_date", "investigator_id", "cert"]
    repeated = set(map(tuple, third.where("kind = 'reminder'").select(*keys).collect())) & set(map(tuple, got.select(*keys).collect()))
    assert not repeated and VersionedTable(spark, store.table("irb_submissions")).latest_version() == 2


@pytest.mark.parametrize("job", DAY_JOBS)
def test_results_follow_the_tables_and_nothing_is_sent_twice(spark, sf0001, sf001, tmp_path, job):
    root = str(tmp_path / "site")
    smaller = {"irb_submissions": "submission_id % 3 > 0", "investigators": "investigator_id % 3 > 0", "deliveries": "attempt_id % 3 > 0"}
    names = (*NAMES, "projects")
    for change in (False, True):
        for name in names:
            rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
            rows.where("true" if change else smaller.get(name, "true")).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        got = getattr(catalog, job)(spark, root)
        if job in reference_sql():
            con = duckdb_over(sf001)
            for name in names:
                con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet/*.parquet')")
            assert diff(got, con, reference_sql()[job]) is None
        got.count()
    for store in ("needs_attention", "critical", "cert_reminder", "cert_final", "daily", "resume"):
        sent = read_outbox(spark, Store.lasting(spark, root, store).outbox)
        assert sent.count() == sent.select("notice_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_next_day_equals_sql_on_the_closed_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    con, sql = duckdb_over(root), reference_sql()
    for name in ("needs_attention_advance", "critical_advance", "cert_reminder_mark_sent", "cert_final_mark_sent"):
        con.execute(f"CREATE TABLE after_{name} AS {sql[name]}")
    con.execute("""CREATE OR REPLACE VIEW irb_submissions AS
        SELECT n.* REPLACE (CASE WHEN c.expirystatus = 'Critical' THEN 'Critical' ELSE n.expirystatus END AS expirystatus, c.criticalsent AS criticalsent)
        FROM after_needs_attention_advance n JOIN after_critical_advance c USING (submission_id)""")
    con.execute("""CREATE OR REPLACE VIEW investigators AS
        SELECT r.* REPLACE (f.apl_30_day_sent AS apl_30_day_sent, f.gcp_30_day_sent AS gcp_30_day_sent, f.hsp_30_day_sent AS hsp_30_day_sent)
        FROM after_cert_reminder_mark_sent r JOIN after_cert_final_mark_sent f USING (investigator_id)""")
    got = catalog.next_day_run(spark, root)
    assert {str(r["run_date"]) for r in got.collect()} == {"2002-01-02"}
    reminders = got.where("kind = 'reminder'").drop("run_date", "kind")
    assert diff(reminders, con, sql["outbox_resume_after_stop"].replace("2002-01-01", "2002-01-02")) is None
    silent = {"needs_attention", "critical", "cert_reminder", "cert_final"} - {r["job"] for r in reminders.collect()}
    assert {(r["job"], *r["recipients"]) for r in got.where("kind = 'heartbeat'").collect()} == {(job, DEFAULT.monitor) for job in silent}
