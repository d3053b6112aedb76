"""What jobs keep between runs, and tables that are missing or stored as folders."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from lapsekit import catalog
from lapsekit.params import DEFAULT
from lapsekit.plans import migration
from lapsekit.plans.integrity import ForeignKey
from lapsekit.rules import CRITICAL, NEEDS_ATTENTION, REMINDER
from lapsekit.sinks.outbox import read_outbox
from lapsekit.sinks.store import Store
from lapsekit.sinks.versions import VersionedTable
from lapsekit.sources.tables import ParquetSource

NOTICE_JOBS = ["needs_attention_notices", "critical_notices", "cert_reminder_notices", "cert_final_notices", "legacy_migration"]


@pytest.mark.parametrize("job", NOTICE_JOBS)
def test_an_absent_folder_is_an_error(spark, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        getattr(catalog, job)(spark, f"{tmp_path}/nothing")


def test_a_missing_column_is_an_error(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/irb_submissions.parquet").drop("criticalsent").write.parquet(f"{tmp_path}/irb_submissions.parquet")
    with pytest.raises(ValueError, match="criticalsent"):
        ParquetSource(spark, str(tmp_path)).read("irb_submissions")


@pytest.mark.parametrize("rule", [NEEDS_ATTENTION, CRITICAL, REMINDER], ids=lambda rule: rule.job)
def test_a_second_run_adds_no_messages(spark, sf0001, rule):
    job = getattr(catalog, f"{rule.job}_notices")
    rows = [job(spark, sf0001).count() for _ in range(2)]
    store = Store.lasting(spark, sf0001, rule.job)
    ids = [r["notice_id"] for r in read_outbox(spark, store.outbox, DEFAULT.as_of).collect()]
    events = [r["event_id"] for r in spark.read.parquet(store.audit).collect()]
    assert rows[0] == rows[1] == len(ids) == len(set(ids))
    assert len(events) == len(set(events))


def test_digests_list_every_notice_once_and_go_out_once(spark, odd):
    first, second = (catalog.notice_digest_messages(spark, odd).collect() for _ in range(2))
    assert first and sorted(first) == sorted(second)
    expected = {r["emailaddress"]: r["notices"] for r in catalog.contact_digest(spark, odd).collect()}
    assert {r["emailaddress"]: len(r["notices"]) for r in first} == expected
    for row in first:
        assert row["recipients"] == [row["emailaddress"], DEFAULT.admin]
        lines = row["body"].split("\n")[1:]
        assert lines == [f"{n['project']} | {n['regbody'] or ''} | {n['expiry_date']}" for n in row["notices"]]
        assert [n["expiry_date"] for n in row["notices"]] == sorted(n["expiry_date"] for n in row["notices"])
    outbox = read_outbox(spark, Store.lasting(spark, odd, "needs_attention_digest").outbox, DEFAULT.as_of)
    assert outbox.count() == len(first)


def test_a_day_without_notices_sends_one_digest_heartbeat(spark, odd):
    quiet = DEFAULT.on(dt.date(1900, 1, 1))
    for _ in range(2):
        assert catalog.notice_digest_messages(spark, odd, params=quiet).count() == 0
    outbox = read_outbox(spark, Store.lasting(spark, odd, "needs_attention_digest").outbox, quiet.as_of).collect()
    assert [(r["kind"], r["recipients"]) for r in outbox] == [("heartbeat", [quiet.monitor])]


def test_certificate_run_with_nothing_due_sends_one_heartbeat(spark, sf0001):
    quiet = DEFAULT.on(dt.date(2050, 1, 1))
    for _ in range(2):
        assert catalog.cert_final_notices(spark, sf0001, params=quiet).count() == 0
    store = Store.lasting(spark, sf0001, "cert_final")
    assert [r["kind"] for r in read_outbox(spark, store.outbox, quiet.as_of).collect()] == ["heartbeat"]


def test_a_second_state_change_is_the_next_version(spark, sf0001):
    catalog.needs_attention_advance(spark, sf0001)
    before = VersionedTable(spark, Store.lasting(spark, sf0001, "needs_attention").table("irb_submissions")).latest_version()
    catalog.needs_attention_advance(spark, sf0001)
    after = VersionedTable(spark, Store.lasting(spark, sf0001, "needs_attention").table("irb_submissions")).latest_version()
    assert after == before + 1


@pytest.mark.parametrize("job", ["deliveries_stream_outcomes", "deliveries_hourly_counts", "deliveries_stream_flag_updates"])
def test_streams_read_a_folder_like_a_file_and_go_on_with_new_files(spark, sf0001, tmp_path, job):
    expected = sorted(map(repr, getattr(catalog, job)(spark, sf0001).collect()))
    reports = spark.read.parquet(f"{sf0001}/deliveries.parquet")
    spark.read.parquet(f"{sf0001}/investigators.parquet").write.parquet(f"{tmp_path}/investigators.parquet")
    reports.where("attempt_id % 2 = 0").repartition(3).write.parquet(f"{tmp_path}/deliveries.parquet")
    assert sorted(map(repr, getattr(catalog, job)(spark, str(tmp_path)).collect())) != expected
    reports.where("attempt_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/deliveries.parquet")
    assert sorted(map(repr, getattr(catalog, job)(spark, str(tmp_path)).collect())) == expected


@pytest.mark.parametrize("job", ["deliveries_stream_outcomes", "deliveries_hourly_counts", "deliveries_stream_flag_updates"])
def test_streams_follow_a_table_that_is_replaced_under_one_name(spark, sf0001, tmp_path, job):
    for share in (2, 1):
        for name, key in (("deliveries", "attempt_id"), ("investigators", "investigator_id")):
            rows = spark.read.parquet(f"{sf0001}/{name}.parquet").where(f"{key} % {share} = 0").toPandas()
            pq.write_table(pa.Table.from_pandas(rows, schema=pq.read_schema(f"{sf0001}/{name}.parquet"), preserve_index=False), f"{tmp_path}/{name}.parquet")
        got = sorted(map(repr, getattr(catalog, job)(spark, str(tmp_path)).collect()))
    assert got == sorted(map(repr, getattr(catalog, job)(spark, sf0001).collect()))


def test_kept_tables_stay_and_emptied_ones_keep_their_columns(spark, sf0001, tmp_path):
    # Made-up site tables.
    users = spark.createDataFrame([(1, "ann", True), (2, "bo", None)], "id int, login string, active boolean")
    users.write.parquet(f"{tmp_path}/site/tblUsers.parquet")
    spark.createDataFrame([(7, "x")], "student_id int, name string").write.parquet(f"{tmp_path}/site/students.parquet")
    result = migration.migrate(
        spark, ParquetSource(spark, sf0001), ParquetSource(spark, f"{tmp_path}/site"), f"{tmp_path}/runs", DEFAULT, keys=(ForeignKey("sae", ("project",), "projects"),))
    assert sorted(spark.read.parquet(f"{result.run_path}/tblUsers").collect()) == sorted(users.collect())
    students = spark.read.parquet(f"{result.run_path}/students")
    assert students.columns == ["student_id", "name"] and students.count() == 0
    listed = {r["table_name"] for r in spark.read.parquet(f"{tmp_path}/runs/manifest").collect()}
    assert listed == {"tblUsers", *migration.EMPTY, *migration.RELOAD}
