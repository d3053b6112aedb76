"""Plan shape: filters reach the scan, the unpivot reads once, no Python UDF anywhere."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from pyspark.sql import functions as F

from lapsekit.operators.anti import missing_rows, orphan_rows
from lapsekit.operators.repair import corrected, with_unknown_parents
from lapsekit import catalog
from lapsekit.params import DEFAULT
from lapsekit.plans import certificates, escalation
from lapsekit.rules import NEEDS_ATTENTION, REMINDER
from lapsekit.sinks.outbox import read_outbox, write_outbox
from lapsekit.sources.tables import ParquetSource


def plan(df) -> str:
    """The formatted physical plan, with scan details in full."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_due_window_is_pushed_to_parquet(spark, sf001):
    subs = ParquetSource(spark, sf001).read("irb_submissions")
    p = plan(escalation.due_submissions(subs, NEEDS_ATTENTION, DEFAULT))
    assert "PushedFilters" in p and "LessThanOrEqual(expiry_date,2002-03-03)" in p
    assert "EqualTo(expirystatus,OK)" in p


def test_certificate_prefilter_is_pushed_and_scanned_once(spark, sf001):
    inv = ParquetSource(spark, sf001).read("investigators")
    p = plan(certificates.due_certificates(inv, REMINDER, DEFAULT))
    assert len(re.findall(r"^\(\d+\) Scan parquet", p, flags=re.M)) == 1
    assert "GreaterThanOrEqual(apl_expiry_date,2002-01-01)" in p


def test_forecast_and_uncontactable_read_only_their_dates(spark, sf001):
    p = plan(catalog.due_forecast(spark, sf001))
    assert "LessThanOrEqual(expiry_date,2002-04-02)" in p and "LessThanOrEqual(apl_expiry_date,2002-03-02)" in p
    assert "LessThanOrEqual(apl_expiry_date,2002-01-31)" in plan(catalog.uncontactable_investigators(spark, sf001))


@pytest.mark.parametrize("name", ["needs_attention_notices", "contact_digest", "renewal_gaps", "fk_integrity_report",
                                  "delivery_failure_rates", "approx_distinct_recipients", "quarantine_bad_submissions"])
def test_no_python_udf(spark, sf0001, name):
    p = plan(getattr(catalog, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in p


def _split(df) -> bool:
    """Whether the finished plan split a join's frequent key over several tasks."""
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_joins_split_a_key_that_holds_a_third_of_the_rows(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.shuffle.partitions": "31",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        code = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("p"), F.col("id") % 997))
        rows = spark.range(0, 60_000, 1, 12).select(code.alias("project"), F.sha2(F.col("id").cast("string"), 256).alias("regbody"))
        known = spark.createDataFrame([("hot",), ("p1",), ("P2",)], "project string")
        assert _split(missing_rows(rows, known, ["project"]))
        assert _split(orphan_rows(rows, known, ["project"]))
        assert _split(with_unknown_parents(rows, {"project": known}))
        assert _split(corrected(rows, known, "project"))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_messages_of_one_day_are_appended_without_a_shuffle(spark, tmp_path):
    made_up = [(f"n{i}", dt.date(2002, 1, 1), "critical", ["a@example.org"]) for i in range(6)]
    rows = spark.createDataFrame(made_up, "notice_id string, run_date date, job string, recipients array<string>").repartition(3)
    rows.write.parquet(f"{tmp_path}/staged")
    staged = spark.read.parquet(f"{tmp_path}/staged")
    tracker, group = spark.sparkContext.statusTracker(), f"append-{tmp_path.name}"
    spark.sparkContext.setJobGroup(group, "append")
    try:
        write_outbox(staged.where("notice_id < 'n4'"), f"{tmp_path}/outbox", ["critical"], dt.date(2002, 1, 1))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group)] == [1]
    write_outbox(staged, f"{tmp_path}/outbox", ["critical"], dt.date(2002, 1, 1))
    assert sorted(r["notice_id"] for r in read_outbox(spark, f"{tmp_path}/outbox").collect()) == [n for n, *_ in made_up]


def test_known_notices_are_left_out_and_the_others_keep_their_ranks(spark, sf0001):
    source = ParquetSource(spark, sf0001)
    approvals, contacts, people = (source.read(n) for n in ("irb_submissions", "projectemails", "investigators"))
    for build in (lambda *known: escalation.escalation_notices(approvals, contacts, NEEDS_ATTENTION, DEFAULT, *known),
                  lambda *known: certificates.certificate_notices(people, REMINDER, DEFAULT, *known)):
        every = build()
        rest = build(every.where("notice_rank % 2 = 0").select("notice_id"))
        expected = {r["notice_id"]: r for r in every.collect() if r["notice_rank"] % 2}
        assert {r["notice_id"]: r for r in rest.collect()} == expected and expected
