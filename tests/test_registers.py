"""Lasting ids, split messages, suggested parents and late corrections beyond their reference SQL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from lapsekit import catalog
from lapsekit.operators.similar import nearest
from lapsekit.plans import message_parts
from lapsekit.params import DEFAULT
from lapsekit.sinks.outbox import read_outbox
from lapsekit.sinks.store import Store
from lapsekit.sinks.versions import VersionedTable
from lapsekit.sources.tables import ParquetSource


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_second_migration_gives_dense_ids_to_every_row(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = ParquetSource(spark, root).read("projectbodies")
    first = rows.where("submissiondate < '2001-07-01'").count()
    for _ in range(2):
        got = catalog.second_migration(spark, root)
        ids = {load: sorted(r["submission_id"] for r in got.where(F.col("load") == load).collect()) for load in (1, 2)}
        assert ids == {1: list(range(1, first + 1)), 2: list(range(first + 1, rows.count() + 1))}
    assert spark_rows(got.drop("submission_id", "load")) == spark_rows(rows)
    assert got.where("load = 1 AND (submission_date >= '2001-07-01' OR submission_date IS NULL)").count() == 0


def test_nearest_equals_a_comparison_of_all_pairs(spark):
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    draw = random.Random(8)
    def words(n):
        return ["".join(draw.choices("abé", k=draw.randrange(0, 7))) for _ in range(n)]

    texts, parents = sorted({*words(60), "", "x" * 150}), sorted({*words(12), "x" * 149 + "y", "zzzzzz"})
    got = nearest(spark.createDataFrame([(t,) for t in texts], "compared string"), spark.createDataFrame([(p, p) for p in parents], "compared string, stored string"), [])
    expected = {}
    for text in texts:
        least = min(distance(text, p) for p in parents)
        expected[text] = (least, [p for p in parents if distance(text, p) == least]) if least <= 2 else (None, [])
    assert {r["compared"]: (r["distance"], r["found"]) for r in got.collect()} == expected


@pytest.mark.parametrize("most", [1, 7, 50])
def test_parts_joined_in_order_are_the_notice(spark, odd, most):
    t = [ParquetSource(spark, odd).read(n) for n in ("irb_submissions", "projectemails")]
    notices = {tuple(r)[:3]: r["recipients"] for r in catalog.needs_attention_notices(spark, odd).select("project", "regbody", "expiry_date", "recipients").collect()}
    joined, last = {}, {}
    for r in sorted(message_parts.message_parts(*t, DEFAULT, most=most).collect(), key=lambda r: r["part"]):
        key = tuple(r)[:3]
        assert r["part"] == last.get(key, 0) + 1 and len(r["recipients"]) == most or r["part"] == r["parts"]
        last[key] = r["part"]
        joined.setdefault(key, []).extend(r["recipients"])
    assert joined == notices


def test_messages_and_corrections_are_recorded_once(spark, sf0001):
    for _ in range(2):
        parts, late = catalog.notice_message_parts(spark, sf0001).count(), catalog.late_report_corrections(spark, sf0001)
    assert read_outbox(spark, Store.lasting(spark, sf0001, message_parts.JOB).outbox).count() == parts > 0
    store = Store.lasting(spark, sf0001, "corrections")
    assert spark.read.parquet(f"{store.root}/corrections").count() == late.count() > 0
    flags = VersionedTable(spark, store.table("investigators"))
    assert flags.latest_version() == 1
    before = {r["investigator_id"]: r.asDict() for r in ParquetSource(spark, sf0001).read("investigators").collect()}
    expected = {}
    for r in late.where("outcome_now = 'delivered' AND cert IS NOT NULL").collect():
        if r["investigator_id"] in before:
            expected[r["investigator_id"], f"{r['cert'].lower()}_{'60' if r['job'] == 'cert_reminder' else '30'}_day_sent"] = 1
    for r in flags.read().collect():
        for column, value in r.asDict().items():
            assert value == expected.get((r["investigator_id"], column), before[r["investigator_id"]][column])


def test_spellings_are_never_gathered_in_the_driver(spark, tmp_path):
    spark.createDataFrame([("abcd", "Abcd"), ("xyz", "xyz")], "compared string, stored string").write.parquet(f"{tmp_path}/parents")
    parents = spark.read.parquet(f"{tmp_path}/parents")
    got = nearest(spark.createDataFrame([("abc",)], "compared string"), parents, [])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in got.collect()] == [("abc", 1, ["Abcd"])]
    spelled = plan[plan.index("_short"):]
    assert "SortMergeJoin [_short" in plan and "BroadcastHashJoin [_short" not in spelled
