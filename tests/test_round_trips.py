"""Exact round trips for jobs whose output format is this library's own."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import spark_rows
from lapsekit import catalog, schemas
from lapsekit.params import DEFAULT
from lapsekit.plans import certificates, escalation, integrity
from lapsekit.rules import CRITICAL, FINAL, NEEDS_ATTENTION, REMINDER
from lapsekit.sources.tables import ParquetSource


def test_snapshots_read_back_equal_to_the_source(spark, sf0001):
    summary = catalog.legacy_snapshot_extract(spark, sf0001).collect()
    src = ParquetSource(spark, sf0001)
    assert sorted(r.table_name for r in summary) == sorted(catalog.LEGACY_TABLES)
    for r in summary:
        copy = spark.read.schema(schemas.TABLES[r.table_name]).parquet(r.path)
        assert r.row_count == copy.count()
        assert spark_rows(copy) == spark_rows(src.read(r.table_name))


def _apply(before, changes, table, key, cast):
    """Apply a column-level change set to ``before`` (the database side of the round trip)."""
    ch = changes.where((F.col("table_name") == table) & (F.col("operation") == "update"))
    rows = {r[key]: r.asDict() for r in before.collect()}
    for c in ch.collect():
        k = cast(c.record_id)
        assert str(rows[k][c.column_name]) == str(c.old_value) or (rows[k][c.column_name] is None and c.old_value is None)
        value = c.new_value
        rows[k][c.column_name] = None if value is None else (int(value) if c.column_name != "expirystatus" else value)
    return rows


def test_writeback_change_set_reproduces_the_new_state(spark, sf0001):
    src = ParquetSource(spark, sf0001)
    subs, pe, inv, d = (src.read(n) for n in ("irb_submissions", "projectemails", "investigators", "deliveries"))
    changes = catalog.state_writeback(spark, sf0001)
    first, second = (
        {r.submission_id: r.asDict() for r in escalation.advance(subs, pe, d, rule, DEFAULT).collect()} for rule in (NEEDS_ATTENTION, CRITICAL))
    after_inv = certificates.apply_deliveries(certificates.apply_deliveries(inv, d, REMINDER, DEFAULT), d, FINAL, DEFAULT)
    got = _apply(subs, changes, "irb_submissions", "submission_id", int)
    # An approval is in one stage, so each row is moved by one of the two jobs at most.
    before = {r.submission_id: r.asDict() for r in subs.collect()}
    assert got == {k: second[k] if second[k] != before[k] else first[k] for k in before}
    assert first != before != second
    got = _apply(inv, changes, "investigators", "investigator_id", int)
    want = {r.investigator_id: r.asDict() for r in after_inv.collect()}
    assert got == want


def test_writeback_inserts_break_no_foreign_key(spark, odd):
    src = ParquetSource(spark, odd)
    live = {n: src.read(n) for n in catalog.CURRENT}
    added = catalog.state_writeback(spark, odd).where("operation = 'insert'")
    assert {(r["load_order"], r["table_name"]) for r in added.select("load_order", "table_name").distinct().collect()} == {
        (1, "projects"), (2, "projectemails"), (3, "irb_submissions")}
    after = dict(live)
    for name in ("projects", "projectemails", "irb_submissions"):
        rows = added.where(F.col("table_name") == name).select(F.from_json("new_row", schemas.TABLES[name]).alias("row")).select("row.*")
        after[name] = live[name].unionByName(rows)
    ids = after["irb_submissions"].select("submission_id")
    assert ids.count() == ids.distinct().count() > live["irb_submissions"].count()
    assert after["projects"].count() == after["projects"].select("project").distinct().count()
    orphans = [{tuple(r)[:3]: r["orphan_rows"] for r in integrity.integrity_report(spark, t, integrity.CURRENT_KEYS).collect()} for t in (live, after)]
    assert all(orphans[1][key] <= before for key, before in orphans[0].items())
