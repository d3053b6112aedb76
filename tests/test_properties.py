"""Laws the jobs keep: idempotent reruns, dense ids, monotone flags, tolerances."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from compare import duckdb_over
from lapsekit import catalog, schemas
from lapsekit.operators.anti import insert_missing
from lapsekit.operators.ranking import with_global_rank
from lapsekit.params import DEFAULT
from lapsekit.plans import certificates, escalation, migration
from lapsekit.rules import CRITICAL, NEEDS_ATTENTION, REMINDER
from lapsekit.sinks.store import Store
from lapsekit.sources.tables import ParquetSource


def test_rerun_adds_no_outbox_rows_or_events(spark, sf0001, tmp_path):
    s = ParquetSource(spark, sf0001)
    store = Store(str(tmp_path / "s"))
    for _ in range(2):
        escalation.run_notices(spark, s.read("irb_submissions"), s.read("projectemails"), NEEDS_ATTENTION, DEFAULT, store)
    box = spark.read.parquet(store.outbox)
    audit = spark.read.parquet(store.audit)
    assert box.count() == box.select("notice_id").distinct().count()
    assert audit.count() == audit.select("event_id").distinct().count()
    assert box.where("kind = 'reminder'").count() == escalation.escalation_notices(
        s.read("irb_submissions"), s.read("projectemails"), NEEDS_ATTENTION, DEFAULT).count()


def test_full_delivery_leaves_nothing_due_and_clears_no_flag(spark, sf0001):
    s = ParquetSource(spark, sf0001)
    subs, pe = s.read("irb_submissions"), s.read("projectemails")
    for rule in (NEEDS_ATTENTION, CRITICAL):
        keys = escalation.notice_key_rows(subs, pe, rule, DEFAULT)
        delivered = keys.select(
            F.lit(1).cast("long").alias("attempt_id"), F.lit(DEFAULT.as_of).alias("run_date"), F.lit(rule.job).alias("job"),
            F.lit("reminder").alias("kind"), "project", "regbody", "expiry_date",
            F.lit(None).cast("long").alias("investigator_id"), F.lit(None).cast("string").alias("cert"),
            F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"), F.lit(DEFAULT.run_ts).alias("attempted_at"),
        )
        for scope in ("all_due", "delivered"):
            after = escalation.advance(subs, pe, delivered, rule, DEFAULT, scope)
            assert after.count() == subs.count()
            assert escalation.escalation_notices(after, pe, rule, DEFAULT).count() == 0
            joined = subs.alias("b").join(after.alias("a"), "submission_id")
            assert joined.where(F.col(f"b.{rule.flag}") == 1).where(F.col(f"a.{rule.flag}") != 1).count() == 0


def test_mark_sent_never_clears_a_flag(spark, sf001):
    s = ParquetSource(spark, sf001)
    inv, d = s.read("investigators"), s.read("deliveries")
    after = certificates.apply_deliveries(inv, d, REMINDER, DEFAULT)
    assert after.count() == inv.count()
    j = inv.alias("b").join(after.alias("a"), "investigator_id")
    for c in certificates.CERTIFICATES:
        for f in (c.sent_60, c.sent_30):
            assert j.where((F.col(f"b.{f}") == 1) & ~(F.col(f"a.{f}") == 1)).count() == 0


def test_global_rank_matches_row_number(spark, sf001):
    from pyspark.sql import Window

    df = ParquetSource(spark, sf001).read("irb_submissions").select("submission_id", "expiry_date")
    ranked = with_global_rank(df, ["expiry_date", "submission_id"], name="r")
    ref = df.withColumn("rn", F.row_number().over(Window.orderBy("expiry_date", "submission_id")))
    assert ranked.join(ref, "submission_id").where(F.col("r") != F.col("rn")).count() == 0


def test_insert_missing_is_idempotent_except_null_keys(spark, sf001):
    t = ParquetSource(spark, sf001)
    once = insert_missing(t.read("projects"), migration.map_projects(t.read("legacy_projects")), ["project"])
    twice = insert_missing(once, migration.map_projects(t.read("legacy_projects")), ["project"])
    nulls = t.read("legacy_projects").where(F.col("project").isNull()).count()
    assert twice.count() == once.count() + nulls
    c1 = insert_missing(t.read("projectemails"), t.read("legacy_projectemails"), ["project", "emailaddress"])
    c2 = insert_missing(c1, t.read("legacy_projectemails"), ["project", "emailaddress"])
    lp = t.read("legacy_projectemails")
    null_part = lp.where(F.col("project").isNull() | F.col("emailaddress").isNull()).count()
    assert c2.count() == c1.count() + null_part


def test_inserted_approvals_get_fresh_dense_ids(spark, sf001):
    out = catalog.insert_missing_approvals(spark, sf001)
    subs = ParquetSource(spark, sf001).read("irb_submissions")
    top = subs.agg(F.max("submission_id")).first()[0]
    new = out.where(F.col("submission_id") > top)
    missing = catalog.legacy_approvals_missing(spark, sf001).count()
    assert new.count() == missing and out.count() == subs.count() + missing
    assert sorted(r[0] for r in new.select("submission_id").collect()) == list(range(top + 1, top + 1 + missing))
    assert new.where("irb_number <> 'UNKNOWN' OR submission_type <> 'Initial' OR created_by <> 'migration'").count() == 0


def test_migrated_ids_are_one_to_n(spark, sf001):
    out = catalog.migrate_irb_submissions(spark, sf001)
    n = ParquetSource(spark, sf001).read("projectbodies").count()
    assert sorted(r[0] for r in out.select("submission_id").collect()) == list(range(1, n + 1))


def test_clean_migration_publishes_and_dirty_one_keeps_previous(spark, tmp_path):
    root = str(tmp_path / "site")
    clean = tmp_path / "clean"

    def mk(name, rows, schema):
        # Made-up legacy tables for the test.
        spark.createDataFrame(rows, schema).write.parquet(str(clean / f"{name}.parquet"))

    mk("legacy_projects", [("A",), ("B",)], schemas.LEGACY_PROJECTS)
    mk("regbodies", [("R1",)], schemas.REGBODIES)
    mk("emails", [("a@example.org",)], schemas.EMAILS)
    mk("legacy_projectemails", [("A", "a@example.org")], schemas.PROJECTEMAILS)
    mk("projectbodies", [("A", "R1", None, None, "OK", 0, 0)], schemas.PROJECTBODIES)
    src = ParquetSource(spark, str(clean))
    first = migration.migrate(spark, src, src, root, DEFAULT)
    assert first.published and migration.current_run(spark, root) == first.run_id
    assert first.report.count() == 15
    dirty = tmp_path / "dirty"
    for name in ("legacy_projects", "regbodies", "emails", "legacy_projectemails"):
        spark.read.parquet(str(clean / f"{name}.parquet")).write.parquet(str(dirty / f"{name}.parquet"))
    spark.createDataFrame([("X", "R1", None, None, "OK", 0, 0)], schemas.PROJECTBODIES).write.parquet(str(dirty / "projectbodies.parquet"))
    dsrc = ParquetSource(spark, str(dirty))
    second = migration.migrate(spark, dsrc, dsrc, root, DEFAULT)
    assert not second.published
    assert second.report.where("orphan_rows > 0").count() == 1 and second.report.count() == 15
    assert migration.current_run(spark, root) == first.run_id


def test_approx_distinct_recipients_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in duckdb_over(sf001).execute("""
        SELECT s.regbody, count(DISTINCT c.emailaddress) FROM irb_submissions s JOIN projectemails c ON c.project = s.project
        WHERE s.expiry_date IS NOT NULL AND date_diff('day', DATE '2002-01-01', s.expiry_date) <= 61
          AND s.expirystatus = 'OK' AND s.needsattentionsent = 0 AND c.emailaddress IS NOT NULL GROUP BY s.regbody""").fetchall()}
    got = {r.regbody: r.recipients_est for r in catalog.approx_distinct_recipients(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    con = duckdb_over(sf001)
    rows = con.execute("""SELECT regbody, list(date_diff('day', DATE '2002-01-01', expiry_date) ORDER BY 1) FROM irb_submissions
                          WHERE expiry_date IS NOT NULL GROUP BY regbody""").fetchall()
    values = {r[0]: sorted(date for date in r[1]) for r in rows}
    got = {r.regbody: r for r in catalog.approx_expiry_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for k, vals in values.items():
        n = len(vals)
        assert got[k].row_count == n
        for q, v in ((0.5, got[k].p50_days), (0.9, got[k].p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(r - target) <= 0.01 * n for r in ranks), (k, q)


def test_audited_update_count_equals_changed_rows(spark, sf001, tmp_path):
    from lapsekit.operators.state import changed_rows

    s = ParquetSource(spark, sf001)
    subs, pe, d = s.read("irb_submissions"), s.read("projectemails"), s.read("deliveries")
    for scope in ("all_due", "delivered"):
        store = Store(str(tmp_path / scope))
        after = escalation.run_advance(spark, subs, pe, d, NEEDS_ATTENTION, DEFAULT, store, scope)
        audited = spark.read.parquet(store.audit).where("event = 'updated'").first()["row_count"]
        assert audited == changed_rows(subs, after, "submission_id", ["expirystatus", "needsattentionsent"]).count()
