"""Hand-worked cases: window edges, NULL flags, blank addresses, repeated keys, orphans."""

from __future__ import annotations

import datetime as dt

from lapsekit import schemas
from lapsekit.operators.anti import insert_missing, orphan_counts
from lapsekit.params import DEFAULT
from lapsekit.plans import certificates, escalation, migration
from lapsekit.rules import CRITICAL, FINAL, NEEDS_ATTENTION, REMINDER
from lapsekit.sinks.store import Store

AS_OF = DEFAULT.as_of
ADMIN = DEFAULT.admin


def day(n):
    return None if n is None else AS_OF + dt.timedelta(days=n)


def submissions(spark, rows):
    """rows: (id, project, regbody, days, status, needsattentionsent, criticalsent)."""
    full = [
        (i, p, r, None, None, None, None, None, None, day(d), s, na, cs, None, None, None)
        for i, p, r, d, s, na, cs in rows
    ]
    return spark.createDataFrame(full, schemas.IRB_SUBMISSIONS)


APPROVALS = [
    (1, "A", "R1", 61, "OK", 0, 0),
    (2, "A", "R1", 62, "OK", 0, 0),
    (3, "A", "R2", -5, "OK", 0, 0),
    (4, "A", "R2", 10, "OK", None, 0),
    (5, "A", "R1", None, "OK", 0, 0),
    (6, "B", "R1", 20, "OK", 0, 0),
    (7, "C", "R1", 31, "Needs Attention", 1, 0),
    (8, "C", "R1", 32, "Needs Attention", 1, 0),
    (9, "C", "R1", 31, "Needs Attention", 0, 0),
    (10, "C", "R2", 5, "Critical", 1, 1),
    (11, "A", "R1", 61, "OK", 0, 0),
]


def contacts(spark):
    # Made-up addresses for the test.
    return spark.createDataFrame([("A", "a1"), ("A", "a2"), ("C", "c1")], schemas.PROJECTEMAILS)


def deliveries(spark, rows):
    """rows: (job, project, regbody, days, investigator_id, cert, ok)."""
    full = [
        (n + 1, AS_OF, job, "reminder", p, r, day(d), inv, cert, ok, None if ok else "made-up failure",
         dt.datetime(2002, 1, 1, 7, 0) + dt.timedelta(minutes=n))
        for n, (job, p, r, d, inv, cert, ok) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.DELIVERIES)


def advanced_ids(before, after, rule):
    b = {r.submission_id: (r.expirystatus, r[rule.flag]) for r in before.collect()}
    return sorted(r.submission_id for r in after.collect() if (r.expirystatus, r[rule.flag]) != b[r.submission_id])


def test_first_stage_notices(spark):
    n = escalation.escalation_notices(submissions(spark, APPROVALS), contacts(spark), NEEDS_ATTENTION, DEFAULT)
    got = [(r.project, r.regbody, r.expiry_date, r.recipients) for r in n.orderBy("notice_rank").collect()]
    assert got == [
        ("A", "R2", day(-5), ["a1", "a2", ADMIN]),
        ("A", "R1", day(61), ["a1", "a1", "a2", "a2", ADMIN]),
    ]


def test_first_stage_advance_scopes(spark):
    subs = submissions(spark, APPROVALS)
    both = deliveries(spark, [("needs_attention", "A", "R2", -5, None, None, True),
                              ("needs_attention", "A", "R1", 61, None, None, True)])
    all_due = escalation.advance(subs, contacts(spark), both, NEEDS_ATTENTION, DEFAULT, "all_due")
    keyed = escalation.advance(subs, contacts(spark), both, NEEDS_ATTENTION, DEFAULT, "delivered")
    assert advanced_ids(subs, all_due, NEEDS_ATTENTION) == [1, 3, 6, 11]
    assert advanced_ids(subs, keyed, NEEDS_ATTENTION) == [1, 3, 11]
    row = {r.submission_id: r for r in all_due.collect()}[1]
    assert (row.expirystatus, row.needsattentionsent) == ("Needs Attention", 1)
    failed = deliveries(spark, [("needs_attention", "A", "R2", -5, None, None, False)])
    assert advanced_ids(subs, escalation.advance(subs, contacts(spark), failed, NEEDS_ATTENTION, DEFAULT), NEEDS_ATTENTION) == []


def test_second_stage_on_original_and_after_first(spark):
    subs = submissions(spark, APPROVALS)
    n = escalation.escalation_notices(subs, contacts(spark), CRITICAL, DEFAULT)
    assert [(r.project, r.regbody, r.expiry_date, r.recipients) for r in n.collect()] == [
        ("C", "R1", day(31), ["c1", "c1", ADMIN])
    ]
    ok = deliveries(spark, [("critical", "C", "R1", 31, None, None, True)])
    assert advanced_ids(subs, escalation.advance(subs, contacts(spark), ok, CRITICAL, DEFAULT), CRITICAL) == [7, 9]
    first = deliveries(spark, [("needs_attention", "A", "R2", -5, None, None, True)])
    after1 = escalation.advance(subs, contacts(spark), first, NEEDS_ATTENTION, DEFAULT, "all_due")
    n2 = escalation.escalation_notices(after1, contacts(spark), CRITICAL, DEFAULT)
    assert sorted((r.project, r.regbody) for r in n2.collect()) == [("A", "R2"), ("C", "R1")]
    ok2 = deliveries(spark, [("critical", "A", "R2", -5, None, None, True)])
    after2 = escalation.advance(after1, contacts(spark), ok2, CRITICAL, DEFAULT, "all_due")
    assert advanced_ids(after1, after2, CRITICAL) == [3, 6, 7, 9]


def test_no_contact_gives_heartbeat_and_no_change(spark, tmp_path):
    subs = submissions(spark, [APPROVALS[5]])
    store = Store(str(tmp_path / "store"))
    got = escalation.run_notices(spark, subs, contacts(spark), NEEDS_ATTENTION, DEFAULT, store)
    assert got.count() == 0
    box = spark.read.parquet(store.outbox).collect()
    assert [(r.kind, r.recipients) for r in box] == [("heartbeat", [DEFAULT.monitor])]
    beat = deliveries(spark, [("needs_attention", None, None, None, None, None, True)])
    after = escalation.advance(subs, contacts(spark), beat, NEEDS_ATTENTION, DEFAULT)
    assert advanced_ids(subs, after, NEEDS_ATTENTION) == []


def investigators(spark, rows):
    """rows: (id, email, days, apl_60_day_sent, apl_30_day_sent); other certificates unset."""
    full = [(i, f"Name {i}", e, day(d), None, None, s60, None, None, s30, None, None) for i, e, d, s60, s30 in rows]
    return spark.createDataFrame(full, schemas.INVESTIGATORS)


# Made-up addresses; 8 is all spaces, 9 is padded.
CERTIFICATE_HOLDERS = [
    (1, "i1@example.org", 0, 0, 0),
    (2, "i2@example.org", -1, 0, 0),
    (3, "i3@example.org", 30, None, None),
    (4, "i4@example.org", 31, 0, 0),
    (5, "i5@example.org", 7, 1, 0),
    (6, "i6@example.org", 8, 0, 0),
    (7, None, 5, 0, 0),
    (8, "   ", 5, 0, 0),
    (9, " i9@example.org ", 5, 0, 1),
    (10, "i10@example.org", None, 0, 0),
]


def test_certificate_windows_and_order(spark):
    inv = investigators(spark, CERTIFICATE_HOLDERS)
    reminders = certificates.certificate_notices(inv, REMINDER, DEFAULT).orderBy("notice_rank").collect()
    finals = certificates.certificate_notices(inv, FINAL, DEFAULT).collect()
    assert [r.investigator_id for r in reminders] == [1, 9, 6, 3]
    assert sorted(r.investigator_id for r in finals) == [1, 5]
    assert {r.investigator_id: r.recipients for r in reminders}[9] == [" i9@example.org ", ADMIN]
    counts = {(r.job, r.cert): r.due_count for r in certificates.due_counts(inv, [REMINDER], DEFAULT).collect()}
    assert counts == {("cert_reminder", "APL"): 4, ("cert_reminder", "GCP"): 0, ("cert_reminder", "HSP"): 0}


def test_certificate_mark_sent_with_one_failure(spark, tmp_path):
    inv = investigators(spark, CERTIFICATE_HOLDERS)
    d = deliveries(spark, [("cert_reminder", None, None, None, i, "APL", i != 6) for i in (1, 3, 6, 9)])
    after = certificates.apply_deliveries(inv, d, REMINDER, DEFAULT)
    flags = {r.investigator_id: r.apl_60_day_sent for r in after.collect()}
    assert [i for i in flags if flags[i] == 1 and dict((r[0], r[3]) for r in CERTIFICATE_HOLDERS)[i] != 1] == [1, 3, 9]
    rerun = certificates.certificate_notices(after, REMINDER, DEFAULT).collect()
    assert [r.investigator_id for r in rerun] == [6]


def test_all_certificate_failures_give_one_heartbeat(spark, tmp_path):
    inv = investigators(spark, CERTIFICATE_HOLDERS)
    d = deliveries(spark, [("cert_reminder", None, None, None, i, "APL", False) for i in (1, 3, 6, 9)])
    store = Store(str(tmp_path / "store"))
    after = certificates.run_mark_sent(spark, inv, d, REMINDER, DEFAULT, store)
    assert sorted(r.apl_60_day_sent for r in after.collect() if r.apl_60_day_sent is not None) == sorted(
        r[3] for r in CERTIFICATE_HOLDERS if r[3] is not None
    )
    beats = spark.read.parquet(store.outbox).where("kind = 'heartbeat'").count()
    assert beats == 1
    events = spark.read.parquet(store.audit).where("event = 'failed'").count()
    assert events == 4


def test_migration_mapping(spark):
    legacy_projects = spark.createDataFrame([("A",), ("B",)], schemas.LEGACY_PROJECTS)
    target = spark.createDataFrame([], schemas.PROJECTS)
    got = migration.reload_table("projects", {"legacy_projects": legacy_projects}, target, DEFAULT)
    assert sorted(tuple(r) for r in got.collect()) == [("A", "Does not Exist"), ("B", "Does not Exist")]
    pb = spark.createDataFrame(
        [("A", "R1", None, None, "OK", 0, 0), ("A", "R1", None, None, "OK", 0, 0), ("B", "R1", None, None, "OK", 0, 0)],
        schemas.PROJECTBODIES,
    )
    subs = migration.migrate_submissions(pb, DEFAULT).collect()
    assert sorted(r.submission_id for r in subs) == [1, 2, 3]
    for r in subs:
        assert (r.irb_number, r.submission_type, r.protocol_version, r.approval_date) == ("UNKNOWN", "Initial", None, None)
        assert (r.created_by, r.created_at, r.modified_at) == ("migration", DEFAULT.run_ts, DEFAULT.run_ts)


def test_insert_if_absent_keeps_source_repeats_and_nulls(spark):
    src = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    tgt = spark.createDataFrame([(2,), (None,)], "k int")
    got = sorted((r.k for r in insert_missing(tgt, src, ["k"]).collect()), key=lambda v: (v is None, v))
    assert got == [1, 1, 2, None, None]


def test_orphans_single_and_two_column(spark):
    child = spark.createDataFrame([("A",), ("X",), ("X",), (None,)], "project string")
    parent = spark.createDataFrame([("A",)], "project string")
    assert [(r.project, r.orphan_rows) for r in orphan_counts(child, parent, ["project"]).collect()] == [("X", 2)]
    c2 = spark.createDataFrame([("A", "I1"), ("A", "I2"), ("X", None)], "project string, mta_institution string")
    p2 = spark.createDataFrame([("A", "I1"), ("B", "I2")], "project string, mta_institution string")
    got = orphan_counts(c2, p2, ["project", "mta_institution"]).collect()
    assert [(r.project, r.mta_institution, r.orphan_rows) for r in got] == [("A", "I2", 1)]


def test_null_board_is_a_notice_key_of_its_own(spark):
    rows = [(1, "A", None, 3, "OK", 0, 0), (2, "A", "R1", 3, "OK", 0, 0), (3, "A", None, 3, "OK", 0, 0)]
    subs = submissions(spark, rows)
    n = escalation.escalation_notices(subs, contacts(spark), NEEDS_ATTENTION, DEFAULT).orderBy("notice_rank").collect()
    assert [(r.regbody, r.notice_rank, r.recipients) for r in n] == [
        (None, 1, ["a1", "a1", "a2", "a2", ADMIN]),
        ("R1", 2, ["a1", "a2", ADMIN]),
    ]
    assert n[0].body.startswith("Study: A\nEthics board: \nApproved until: 2002-01-04\n")
    ok = deliveries(spark, [("needs_attention", "A", None, 3, None, None, True)])
    keyed = escalation.advance(subs, contacts(spark), ok, NEEDS_ATTENTION, DEFAULT, "delivered")
    assert advanced_ids(subs, keyed, NEEDS_ATTENTION) == [1, 3]


def test_run_time_does_not_depend_on_the_session_time_zone(spark):
    pb = spark.createDataFrame([("A", "R1", None, None, "OK", 0, 0)], schemas.PROJECTBODIES)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = migration.migrate_submissions(pb, DEFAULT).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.created_at, row.modified_at) == (DEFAULT.run_ts, DEFAULT.run_ts)
