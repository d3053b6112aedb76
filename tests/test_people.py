"""Recovered reminders, cleaned people and the pseudonymised copy beyond their reference SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import diff, duckdb_over, reference_sql, spark_rows
from lapsekit import catalog
from lapsekit.params import DEFAULT
from lapsekit.plans import people, pseudonyms
from lapsekit.sinks.outbox import read_outbox
from lapsekit.sinks.store import Store
from lapsekit.sources.tables import FrameSource, ParquetSource


def test_missed_reminders_equal_sql_on_the_reset_tables(spark, odd):
    con, sql = duckdb_over(odd), reference_sql()
    con.execute(f"CREATE TABLE given AS {sql['outbox_resume_after_stop']}")
    con.execute(f"CREATE TABLE lost AS SELECT * FROM ({sql['sent_flag_audit']}) WHERE finding = 'never_delivered'")
    lost = "{} IN (SELECT record_id FROM lost WHERE job = '{}' AND cert IS NOT DISTINCT FROM {})".format
    con.execute(f"""CREATE TABLE one AS SELECT * REPLACE (CASE WHEN hit THEN 0 ELSE criticalsent END AS criticalsent,
        CASE WHEN hit AND expirystatus = 'Critical' THEN 'Needs Attention' ELSE expirystatus END AS expirystatus)
        FROM (SELECT *, {lost('submission_id', 'critical', 'NULL')} AS hit FROM irb_submissions)""")
    con.execute(f"""CREATE OR REPLACE VIEW irb_submissions AS SELECT * REPLACE (CASE WHEN again THEN 0 ELSE needsattentionsent END AS needsattentionsent,
        CASE WHEN again AND expirystatus = 'Needs Attention' THEN 'OK' ELSE expirystatus END AS expirystatus)
        FROM (SELECT *, {lost('submission_id', 'needs_attention', 'NULL')} AS again FROM one)""")
    flags = [f"CASE WHEN {lost('investigator_id', job, repr(c.upper()))} THEN 0 ELSE {c}_{n}_day_sent END AS {c}_{n}_day_sent"
             for c in ("apl", "gcp", "hsp") for job, n in (("cert_reminder", 60), ("cert_final", 30))]
    con.execute(f"CREATE TABLE people AS SELECT * REPLACE ({', '.join(flags)}) FROM investigators")
    con.execute("CREATE OR REPLACE VIEW investigators AS SELECT * FROM people")
    key = " AND ".join(f"g.{c} IS NOT DISTINCT FROM n.{c}" for c in ("job", "project", "regbody", "expiry_date", "investigator_id", "cert"))
    for _ in range(2):
        got = catalog.missed_reminders(spark, odd)
        assert diff(got.drop("run_date", "kind"), con, f"SELECT * FROM ({sql['outbox_resume_after_stop']}) n WHERE NOT EXISTS (SELECT 1 FROM given g WHERE {key})") is None
    assert got.count() == read_outbox(spark, Store.lasting(spark, odd, "missed_reminders").outbox).count() > 0


def test_cleaning_again_changes_nothing(spark, odd):
    src = ParquetSource(spark, odd)
    clean = catalog.repaired_contacts(spark, odd)
    others = [src.read(n) for n in ("projects", "emails", "delivery_recipients", "deliveries")]
    again = people.merged_contacts(people.checked_contacts(clean.select("project", "emailaddress"), *others))
    assert spark_rows(again.select("project", "emailaddress")) == spark_rows(clean.select("project", "emailaddress"))
    aside = spark.read.parquet(f"{Store.lasting(spark, odd, 'repaired_contacts').table('contacts_set_aside')}/v=00000001")
    assert clean.agg(F.sum("source_rows")).first()[0] + aside.count() == src.read("projectemails").count()

    merged = catalog.merged_investigators(spark, odd)
    assert people.merged_investigators(merged.drop("merged_ids")).where(F.size("merged_ids") > 1).count() == 0
    ids = merged.select(F.explode("merged_ids").alias("investigator_id"))
    assert spark_rows(ids) == spark_rows(src.read("investigators").select("investigator_id"))
    assert merged.where(F.size("merged_ids") > 1).count() > 0


def test_pseudonyms_keep_equality_and_spelling_and_the_jobs_still_work(spark, odd):
    src = ParquetSource(spark, odd)
    tables = {n: src.read(n) for n in pseudonyms.TABLES}
    copies = pseudonyms.pseudonymised(tables, "made-up secret")
    pairs = {}
    for column_of, change in ((pseudonyms.ADDRESSES, pseudonyms.address_pseudonym), (pseudonyms.NAMES, pseudonyms.name_pseudonym)):
        for table, column in column_of.items():
            rows = tables[table].select(F.col(column).alias("old"), change("made-up secret", F.col(column)).alias("new"))
            assert spark_rows(rows.select("new")) == spark_rows(copies[table].select(column))
            for r in rows.where("old IS NOT NULL").distinct().collect():
                assert pairs.setdefault(r["old"], r["new"]) == r["new"]
    kept = {old for old, new in pairs.items() if old == new}
    assert kept == {old for old in pairs if not old.strip(" ")}
    changed = {old: new for old, new in pairs.items() if old not in kept}
    assert len(set(changed.values())) == len(changed) and not set(changed.values()) & set(pairs)

    def same(values):
        groups = {}
        for key, text in values:
            groups.setdefault(text.strip(" ").lower(), set()).add(key)
        return sorted(map(sorted, groups.values()))

    addresses = {old: new for old, new in changed.items() if "@" in new}
    assert all(new.strip(" ").lower().endswith("@example.org") for new in addresses.values())
    assert same((old, old) for old in addresses) == same(addresses.items())
    assert copies["deliveries"].where("error IS NOT NULL").count() == 0
    copy = FrameSource(copies)
    for job, keys in (("irb_submissions", ["project", "regbody", "expiry_date"]), ("investigators", ["investigator_id", "cert"])):
        found = []
        for source in (src, copy):
            day = [source.read(n) for n in ("irb_submissions", "projectemails", "investigators")]
            rule = catalog.NEEDS_ATTENTION if job == "irb_submissions" else catalog.REMINDER
            out = (catalog.escalation.escalation_notices(*day[:2], rule, DEFAULT) if job == "irb_submissions"
                   else catalog.certificates.certificate_notices(day[2], rule, DEFAULT))
            found.append(spark_rows(out.select(*keys)))
        assert found[0] == found[1] and found[0]
