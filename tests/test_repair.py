"""Repairs of live and legacy tables: laws, made-up spellings and a load that gets published."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from lapsekit import catalog, schemas
from lapsekit.params import DEFAULT
from lapsekit.plans import migration, repair
from lapsekit.sinks.store import Store
from lapsekit.sinks.versions import VersionedTable
from lapsekit.sources.tables import FrameSource, ParquetSource


def test_only_unique_matches_are_corrected(spark):
    # Made-up codes: "ab-1" and "AB-1" are both valid, so " ab-1" matches two.
    projects = spark.createDataFrame([("AB-1",), ("ab-1",), ("CD-2",)], "project string")
    boards = spark.createDataFrame([("North Board",)], "regbody string")
    rows = [(1, "cd-2 ", "north board", "ok"), (2, " ab-1", "North Board", "OK"), (3, None, None, None), (4, "XX", "\tNorth Board", "Expired"), (5, "ab-1", "NORTH BOARD ", "CRITICAL")]
    subs = spark.createDataFrame(rows, "submission_id long, project string, regbody string, expirystatus string")
    got = {r["submission_id"]: (r["project"], r["regbody"], r["expirystatus"], [c["column_name"] for c in r["repairs"]])
           for r in repair.repaired_submissions(subs, projects, boards).collect()}
    assert got == {
        1: ("CD-2", "North Board", "OK", ["expirystatus", "project", "regbody"]), 2: (" ab-1", "North Board", "OK", []), 3: (None, None, None, []),
        4: ("XX", "\tNorth Board", "Expired", []), 5: ("ab-1", "North Board", "Critical", ["expirystatus", "regbody"]),
    }


def test_repairing_again_changes_nothing_and_the_log_undoes_it(spark, odd):
    source = ParquetSource(spark, odd)
    subs, projects, boards = (source.read(n) for n in ("irb_submissions", "projects", "regbodies"))
    assert catalog.repaired_submissions(spark, odd).where(F.size("repaired") > 0).count() > 0
    store = Store.lasting(spark, odd, "repair")
    once = VersionedTable(spark, store.table("irb_submissions")).read().drop("repairs")
    again = repair.repaired_submissions(once, projects, boards)
    assert again.where(F.size("repairs") > 0).count() == 0 and spark_rows(again.drop("repairs")) == spark_rows(once)
    log = {}
    for r in VersionedTable(spark, store.table("repairs")).read().collect():
        log.setdefault(r["submission_id"], {})[r["column_name"]] = (r["old_value"], r["new_value"])
    undone = []
    for r in once.collect():
        row = r.asDict()
        for column, (old, new) in log.get(r["submission_id"], {}).items():
            assert row[column] == new != old
            row[column] = old
        undone.append(tuple(row.values()))
    assert sorted(map(repr, undone)) == sorted(repr(tuple(r)) for r in subs.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_repaired_migration_is_published_and_accounts_for_every_row(spark, request, folder):
    root = request.getfixturevalue(folder)
    for r in catalog.repaired_migration(spark, root).collect():
        assert r["source_rows"] == r["loaded_rows"] + r["merged_rows"] + r["quarantined_rows"]
    store = Store.lasting(spark, root, "repaired_migration").root
    run = migration.current_run(spark, store)
    report = spark.read.parquet(f"{store}/runs/{run}/_integrity_report")
    assert report.count() == 15 and report.agg(F.sum("orphan_rows")).first()[0] == 0
    aside = spark.read.parquet(f"{store}/runs/{run}/quarantine/projectbodies")
    assert aside.columns == [*schemas.PROJECTBODIES.fieldNames(), "reasons"]
    assert aside.count() > 0 and aside.where(F.size("reasons") == 0).count() == 0


def test_children_follow_the_loaded_spelling(spark, tmp_path):
    # Made-up legacy lists with several spellings of one code.
    lists = {
        "legacy_projects": spark.createDataFrame([("TB-1",), ("tb-1 ",), ("TB-1",), (None,)], schemas.LEGACY_PROJECTS),
        "regbodies": spark.createDataFrame([("B",)], schemas.REGBODIES), "emails": spark.createDataFrame([("a@example.org",)], schemas.EMAILS),
        "legacy_projectemails": spark.createDataFrame(
            [("tb-1 ", "A@example.org"), ("TB-1", "a@example.org"), (None, "a@example.org"), ("TB-2", "a@example.org"), ("TB-2", "b@example.org")], schemas.PROJECTEMAILS),
        "projectbodies": spark.createDataFrame([], schemas.PROJECTBODIES),
    }
    source = FrameSource(lists)
    got = {r["table_name"]: tuple(r)[1:] for r in repair.repaired_migration(spark, source, source, str(tmp_path), DEFAULT).collect()}
    assert got == {"projects": (4, 1, 2, 1), "regbodies": (1, 1, 0, 0), "emails": (1, 1, 0, 0), "projectemails": (5, 2, 1, 2), "irb_submissions": (0, 0, 0, 0)}
    run = f"{tmp_path}/runs/{migration.current_run(spark, str(tmp_path))}"
    assert sorted(map(tuple, spark.read.parquet(f"{run}/projectemails").collect()), key=str) == [("TB-1", "a@example.org"), (None, "a@example.org")]
    aside = {(r["project"], r["emailaddress"]): r["reasons"] for r in spark.read.parquet(f"{run}/quarantine/legacy_projectemails").collect()}
    assert aside == {("TB-2", "a@example.org"): ["unknown_project"], ("TB-2", "b@example.org"): ["unknown_project", "unknown_emailaddress"]}
