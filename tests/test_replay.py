"""Closed-form catch-up jobs against a brute-force day-by-day replay."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from compare import spark_rows
from lapsekit import catalog
from lapsekit.params import DEFAULT
from lapsekit.plans import catch_up, certificates
from lapsekit.sinks.outbox import read_outbox
from lapsekit.sinks.store import Store
from lapsekit.sources.tables import ParquetSource


def _brute_escalation(subs: pd.DataFrame, contacted: set, start: dt.date, end: dt.date) -> pd.DataFrame:
    s = subs.copy()
    s["na_date"] = None
    s["critical_date"] = None
    day = start
    while day <= end:
        for status, window, flag, nxt, col in (
            ("OK", 61, "needsattentionsent", "Needs Attention", "na_date"),
            ("Needs Attention", 31, "criticalsent", "Critical", "critical_date"),
        ):
            exp = s["expiry_date"]
            due = exp.notna() & (s["expirystatus"] == status) & (s[flag] == 0)
            due &= exp.map(lambda e: e is not None and not pd.isna(e) and (e - day).days <= window)
            if (due & s["project"].isin(contacted)).any():
                s.loc[due, "expirystatus"] = nxt
                s.loc[due, flag] = 1
                s.loc[due, col] = day
        day += dt.timedelta(days=1)
    return s


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_escalation_catch_up_equals_daily_replay(spark, folder):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    src = ParquetSource(spark, odd)
    subs = src.read("irb_submissions").select(
        "submission_id", "project", "expiry_date", "expirystatus", "needsattentionsent", "criticalsent"
    ).toPandas()
    subs["needsattentionsent"] = subs["needsattentionsent"].astype("object")
    subs["criticalsent"] = subs["criticalsent"].astype("object")
    pe = src.read("projectemails").toPandas()
    contacted = set(pe.loc[pe["emailaddress"].notna(), "project"].dropna())
    want = _brute_escalation(subs, contacted, dt.date(2002, 1, 1), dt.date(2002, 3, 31))
    got = catalog.escalation_catch_up(spark, odd).toPandas().set_index("submission_id").sort_index()
    want = want.set_index("submission_id").sort_index()
    assert len(got) == len(want)
    for col in ("expirystatus", "na_date", "critical_date"):
        a = got[col].where(got[col].notna(), None).tolist()
        b = want[col].where(want[col].notna(), None).tolist()
        assert a == b, col
    for col in ("needsattentionsent", "criticalsent"):
        a = [None if pd.isna(v) else int(v) for v in got[col]]
        b = [None if pd.isna(v) else int(v) for v in want[col]]
        assert a == b, col


def _brute_certificates(inv: pd.DataFrame, start: dt.date, end: dt.date) -> set:
    flags = {}
    out = set()
    day = start
    while day <= end:
        for job, hi, fam in (("cert_reminder", 30, "60"), ("cert_final", 7, "30")):
            for _, r in inv.iterrows():
                addr = r["email_address"]
                if addr is None or pd.isna(addr) or addr.strip(" ") == "":
                    continue
                for cert, p in (("APL", "apl"), ("GCP", "gcp"), ("HSP", "hsp")):
                    e = r[f"{p}_expiry_date"]
                    if e is None or pd.isna(e) or not (0 <= (e - day).days <= hi):
                        continue
                    key = (r["investigator_id"], p, fam)
                    v = flags.get(key, r[f"{p}_{fam}_day_sent"])
                    if v is None or pd.isna(v) or v == 0:
                        flags[key] = 1
                        out.add((day, job, int(r["investigator_id"]), cert, e))
        day += dt.timedelta(days=1)
    return out


def test_cert_catch_up_equals_daily_replay(spark, sf0001):
    inv = ParquetSource(spark, sf0001).read("investigators").toPandas()
    inv = inv.astype(object).where(inv.notna(), None)
    want = _brute_certificates(inv, dt.date(2002, 1, 1), dt.date(2002, 1, 31))
    got = {tuple(r) for r in catalog.cert_catch_up(spark, sf0001).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_a_stopped_catch_up_goes_on_after_its_last_completed_days(spark, request, tmp_path, folder):
    src = ParquetSource(spark, request.getfixturevalue(folder))
    subs, contacts, people = (src.read(n) for n in ("irb_submissions", "projectemails", "investigators"))
    end, store = dt.date(2002, 2, 20), Store(str(tmp_path / "store"))
    whole = catch_up.escalation_replay(subs, contacts, DEFAULT.as_of, end)
    first = next(catch_up.resumed_escalation(subs, contacts, end, DEFAULT, store, "a", days=17))
    assert first[0] == dt.date(2002, 1, 17)
    sent = read_outbox(spark, store.outbox).count()
    # The restart gets no approvals: what it returns can only come from the completed days.
    *_, (last, resumed) = catch_up.resumed_escalation(subs.limit(0), contacts, end, DEFAULT, store, "a", days=17)
    assert last == end and spark_rows(resumed) == spark_rows(whole)
    outbox = read_outbox(spark, store.outbox)
    expected = catch_up.replay_notices(whole, contacts, DEFAULT)
    assert 0 < sent < outbox.count() and spark_rows(outbox.select("notice_id", "recipients")) == spark_rows(expected.select("notice_id", "recipients"))

    next(catch_up.resumed_certificates(people, end, DEFAULT, store, "a", days=17))
    parts = list(catch_up.resumed_certificates(people.where("false"), end, DEFAULT, store, "a", days=17))
    assert [rows.count() > 0 for _, rows in parts] == [True, False, False]
    parts = [rows for _, rows in catch_up.resumed_certificates(people, end, DEFAULT, store, "b", days=17)]
    assert spark_rows(parts[0].union(parts[1]).union(parts[2])) == spark_rows(certificates.catch_up(people, DEFAULT.as_of, end))
