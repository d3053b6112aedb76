"""Investigator certificate reminders (APL, GCP, HSP).

The thirty-day reminder (``REMINDER``) and the final reminder (``FINAL``)
each send one message per investigator and certificate expiring 0 to N days
from the run day whose flag is unset, to the investigator's address as
stored plus the administrator. A delivered reminder sets the flag; nothing
ever clears one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.dates import due_between, timestamp_literal
from lapsekit.functions.predicates import fold, has_content, unsent
from lapsekit.functions.text import iso_date, notice_id, render, stable_id
from lapsekit.operators.grouping import without_known
from lapsekit.operators.outcomes import day_reports, with_outcomes
from lapsekit.operators.ranking import with_global_rank
from lapsekit.operators.reshape import unpivot_certificates
from lapsekit.operators.state import mark_sent
from lapsekit.params import RunParams
from lapsekit.plans import messages
from lapsekit.rules import CERTIFICATE_RULES, CERTIFICATES, FINAL, REMINDER, Certificate, CertificateRule
from lapsekit.sinks.outbox import write_outbox
from lapsekit.sinks.store import Store
from lapsekit.sinks.versions import VersionedTable
from lapsekit import schemas
from lapsekit.sources.tables import conform

NOTICE_KEY = ("investigator_id", "cert")
NOTICE_COLUMNS = (
    "run_date", "job", "kind", "investigator_id", "cert", "name", "expiry_date", "sender",
    "recipients", "notice_rank", "subject", "body",
)


def window_prefilter(rules: Sequence[CertificateRule], params: RunParams, certs: Sequence[Certificate] = CERTIFICATES) -> Column:
    """OR of every certificate's window on the wide row.

    Filters written after the unpivot cannot reach the files, so this
    disjunction is applied first and is pushed to the Parquet scan.
    """
    cond = None
    for c in certs:
        for r in rules:
            w = due_between(c.expiry, params.as_of, r.lo, r.hi)
            cond = w if cond is None else cond | w
    return cond


def due_certificates(investigators: DataFrame, rule: CertificateRule, params: RunParams) -> DataFrame:
    """One row per (investigator, certificate) owed ``rule``'s reminder on the run day."""
    flag = rule.flag
    wide = investigators.where(window_prefilter([rule], params) & has_content("email_address"))
    long = unpivot_certificates(wide)
    return long.where(
        F.col("expiry_date").isNotNull()
        & due_between("expiry_date", params.as_of, rule.lo, rule.hi)
        & unsent(flag)
    )


def certificate_notices(investigators: DataFrame, rule: CertificateRule, params: RunParams, known: DataFrame | None = None) -> DataFrame:
    """The rule's notices of the run day, ranked by certificate, expiry date and id; those in ``known`` are left out."""
    due = due_certificates(investigators, rule, params)
    ranked = with_global_rank(due, ["cert_pos", "expiry_date", "investigator_id"], name="notice_rank")
    identity = notice_id(F.lit(rule.job), F.lit(params.as_of), F.lit("reminder"), "investigator_id", "cert")
    if known is not None:
        ranked = without_known(ranked, identity, known)
    return ranked.select(
        identity.alias("notice_id"),
        F.lit(params.as_of).alias("run_date"),
        F.lit(rule.job).alias("job"),
        F.lit("reminder").alias("kind"),
        "investigator_id", "cert", "name", "expiry_date",
        F.lit(params.sender).alias("sender"),
        F.array(F.col("email_address"), F.lit(params.admin)).alias("recipients"),
        F.col("notice_rank").cast("int").alias("notice_rank"),
        render(rule.subject, "cert").alias("subject"),
        render(rule.body, "name", "cert", iso_date("expiry_date")).alias("body"),
    )


def due_counts(investigators: DataFrame, rules: Sequence[CertificateRule], params: RunParams) -> DataFrame:
    """Reminders owed per job and certificate, zeros included.

    The (job, certificate) grid comes from the rules; the counts are one
    aggregation over the due rows of all rules.
    """
    spark = investigators.sparkSession
    parts = [due_certificates(investigators, r, params).select(F.lit(r.job).alias("job"), "cert") for r in rules]
    due = parts[0]
    for p in parts[1:]:
        due = due.unionByName(p)
    counts = due.groupBy("job", "cert").agg(F.count(F.lit(1)).alias("due_count"))
    grid = spark.createDataFrame([(r.job, c.name) for r in rules for c in CERTIFICATES], "job string, cert string")
    return grid.join(counts, ["job", "cert"], "left").select(
        "job", "cert", F.coalesce("due_count", F.lit(0)).cast("long").alias("due_count")
    )


def run_notices(
    spark: SparkSession, investigators: DataFrame, rule: CertificateRule, params: RunParams, store: Store
) -> DataFrame:
    """Write the rule's notices, or its heartbeat, to the outbox; audit each one and the per-certificate counts.

    Returns the notices due on the table as given.
    """
    notices = certificate_notices(investigators, rule, params)
    beat = messages.heartbeat(notices, rule.job, rule.heartbeat_subject, rule.heartbeat_body, params)
    everything = notices.unionByName(beat, allowMissingColumns=True)
    write_outbox(everything, store.outbox, [rule.job], params.as_of)
    counts = due_counts(investigators, [rule], params)
    count_events = conform(
        counts.select(
            stable_id(F.col("job"), F.lit(params.as_of), F.lit("due_count"), F.col("cert")).alias("event_id"),
            F.lit(params.as_of).alias("run_date"), "job", F.lit("due_count").alias("event"),
            timestamp_literal(params.run_ts).alias("event_ts"), "cert", F.col("due_count").alias("row_count"),
        ),
        schemas.AUDIT_EVENTS,
    )
    run = messages.run_event(spark, rule.job, "notices", notices.count(), params)
    messages.append_audit(messages.message_events(everything, params).unionByName(count_events).unionByName(run), store.audit, params, rule.job)
    return notices


def delivered_notices(notices: DataFrame, deliveries: DataFrame, rule: CertificateRule, params: RunParams) -> DataFrame:
    """Outcome of each notice from the day's reports: delivered, failed or pending."""
    return with_outcomes(notices, day_reports(deliveries, rule.job, params.as_of), NOTICE_KEY)


def apply_deliveries(investigators: DataFrame, deliveries: DataFrame, rule: CertificateRule, params: RunParams) -> DataFrame:
    """Investigators with the rule's flag set for every delivered notice of the day."""
    notices = due_certificates(investigators, rule, params).select(*NOTICE_KEY)
    outcomes = delivered_notices(notices, deliveries, rule, params)
    return mark_sent(investigators, outcomes.where(F.col("outcome") == "delivered"), rule, candidates=candidates(rule, params))


def candidates(rule: CertificateRule, params: RunParams) -> Column:
    """Rows that can hold a notice of ``rule`` today: in some certificate's window, with an address."""
    return window_prefilter([rule], params) & has_content("email_address")


def run_mark_sent(
    spark: SparkSession, investigators: DataFrame, deliveries: DataFrame,
    rule: CertificateRule, params: RunParams, store: Store,
) -> DataFrame:
    """Write the flagged investigators as a new version and audit every outcome.

    Updated and failed notices each get an audit event; when no reminder of
    the run was delivered, also when all failed, one heartbeat goes to the
    monitor through the outbox.
    """
    notices = due_certificates(investigators, rule, params).select(*NOTICE_KEY)
    outcomes = delivered_notices(notices, deliveries, rule, params).cache()
    try:
        after = mark_sent(investigators, outcomes.where(F.col("outcome") == "delivered"), rule,
                          candidates=candidates(rule, params))
        table = VersionedTable(spark, store.table("investigators"))
        version = table.write(after, note=f"{rule.job} {params.as_of}")
        event = F.when(F.col("outcome") == "delivered", F.lit("updated")).otherwise(F.col("outcome"))
        events = conform(
            outcomes.where(F.col("outcome") != "pending").select(
                stable_id(F.lit(rule.job), F.lit(params.as_of), event, "investigator_id", "cert").alias("event_id"),
                F.lit(params.as_of).alias("run_date"), F.lit(rule.job).alias("job"), event.alias("event"),
                timestamp_literal(params.run_ts).alias("event_ts"), "investigator_id", "cert",
                F.when(F.col("outcome") == "failed", F.col("last_error")).alias("detail"),
            ),
            schemas.AUDIT_EVENTS,
        )
        delivered = outcomes.where(F.col("outcome") == "delivered")
        beat = messages.heartbeat(delivered, rule.job, rule.heartbeat_subject, rule.heartbeat_body, params)
        write_outbox(beat, store.outbox, [rule.job], params.as_of)
        messages.append_audit(events.unionByName(messages.message_events(beat, params)), store.audit, params, rule.job)
    finally:
        outcomes.unpersist()
    return table.read(version)


# ------------------------------------------------------------------ reports

def certificates_long(investigators: DataFrame) -> DataFrame:
    """Three rows per investigator, one per certificate, NULLs kept."""
    return unpivot_certificates(investigators, keep=("investigator_id",)).select(
        "investigator_id", "cert", F.col("cert_pos").cast("int").alias("cert_pos"), "expiry_date", "sent_60", "sent_30"
    )


def uncontactable(investigators: DataFrame, params: RunParams) -> DataFrame:
    """Investigators owed a reminder today whose address is NULL, empty or only spaces."""
    wide = investigators.where(window_prefilter(CERTIFICATE_RULES, params) & ~F.coalesce(has_content("email_address"), F.lit(False)))
    long = unpivot_certificates(wide)
    owed = None
    for r in CERTIFICATE_RULES:
        flag = r.flag
        c = F.col("expiry_date").isNotNull() & due_between("expiry_date", params.as_of, r.lo, r.hi) & unsent(flag)
        owed = c if owed is None else owed | c
    q = long.where(owed)
    return q.groupBy("investigator_id", "name", "email_address").agg(
        F.transform(F.array_sort(F.collect_set(F.struct("cert_pos", "cert"))), lambda s: s["cert"]).alias("certs")
    )


def flags_blocking_renewal(investigators: DataFrame, params: RunParams) -> DataFrame:
    """Set flags whose certificate now expires outside that flag's window."""
    long = unpivot_certificates(investigators, keep=("investigator_id",))
    days = F.datediff("expiry_date", F.lit(params.as_of))
    f60 = long.where((F.col("sent_60") == 1) & (days > REMINDER.hi)).select("investigator_id", "cert", F.lit("60_day").alias("flag"), "expiry_date")
    f30 = long.where((F.col("sent_30") == 1) & (days > FINAL.hi)).select("investigator_id", "cert", F.lit("30_day").alias("flag"), "expiry_date")
    return f60.unionByName(f30)


STATUS_BUCKETS = ("missing", "expired", "final_window", "reminder_window", "valid")


def status_summary(investigators: DataFrame, params: RunParams) -> DataFrame:
    """Investigators per certificate and status bucket, all 15 combinations."""
    spark = investigators.sparkSession
    long = unpivot_certificates(investigators, keep=("investigator_id",))
    days = F.datediff("expiry_date", F.lit(params.as_of))
    bucket = (
        F.when(F.col("expiry_date").isNull(), "missing")
        .when(days < 0, "expired")
        .when(days <= FINAL.hi, "final_window")
        .when(days <= REMINDER.hi, "reminder_window")
        .otherwise("valid")
    )
    counts = long.groupBy("cert", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("investigators"))
    grid = spark.createDataFrame([(c.name, b) for c in CERTIFICATES for b in STATUS_BUCKETS], "cert string, bucket string")
    return grid.join(counts, ["cert", "bucket"], "left").select(
        "cert", "bucket", F.coalesce("investigators", F.lit(0)).cast("long").alias("investigators")
    )


def shared_mailboxes(investigators: DataFrame) -> DataFrame:
    """Folded addresses used by two or more investigators, with their ids."""
    folded = investigators.select("investigator_id", fold("email_address").alias("mailbox")).where(
        F.col("mailbox").isNotNull() & (F.col("mailbox") != "")
    )
    return (
        folded.groupBy("mailbox")
        .agg(F.count(F.lit(1)).alias("investigators"), F.sort_array(F.collect_list("investigator_id")).alias("investigator_ids"))
        .where(F.col("investigators") >= 2)
    )


def catch_up(investigators: DataFrame, start: dt.date, end: dt.date, rules: Sequence[CertificateRule] = CERTIFICATE_RULES) -> DataFrame:
    """Notices of daily runs from ``start`` to ``end`` with every notice delivered.

    Flags only go from unset to set and each rule reads its own flag, so a
    certificate is reminded on the first day its window covers, and never
    again: the day is ``max(start, expiry - hi)`` when that is on or before
    ``min(end, expiry - lo)`` and the flag was unset at the start. This is
    one pass over the table instead of one job per day, and its result is
    the same as replaying the days in order.
    """
    earliest = start + dt.timedelta(days=min(r.lo for r in rules))
    latest = end + dt.timedelta(days=max(r.hi for r in rules))
    in_reach = reduce(or_, [F.col(c.expiry).between(F.lit(earliest), F.lit(latest)) for c in CERTIFICATES])
    long = unpivot_certificates(investigators.where(has_content("email_address") & in_reach))
    parts = []
    for r in rules:
        flag = r.flag
        first = F.greatest(F.date_sub("expiry_date", r.hi), F.lit(start))
        last = F.least(F.date_sub("expiry_date", r.lo), F.lit(end))
        parts.append(
            long.where(F.col("expiry_date").isNotNull() & unsent(flag) & (first <= last)).select(
                first.alias("run_date"), F.lit(r.job).alias("job"), "investigator_id", "cert", "expiry_date"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def notice_history(investigators: DataFrame, start: dt.date, end: dt.date, rules: Sequence[CertificateRule] = CERTIFICATE_RULES) -> DataFrame:
    """Per investigator and certificate, the notices that daily runs from ``start`` to ``end`` send, in order.

    Rules that fire on the same day are listed in the order of ``rules``.
    """
    turn = F.array_position(F.array(*[F.lit(r.job) for r in rules]), F.col("job"))
    sent = F.sort_array(F.collect_list(F.struct("run_date", turn.alias("turn"), "job")))
    return catch_up(investigators, start, end, rules).groupBy("investigator_id", "cert", "expiry_date").agg(
        F.transform(sent, lambda n: F.struct(n["run_date"].alias("run_date"), n["job"].alias("job"))).alias("notices"))


# ------------------------------------------------------------- reference SQL

def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _long_sql(flag_family: str) -> str:
    parts = [
        f"SELECT investigator_id, name, email_address, '{c.name}' AS cert, {c.position} AS cert_pos, "
        f"{c.expiry} AS expiry_date, {getattr(c, flag_family)} AS sent FROM investigators"
        for c in CERTIFICATES
    ]
    return "\nUNION ALL\n".join(parts)


def _due_cert_sql(rule: CertificateRule) -> str:
    return f"""
  SELECT * FROM ({_long_sql(rule.flag)}) c
  WHERE expiry_date IS NOT NULL AND email_address IS NOT NULL AND trim(email_address, ' ') <> ''
    AND date_diff('day', DATE '2002-01-01', expiry_date) BETWEEN {rule.lo} AND {rule.hi}
    AND (sent IS NULL OR sent = 0)"""


def _cert_notices_sql(rule: CertificateRule) -> str:
    return f"""
WITH due AS ({_due_cert_sql(rule)})
SELECT DATE '2002-01-01' AS run_date, {_lit(rule.job)} AS job, 'reminder' AS kind, investigator_id, cert, name,
       expiry_date, 'reminders@example.org' AS sender, [email_address, 'admin@example.org'] AS recipients,
       CAST(row_number() OVER (ORDER BY cert_pos, expiry_date, investigator_id) AS INTEGER) AS notice_rank,
       printf({_lit(rule.subject)}, cert) AS subject,
       printf({_lit(rule.body)}, coalesce(name, ''), cert, strftime(expiry_date, '%Y-%m-%d')) AS body
FROM due
"""


def _mark_sent_sql(rule: CertificateRule) -> str:
    cols = []
    for f in schemas.INVESTIGATORS.fieldNames():
        cert = next((c for c in CERTIFICATES if rule.flag_column(c) == f), None)
        if cert is None:
            cols.append(f)
        else:
            cols.append(
                f"CASE WHEN EXISTS (SELECT 1 FROM hit h WHERE h.investigator_id = i.investigator_id "
                f"AND h.cert = '{cert.name}') THEN 1 ELSE {f} END AS {f}"
            )
    return f"""
WITH due AS ({_due_cert_sql(rule)}),
ok AS (SELECT DISTINCT investigator_id, cert FROM deliveries
       WHERE job = {_lit(rule.job)} AND kind = 'reminder' AND run_date = DATE '2002-01-01' AND ok),
hit AS (SELECT due.investigator_id, due.cert FROM due JOIN ok
        ON ok.investigator_id = due.investigator_id AND ok.cert = due.cert)
SELECT {", ".join(cols)} FROM investigators i
"""


_ALL_LONG = "\nUNION ALL\n".join(
    f"SELECT investigator_id, name, email_address, '{c.name}' AS cert, {c.position} AS cert_pos, {c.expiry} AS expiry_date, "
    f"{c.sent_60} AS sent_60, {c.sent_30} AS sent_30 FROM investigators"
    for c in CERTIFICATES
)

CERT_REMINDER_NOTICES_SQL = _cert_notices_sql(REMINDER)
CERT_FINAL_NOTICES_SQL = _cert_notices_sql(FINAL)
CERT_REMINDER_MARK_SENT_SQL = _mark_sent_sql(REMINDER)
CERT_FINAL_MARK_SENT_SQL = _mark_sent_sql(FINAL)

CERTIFICATES_LONG_SQL = f"""
SELECT investigator_id, cert, CAST(cert_pos AS INTEGER) AS cert_pos, expiry_date,
       CAST(sent_60 AS INTEGER) AS sent_60, CAST(sent_30 AS INTEGER) AS sent_30
FROM ({_ALL_LONG}) l
"""

CERT_DUE_COUNTS_SQL = f"""
WITH grid AS (
  SELECT * FROM (VALUES ('cert_reminder'), ('cert_final')) j(job), (VALUES ('APL'), ('GCP'), ('HSP')) c(cert)
), due AS (
  SELECT 'cert_reminder' AS job, cert FROM ({_due_cert_sql(REMINDER)}) a
  UNION ALL
  SELECT 'cert_final' AS job, cert FROM ({_due_cert_sql(FINAL)}) b
)
SELECT g.job, g.cert, CAST(count(d.cert) AS BIGINT) AS due_count
FROM grid g LEFT JOIN due d ON d.job = g.job AND d.cert = g.cert
GROUP BY g.job, g.cert
"""

UNCONTACTABLE_INVESTIGATORS_SQL = f"""
WITH l AS ({_ALL_LONG}),
q AS (
  SELECT * FROM l
  WHERE (email_address IS NULL OR trim(email_address, ' ') = '') AND expiry_date IS NOT NULL AND (
    (date_diff('day', DATE '2002-01-01', expiry_date) BETWEEN 0 AND 30 AND (sent_60 IS NULL OR sent_60 = 0))
    OR (date_diff('day', DATE '2002-01-01', expiry_date) BETWEEN 0 AND 7 AND (sent_30 IS NULL OR sent_30 = 0)))
)
SELECT investigator_id, any_value(name) AS name, any_value(email_address) AS email_address,
       list(DISTINCT cert ORDER BY cert) AS certs
FROM q GROUP BY investigator_id
"""

FLAGS_BLOCKING_RENEWAL_SQL = f"""
WITH l AS ({_ALL_LONG})
SELECT investigator_id, cert, '60_day' AS flag, expiry_date FROM l
WHERE sent_60 = 1 AND date_diff('day', DATE '2002-01-01', expiry_date) > 30
UNION ALL
SELECT investigator_id, cert, '30_day' AS flag, expiry_date FROM l
WHERE sent_30 = 1 AND date_diff('day', DATE '2002-01-01', expiry_date) > 7
"""

CERT_STATUS_SUMMARY_SQL = f"""
WITH l AS ({_ALL_LONG}),
b AS (
  SELECT cert, CASE WHEN expiry_date IS NULL THEN 'missing'
                    WHEN date_diff('day', DATE '2002-01-01', expiry_date) < 0 THEN 'expired'
                    WHEN date_diff('day', DATE '2002-01-01', expiry_date) <= 7 THEN 'final_window'
                    WHEN date_diff('day', DATE '2002-01-01', expiry_date) <= 30 THEN 'reminder_window'
                    ELSE 'valid' END AS bucket
  FROM l
), grid AS (
  SELECT * FROM (VALUES ('APL'), ('GCP'), ('HSP')) c(cert),
                (VALUES ('missing'), ('expired'), ('final_window'), ('reminder_window'), ('valid')) k(bucket)
)
SELECT g.cert, g.bucket, CAST(count(b.cert) AS BIGINT) AS investigators
FROM grid g LEFT JOIN b ON b.cert = g.cert AND b.bucket = g.bucket
GROUP BY g.cert, g.bucket
"""

SHARED_MAILBOXES_SQL = """
WITH f AS (
  SELECT investigator_id, lower(trim(email_address, ' ')) AS mailbox FROM investigators
  WHERE email_address IS NOT NULL
)
SELECT mailbox, CAST(count(*) AS BIGINT) AS investigators, list(investigator_id ORDER BY investigator_id) AS investigator_ids
FROM f WHERE mailbox <> '' GROUP BY mailbox HAVING count(*) >= 2
"""

# Brute force: every replayed day is tried and the first qualifying one kept.
CERT_CATCH_UP_SQL = f"""
WITH l AS ({_ALL_LONG}),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2002-01-01', DATE '2002-02-01', INTERVAL 1 DAY) t(d)),
ok AS (SELECT * FROM l WHERE expiry_date IS NOT NULL AND email_address IS NOT NULL AND trim(email_address, ' ') <> ''),
r AS (
  SELECT min(days.d) AS run_date, 'cert_reminder' AS job, investigator_id, cert, expiry_date FROM ok, days
  WHERE date_diff('day', days.d, expiry_date) BETWEEN 0 AND 30 AND (sent_60 IS NULL OR sent_60 = 0)
  GROUP BY investigator_id, cert, expiry_date
  UNION ALL
  SELECT min(days.d) AS run_date, 'cert_final' AS job, investigator_id, cert, expiry_date FROM ok, days
  WHERE date_diff('day', days.d, expiry_date) BETWEEN 0 AND 7 AND (sent_30 IS NULL OR sent_30 = 0)
  GROUP BY investigator_id, cert, expiry_date
)
SELECT run_date, job, investigator_id, cert, expiry_date FROM r
"""

INVESTIGATOR_CERTIFICATE_HISTORY_SQL = f"""
WITH sent AS ({CERT_CATCH_UP_SQL.replace("DATE '2002-02-01'", "DATE '2003-01-01'")})
SELECT investigator_id, cert, expiry_date,
       list({{'run_date': run_date, 'job': job}} ORDER BY run_date, job = 'cert_final') AS notices
FROM sent GROUP BY investigator_id, cert, expiry_date
"""
