"""Reminder state changes: escalate approvals, mark certificates sent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.rules import CERTIFICATES, Certificate, CertificateRule, EscalationRule


def advance_all(submissions: DataFrame, due: Column, rule: EscalationRule, fired: bool) -> DataFrame:
    """Move every due row to the rule's next stage when ``fired`` (one delivered notice).

    Both columns are computed from the old values in one projection, so the
    status test is never applied to a flag that was just set.
    """
    hit = F.coalesce(due, F.lit(False)) & F.lit(bool(fired))
    return submissions.withColumns(
        {
            "expirystatus": F.when(hit, F.lit(rule.next_status)).otherwise(F.col("expirystatus")),
            rule.flag: F.when(hit, F.lit(1)).otherwise(F.col(rule.flag)).cast("int"),
        }
    )


def advance_delivered(
    submissions: DataFrame, due: Column, rule: EscalationRule, delivered_keys: DataFrame,
    keys: Sequence[str] = ("project", "regbody", "expiry_date"),
) -> DataFrame:
    """Advance only due rows whose own notice key is in ``delivered_keys``.

    Only the due slice (a pushed-down filter) takes part in the join; the
    rest of the table streams through unchanged, so the big table is never
    shuffled for a keyed update. Keys match null-safely.
    """
    cols = list(submissions.columns)
    is_due = F.coalesce(due, F.lit(False))
    marked = submissions.withColumn("_due", is_due)
    rest = marked.where(~F.col("_due")).drop("_due")
    due_rows = marked.where(F.col("_due")).drop("_due")
    dk = delivered_keys.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct().withColumn("_hit", F.lit(True))
    cond = None
    for k in keys:
        c = due_rows[k].eqNullSafe(dk[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = due_rows.join(dk, cond, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    advanced = joined.withColumns(
        {
            "expirystatus": F.when(hit, F.lit(rule.next_status)).otherwise(F.col("expirystatus")),
            rule.flag: F.when(hit, F.lit(1)).otherwise(F.col(rule.flag)).cast("int"),
        }
    ).select(*cols)
    return rest.unionByName(advanced)


def mark_sent(
    investigators: DataFrame, delivered: DataFrame, rule: CertificateRule,
    certs: Sequence[Certificate] = CERTIFICATES, candidates: Column | None = None,
) -> DataFrame:
    """Set the rule's flag to 1 for each delivered (investigator_id, cert).

    Delivered notices are reduced to one row per investigator holding the
    set of certificates (at most one entry per certificate), then left
    joined; no flag is ever cleared. ``candidates`` (a row predicate that
    every delivered investigator satisfies, such as the rule's window)
    limits the join to that slice; the other rows pass through unshuffled.
    """
    cols = list(investigators.columns)
    sets = delivered.groupBy("investigator_id").agg(F.collect_set("cert").alias("_certs"))
    if candidates is None:
        slice_, rest = investigators, None
    else:
        marked = investigators.withColumn("_cand", F.coalesce(candidates, F.lit(False)))
        slice_ = marked.where(F.col("_cand")).drop("_cand")
        rest = marked.where(~F.col("_cand")).drop("_cand")
    joined = slice_.join(sets, "investigator_id", "left")
    updates = {}
    for c in certs:
        flag = rule.flag_column(c)
        hit = F.coalesce(F.array_contains(F.col("_certs"), F.lit(c.name)), F.lit(False))
        updates[flag] = F.when(hit, F.lit(1)).otherwise(F.col(flag)).cast("int")
    out = joined.withColumns(updates).select(*cols)
    return out if rest is None else rest.unionByName(out)


def changed_rows(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows of ``after`` whose ``columns`` differ (null-safely) from ``before``."""
    b = before.select(key, *[F.col(c).alias(f"_old_{c}") for c in columns])
    joined = after.join(b, key, "inner")
    diff = None
    for c in columns:
        d = ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        diff = d if diff is None else diff | d
    return joined.where(diff).drop(*[f"_old_{c}" for c in columns])
