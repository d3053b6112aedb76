"""Delivery outcomes per notice from the mail tool's report rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOTICE_KEY = ("run_date", "job", "kind", "project", "regbody", "expiry_date", "investigator_id", "cert")
REMINDER_KEY = ("run_date", "job", "project", "regbody", "expiry_date", "investigator_id", "cert")


def attempt_summary(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per report key: attempts, delivered, first success, last attempt, last error.

    Replayed copies share an ``attempt_id`` and count once. ``ok`` NULL is
    not a success. The latest attempt is the greatest ``attempted_at``, ties
    by the greatest ``attempt_id``.
    """
    ok = F.coalesce(F.col("ok"), F.lit(False))
    order = F.struct("attempted_at", "attempt_id")
    return deliveries.groupBy(*keys).agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.max(ok).alias("delivered"),
        F.min(F.when(ok, F.col("attempted_at"))).alias("first_ok_at"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.max_by(F.col("error"), order).alias("last_error"),
    )


def day_reports(deliveries: DataFrame, job: str, as_of: dt.date) -> DataFrame:
    """Reminder report rows of one job and run day."""
    return deliveries.where(
        (F.col("job") == F.lit(job)) & (F.col("kind") == F.lit("reminder")) & (F.col("run_date") == F.lit(as_of))
    )


def with_outcomes(notices: DataFrame, deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join each notice to its attempt summary; no attempt means pending.

    Keys match null-safely (a NULL board in a report matches a NULL board in
    the notice). Reports that match no notice are ignored, and one failed
    notice never hides the others.
    """
    summary = attempt_summary(deliveries, keys)
    renamed = summary.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                             "attempts", "delivered", "first_ok_at", "last_attempt_at", "last_error")
    cond = None
    for k in keys:
        c = notices[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = notices.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])
    outcome = (
        F.when(F.col("delivered"), F.lit("delivered"))
        .when(F.col("attempts").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    return joined.withColumn("outcome", outcome).withColumn("attempts", F.coalesce("attempts", F.lit(0)).cast("long"))
