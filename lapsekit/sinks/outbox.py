"""The outbox: one row per message, appended at most once.

Spark never sends mail; it writes messages with a deterministic
``notice_id`` that the mail tool picks up. Appending only ids that are not
yet present makes a rerun or a restart of the same day add nothing, and a
day's partition is never overwritten, so a later heartbeat can never erase
the notices written before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit import schemas
from lapsekit.sinks.store import COMPRESSION, try_read
from lapsekit.sources.tables import conform, empty_table

PARTITIONS = ("run_date", "job")


def append_new(
    rows: DataFrame, path: str, id_column: str, schema: T.StructType, jobs: Sequence[str], first: dt.date, last: dt.date | None = None,
) -> None:
    """Append rows whose ``id_column`` the table at ``path`` lacks.

    ``rows`` belong to ``jobs`` and to the run days ``first`` to ``last`` (one day
    by default). Only those partitions are read back, so the check does not
    grow with history, and rows are compared only if one of them holds any.
    Rows of several days are brought together by partition before the write,
    which keeps the files few; those of one day are written where they are.
    Ids must be unique within ``rows``; the jobs derive them from unique keys.
    """
    spark = rows.sparkSession
    new = conform(rows, schema)
    existing = try_read(spark, path, schema)
    if existing is not None:
        same = F.col("run_date").between(F.lit(first), F.lit(last or first)) & F.col("job").isin(*jobs)
        known = existing.where(same).select(id_column)
        if not known.isEmpty():
            new = new.join(known, id_column, "left_anti")
    if last is not None:
        new = new.hint("rebalance", *PARTITIONS)
    new.write.mode("append").option("compression", COMPRESSION).partitionBy(*PARTITIONS).parquet(path)


def write_outbox(messages: DataFrame, path: str, jobs: Sequence[str], first: dt.date, last: dt.date | None = None) -> None:
    """Append notices and heartbeats of ``jobs`` and the given run days that are not yet in the outbox."""
    append_new(messages, path, "notice_id", schemas.OUTBOX, jobs, first, last)


def read_outbox(spark: SparkSession, path: str, run_date: dt.date | None = None, job: str | None = None) -> DataFrame:
    """Outbox rows, optionally of one run day and job (partition-pruned)."""
    df = try_read(spark, path, schemas.OUTBOX)
    if df is None:
        return empty_table(spark, schemas.OUTBOX)
    if run_date is not None:
        df = df.where(F.col("run_date") == F.lit(run_date))
    if job is not None:
        df = df.where(F.col("job") == F.lit(job))
    return df
