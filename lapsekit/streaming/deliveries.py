"""Keep delivery state current while reports stream in late, replayed and out of order.

Reports are deduplicated on ``attempt_id`` by the stream's state store and
aggregated per key with no watermark: a report days late still counts in its
own key or hour, and a replayed copy never counts twice. Each batch's
changed rows go to an append-only changelog (one folder per batch id, so a
batch replayed after a crash rewrites only its own folder), the current
table is the changelog merged on read, and the checkpoint makes a restart
continue with the next unprocessed file. No batch rewrites the whole table;
a compaction at the end of a run writes the merged snapshot.

State grows with the number of distinct attempt ids because lateness is
unbounded; on a cluster use the RocksDB state store provider, which keeps
that state on local disk per partition instead of on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit import schemas
from lapsekit.operators.outcomes import NOTICE_KEY
from lapsekit.rules import CERTIFICATES
from lapsekit.sinks.changelog import ChangelogTable
from lapsekit.sinks.store import Store, try_read, written


def collect_arrivals(reports: DataFrame, store: Store) -> str:
    """Copy the reports that are new since the last run into the store's own folder, and return it.

    A stream remembers the files it has read. A table that is replaced as a whole
    under one name would therefore look unchanged, so its new ``attempt_id``s are
    put where every run adds files.
    """
    folder = store.state("arrivals")
    known = try_read(reports.sparkSession, folder, schemas.DELIVERIES)
    new = reports if known is None else reports.join(written(known.select("attempt_id").distinct(), "known-attempts"), "attempt_id", "left_anti")
    new.select(*schemas.DELIVERIES.fieldNames()).write.mode("append").parquet(folder)
    return folder


def delivery_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Reports arriving in ``folder`` as a stream with the declared schema.

    ``pattern`` matches report files or folders of them. A batch takes every
    new file unless ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(schemas.DELIVERIES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def outcome_rows(stream: DataFrame) -> DataFrame:
    """Per notice key: distinct attempts, delivered, latest attempt time."""
    return stream.dropDuplicates(["attempt_id"]).groupBy(*NOTICE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.coalesce(F.col("ok"), F.lit(False))).alias("delivered"),
        F.max("attempted_at").alias("last_attempt_at"),
    )


OUTCOME_SCHEMA = T.StructType(
    [f for f in schemas.DELIVERIES.fields if f.name in NOTICE_KEY]
    + [T.StructField("attempts", T.LongType()), T.StructField("delivered", T.BooleanType()),
       T.StructField("last_attempt_at", T.TimestampNTZType())]
)


def run_outcomes(spark: SparkSession, folder: str, store: Store, pattern: str = "*.parquet") -> DataFrame:
    """Stream every available report into the outcomes changelog; return the compacted table."""
    table = ChangelogTable(spark, store.table("delivery_outcomes"), NOTICE_KEY, OUTCOME_SCHEMA)
    agg = outcome_rows(delivery_stream(spark, folder, pattern))
    writer = agg.writeStream.outputMode("update").foreachBatch(table.append_batch)
    _run(writer, store.state("delivery_outcomes"))
    return table.compact()


def hourly_rows(stream: DataFrame) -> DataFrame:
    """Per job and hour of attempt: distinct attempts and successful ones."""
    w = F.window("attempted_at", "1 hour")
    return stream.dropDuplicates(["attempt_id"]).groupBy("job", w.alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.coalesce(F.col("ok"), F.lit(False))).alias("delivered"),
    ).select("job", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "attempts", "delivered")


HOURLY_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("attempts", T.LongType()), T.StructField("delivered", T.LongType()),
])


def run_hourly_counts(spark: SparkSession, folder: str, store: Store, pattern: str = "*.parquet") -> DataFrame:
    """Stream every available report into the hourly counts changelog; return the compacted table."""
    table = ChangelogTable(spark, store.table("hourly_counts"), ["job", "window_start"], HOURLY_SCHEMA)
    writer = hourly_rows(delivery_stream(spark, folder, pattern)).writeStream.outputMode("update").foreachBatch(
        table.append_batch
    )
    _run(writer, store.state("hourly_counts"))
    return table.compact()


FLAG_BY_JOB = {"cert_reminder": "sent_60", "cert_final": "sent_30"}


def flag_events(stream: DataFrame) -> DataFrame:
    """Successful certificate reminder reports as (investigator_id, flag column)."""
    column = F.concat(
        F.lower(F.col("cert")), F.lit("_"),
        F.when(F.col("job") == "cert_reminder", F.lit("60")).otherwise(F.lit("30")), F.lit("_day_sent"),
    )
    return stream.where(
        (F.col("kind") == "reminder") & (F.col("ok") == F.lit(True))
        & F.col("cert").isin(*[c.name for c in CERTIFICATES])
        & F.col("job").isin(*FLAG_BY_JOB) & F.col("investigator_id").isNotNull()
    ).select("investigator_id", column.alias("flag"))


def apply_flags(investigators: DataFrame, updates: DataFrame) -> DataFrame:
    """Investigators with every flag named in ``updates`` set to 1; nothing cleared."""
    cols = list(investigators.columns)
    sets = updates.groupBy("investigator_id").agg(F.collect_set("flag").alias("_flags"))
    joined = investigators.join(sets, "investigator_id", "left")
    changes = {}
    for c in CERTIFICATES:
        for flag in (c.sent_60, c.sent_30):
            hit = F.coalesce(F.array_contains("_flags", F.lit(flag)), F.lit(False))
            changes[flag] = F.when(hit, F.lit(1)).otherwise(F.col(flag)).cast("int")
    return joined.withColumns(changes).select(*cols)


FLAG_SCHEMA = T.StructType([
    T.StructField("investigator_id", T.LongType()), T.StructField("flag", T.StringType()), T.StructField("value", T.IntegerType()),
])


def run_flag_updates(spark: SparkSession, investigators: DataFrame, folder: str, store: Store, pattern: str = "*.parquet") -> DataFrame:
    """``investigators`` with the flags that all reports so far have set.

    Each batch appends its distinct (investigator, flag) pairs to a changelog
    that is merged with the table when read, so no batch rewrites the table,
    and investigators who are new there appear at once. Setting a flag twice is
    harmless, so the result does not depend on order, batching or replayed copies.
    """
    table = ChangelogTable(spark, store.table("flags"), ["investigator_id", "flag"], FLAG_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.append_batch(batch.distinct().withColumn("value", F.lit(1)), batch_id)

    writer = flag_events(delivery_stream(spark, folder, pattern)).writeStream.outputMode("append").foreachBatch(merge)
    _run(writer, store.state("flag_updates"))
    return apply_flags(investigators, table.compact())
