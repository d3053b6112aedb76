"""Streaming jobs: order, batching and replayed copies do not change the result; a restart resumes."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import spark_rows
from lapsekit import schemas
from lapsekit.plans import deliveries as reports
from lapsekit.sinks.store import Store
from lapsekit.sources.tables import ParquetSource
from lapsekit.streaming import deliveries as streams


ARROW_SCHEMA = pa.schema([
    ("attempt_id", pa.int64()), ("run_date", pa.date32()), ("job", pa.string()), ("kind", pa.string()),
    ("project", pa.string()), ("regbody", pa.string()), ("expiry_date", pa.date32()),
    ("investigator_id", pa.int64()), ("cert", pa.string()), ("ok", pa.bool_()), ("error", pa.string()),
    ("attempted_at", pa.timestamp("us")),
])


def _drop_file(df, path):
    """Write ``df`` as one Parquet file, as the mail tool drops a report file."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pdf = df.toPandas()
    pq.write_table(pa.Table.from_pandas(pdf, schema=ARROW_SCHEMA, preserve_index=False), path)


def _split(spark, src_root, folder, parts, seed):
    """Write deliveries as ``parts`` files in shuffled order, with every tenth row replayed."""
    d = ParquetSource(spark, src_root).read("deliveries")
    replay = d.where(F.col("attempt_id") % 10 == 0)
    mixed = d.unionByName(replay).withColumn("_b", (F.rand(seed) * parts).cast("int")).orderBy(F.rand(seed + 1))
    for b in range(parts):
        _drop_file(mixed.where(F.col("_b") == b).drop("_b"), f"{folder}/deliveries-{b:03d}.parquet")
    return d


def test_outcomes_stream_resumes_and_ignores_order(spark, sf0001, tmp_path):
    incoming = str(tmp_path / "incoming")
    d = _split(spark, sf0001, incoming, 4, 11)
    store = Store(str(tmp_path / "store"))
    first = streams.run_outcomes(spark, incoming, store)
    assert first is not None
    _drop_file(d.limit(50), f"{incoming}/deliveries-late.parquet")
    final = streams.run_outcomes(spark, incoming, store)
    cols = ["run_date", "job", "kind", "project", "regbody", "expiry_date", "investigator_id", "cert"]
    batch = d.dropDuplicates(["attempt_id"]).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.coalesce("ok", F.lit(False))).alias("delivered"),
        F.max("attempted_at").alias("last_attempt_at"),
    )
    assert spark_rows(final.select(*batch.columns)) == spark_rows(batch)


def test_flag_updates_stream_equals_batch_merge(spark, sf0001, tmp_path):
    incoming = str(tmp_path / "incoming")
    d = _split(spark, sf0001, incoming, 3, 5)
    inv = ParquetSource(spark, sf0001).read("investigators")
    out = streams.run_flag_updates(spark, inv, incoming, Store(str(tmp_path / "store")))
    want = streams.apply_flags(inv, streams.flag_events(d))
    assert spark_rows(out.select(*schemas.INVESTIGATORS.fieldNames())) == spark_rows(want)


def test_hourly_counts_stream_equals_batch(spark, sf0001, tmp_path):
    incoming = str(tmp_path / "incoming")
    d = _split(spark, sf0001, incoming, 5, 3)
    out = streams.run_hourly_counts(spark, incoming, Store(str(tmp_path / "store")))
    a = d.dropDuplicates(["attempt_id"])
    want = a.groupBy("job", F.date_trunc("hour", "attempted_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.coalesce("ok", F.lit(False))).alias("delivered")
    )
    assert spark_rows(out.select("job", "window_start", "attempts", "delivered")) == spark_rows(want)
    assert reports is not None
