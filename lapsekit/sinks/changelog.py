"""Append-only changelog tables, merged on read, compacted into snapshots.

A streaming batch writes only the rows it changed, into its own folder
``batch=<id>``; writing a batch again replaces that folder, so a batch
replayed after a crash is idempotent. The current value of a key is its
row from the highest batch, found with an ordinary ``max_by`` aggregate
(partial in every task), so reading never sorts a key's history. A
compaction writes the merged result as a snapshot that later reads start
from; batches never rewrite the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.sinks.store import try_read
from lapsekit.sinks.versions import VersionedTable
from lapsekit.sources.tables import empty_table


class ChangelogTable:
    """Rows keyed by ``keys``; each batch appends the new values of the keys it touched."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.snapshots = VersionedTable(spark, f"{self.path}/snapshots")

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Record the batch's rows; a replayed batch replaces its own folder."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.changes_path}/batch={batch_id}")

    def _changes(self, after_batch: int | None) -> DataFrame | None:
        schema = T.StructType(self.schema.fields + [T.StructField("batch", T.LongType())])
        ch = try_read(self.spark, self.changes_path, schema)
        if ch is None:
            return None
        if after_batch is not None:
            ch = ch.where(F.col("batch") > F.lit(after_batch))
        return ch

    def current(self) -> DataFrame:
        """Latest row per key: the newest snapshot overlaid with later batches."""
        snap_version = self.snapshots.latest_version()
        snap = self.snapshots.read() if snap_version is not None else None
        done = None
        if snap is not None:
            done = snap.agg(F.max("_batch")).first()[0]
            snap_rows = snap.withColumnRenamed("_batch", "batch")
        ch = self._changes(done)
        parts = [p for p in (snap_rows if snap is not None else None, ch) if p is not None]
        if not parts:
            return empty_table(self.spark, self.schema)
        allrows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = allrows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values])

    def compact(self) -> DataFrame:
        """Write the current rows as a snapshot and return it as read back."""
        ch = self._changes(None)
        top = ch.agg(F.max("batch")).first()[0] if ch is not None else None
        cur = self.current().withColumn("_batch", F.lit(top).cast("long"))
        v = self.snapshots.write(cur, note=f"through batch {top}")
        return self.snapshots.read(v).drop("_batch")
