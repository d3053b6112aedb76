"""Tables written as numbered versions; readers see the newest committed one.

Parquet has no in-place update, so a state change writes a whole new
snapshot next to the old one. A version counts only once its entry is in
the table's log, written after the data, so a run that dies half-way leaves
the previous version current and the input of a job is never overwritten
while it is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.sinks.store import COMPRESSION, try_read
from lapsekit.sources.tables import empty_table

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("note", T.StringType()),
])


class VersionedTable:
    """A folder of snapshot versions plus a log of committed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._committed: set[int] | None = None

    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    def log(self) -> DataFrame:
        df = try_read(self.spark, self.log_path, LOG_SCHEMA, fmt="json")
        return df if df is not None else empty_table(self.spark, LOG_SCHEMA)

    def versions(self) -> set[int]:
        """Committed version numbers (read from the log once per object, then tracked)."""
        if self._committed is None:
            self._committed = {int(r["version"]) for r in self.log().select("version").distinct().collect()}
        return self._committed

    def latest_version(self) -> int | None:
        """Newest committed version number, ``None`` before the first commit."""
        v = self.versions()
        return max(v) if v else None

    def has_version(self, version: int) -> bool:
        return version in self.versions()

    def write(
        self, df: DataFrame, note: str = "", version: int | None = None, before: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Write ``df`` as the next version (or the given one) and commit it.

        ``before`` gets the written rows and runs before the commit: what belongs to
        the version (such as its messages) is then complete once the version counts.

        Writing an explicit version again replaces it, which makes a
        replayed streaming batch idempotent.
        """
        latest = self.latest_version()
        v = version if version is not None else (latest + 1 if latest is not None else 1)
        target = f"{self.path}/v={v:08d}"
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(target)
        rows = self.spark.read.parquet(target)
        if before:
            before(rows)
        count = rows.count()
        entry = self.spark.createDataFrame([(v, target, count, note)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.log_path)
        self.versions().add(v)
        return v

    def find(self, note: str) -> int | None:
        """The newest committed version with this ``note``."""
        found = self.log().where(F.col("note") == note).agg(F.max("version")).first()[0]
        return None if found is None else int(found)

    def write_once(self, df: DataFrame, note: str) -> int:
        """The committed version with this ``note``; ``df`` is written as one only if there is none."""
        known = self.find(note)
        return self.write(df, note) if known is None else known

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given committed version, else the newest; ``None`` if there is none."""
        if version is None:
            v = self.latest_version()
            if v is None:
                return None
        else:
            if not self.has_version(version):
                return None
            v = version
        return self.spark.read.parquet(f"{self.path}/v={v:08d}")
