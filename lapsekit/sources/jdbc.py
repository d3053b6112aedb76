"""JDBC source: read a relational database's tables in parallel key ranges.

Spark opens one connection per partition and each issues
``WHERE col >= lo AND col < hi`` for its slice, so a large table is never
pulled through a single connection. Tables without a numeric split column
are read whole by one task; that is only meant for small lookup tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lapsekit.sources.tables import TableSource


@dataclass(frozen=True)
class RangeSplit:
    """How one table is split into parallel reads."""

    column: str
    lower: int
    upper: int
    partitions: int


@dataclass
class JdbcSource(TableSource):
    """Tables of one database reached through a JDBC URL.

    ``splits`` maps a table name to its :class:`RangeSplit`; ``fetchsize``
    bounds the rows each connection buffers.
    """

    spark: SparkSession
    url: str
    properties: dict = field(default_factory=dict)
    splits: dict = field(default_factory=dict)
    fetchsize: int = 10_000
    table_names: dict = field(default_factory=dict)

    def exists(self, name: str) -> bool:
        return True

    def stored(self, name: str) -> DataFrame:
        props = {"fetchsize": str(self.fetchsize), **self.properties}
        table = self.table_names.get(name, name)
        split = self.splits.get(name)
        if split is None:
            return self.spark.read.jdbc(self.url, table, properties=props)
        return self.spark.read.jdbc(
            self.url, table, column=split.column, lowerBound=split.lower,
            upperBound=split.upper, numPartitions=split.partitions, properties=props,
        )
