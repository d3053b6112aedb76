"""Read named tables from a Parquet root with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the declared columns, cast to the declared types.

    Columns the source lacks become typed NULLs, so a job never sees an
    inferred type and never a column it did not ask for.
    """
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table with ``schema`` and no rows that the optimizer knows is empty.

    ``limit(0)`` folds to an empty local relation, so joins, anti joins and
    aggregates over it are removed from the plan instead of being run.
    """
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols).limit(0)


class TableSource:
    """A namespace of tables (a database, or a folder of Parquet files)."""

    def read(self, name: str) -> DataFrame:
        """The table with its declared columns and types; an error if one is missing."""
        schema, stored = schemas.TABLES[name], self.stored(name)
        lacking = set(schema.fieldNames()) - set(stored.columns)
        if lacking:
            raise ValueError(f"table {name} lacks the columns {', '.join(sorted(lacking))}")
        return conform(stored, schema)

    def stored(self, name: str) -> DataFrame:
        """The table with all columns as they are stored."""
        raise NotImplementedError

    def exists(self, name: str) -> bool:
        raise NotImplementedError


class FrameSource(TableSource):
    """Tables that are DataFrames already, such as cleaned copies of stored ones."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = tables

    def exists(self, name: str) -> bool:
        return name in self.tables

    def stored(self, name: str) -> DataFrame:
        return self.tables[name]


class ParquetSource(TableSource):
    """Tables stored as ``<root>/<name>.parquet`` (a file or a folder).

    Spark resolves the path, so any file system it can read will do. A table
    or a declared column that is not there is an error: a wrong folder or a
    renamed column must never look like "nothing due".
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        try:
            self.stored(name)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return True

    def state(self, *names: str) -> str:
        """A short text that changes whenever a file behind one of the tables does.

        Only the files' names, sizes and times are looked at, no column is read.
        """
        files = reduce(DataFrame.union, [
            self.stored(n).select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")).distinct()
            for n in names
        ])
        found = files.agg(F.count(F.lit(1)), F.hex(F.coalesce(F.bit_xor("file"), F.lit(0)))).first()
        return f"{found[0]}-{found[1]}"

    def stored(self, name: str) -> DataFrame:
        """The table with all columns as they are stored."""
        return self.spark.read.parquet(self.path(name))
