"""Reading corpus tables, writing intermediate ones, and numbering rows within groups."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.sinks.store import scratch_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Several later steps can then use the rows without computing them again,
    and a lost executor costs only the tasks that were running on it.
    """
    path = f"{scratch_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: str) -> Column:
    """The UTF-8 bytes of a text column; a null text has none."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def number_within(df: DataFrame, group: str, ids: list[str], name: str, salts: int = 4096) -> DataFrame:
    """Add ``name``: a gapless position from 0 within each value of ``group``.

    Rows of a group are dealt over ``salts`` parts by their ids, each part is
    numbered by itself and shifted by the sizes of the parts before it, so a
    group holding most of the table is still numbered by many tasks.
    """
    keys = [group, "_salt"]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*ids), F.lit(salts)))
    before = Window.partitionBy(group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        salted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*ids)) - 1
    return salted.join(offsets, keys).withColumn(name, F.col("_before") + position).drop("_salt", "_before")
