"""Append a result to a named table of a Parquet root or a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsekit.sources.jdbc import JdbcSource


def append_table(df: DataFrame, target: str | JdbcSource, name: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` to table ``name``: ``<root>/<name>`` for a folder, the named table for JDBC."""
    if isinstance(target, JdbcSource):
        props = {"batchsize": "10000", **target.properties}
        df.write.mode("append").jdbc(target.url, target.table_names.get(name, name), properties=props)
        return
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{target.rstrip('/')}/{name}")
