"""Global ranks and dense indexes without funnelling rows into one task.

``Window.orderBy`` with no partition moves every row into a single task.
Here the rows are range-partitioned on the order keys instead, numbered
inside each partition by ``monotonically_increasing_id`` (which encodes the
partition in its upper bits and the position in its lower bits), and shifted
by the running total of the partition sizes. Only one row per partition
reaches the offset computation, so its size is bounded by the partition
count, not by the data.

The numbered rows are written once as a Parquet table in the session's
shared checkpoint folder before they are used twice (for the sizes and for
the positions): range bounds are sampled from the input, whose row order
after a shuffle can differ between two reads, so without a single written
copy the two uses could see different partitionings. The written table
also keeps the numbering stable when an executor is lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.sinks.store import written

_POS_BITS = 33


def with_global_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "rank",
    partitions: int | None = None,
    tiebreak: bool = False,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the order ``order_by``.

    With unique order keys this equals ``row_number()`` over the global
    order. With ``tiebreak`` set, rows with equal keys are spread over
    partitions by an extra hidden key, so even a key holding a third of the
    rows is numbered by many tasks; equal rows then get consecutive
    positions in an arbitrary order.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    base = df
    if tiebreak:
        base = base.withColumn("_tb", F.monotonically_increasing_id())
        keys = keys + [F.col("_tb")]
    # Without an explicit count, adaptive execution may coalesce adjacent
    # range partitions; order across partitions is kept either way.
    ranged = base.repartitionByRange(partitions, *keys) if partitions else base.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    numbered = (
        ordered.withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_rid", _POS_BITS))
        .withColumn("_pos", F.col("_rid") - F.shiftleft(F.col("_pid"), _POS_BITS))
    )
    tagged = written(numbered, "ranked")
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded, broadcastable table of offsets.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return ranked.drop("_pid", "_pos", "_rid", "_off", "_tb")
