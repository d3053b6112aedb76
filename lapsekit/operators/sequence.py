"""Per-group ordering without putting a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.ranking import with_global_rank


def consecutive_pairs(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Pair each row with the next row of its group in ``order_by`` order.

    A window ``partitionBy(group)`` would hand a hot group (a study holding a
    tenth of all rows) to a single task. Instead every row gets its position
    in the global order (group keys first), and row ``i`` is joined to row
    ``i + 1`` on that unique position: an equi-join on a key with no
    repeats, spread evenly over all tasks. Pairs that straddle two groups
    are dropped. ``group_by`` + ``order_by`` must identify a row.

    Output columns: ``prev_<c>`` and ``next_<c>`` for every input column.
    """
    keys = list(group_by) + list(order_by)
    indexed = with_global_rank(df, keys, name="_idx")
    prev = indexed.select(*[F.col(c).alias(f"prev_{c}") for c in df.columns], (F.col("_idx") + 1).alias("_idx"))
    nxt = indexed.select(*[F.col(c).alias(f"next_{c}") for c in df.columns], "_idx")
    same = None
    for g in group_by:
        c = F.col(f"prev_{g}").eqNullSafe(F.col(f"next_{g}"))
        same = c if same is None else same & c
    return prev.join(nxt, "_idx", "inner").where(same).drop("_idx")


def latest_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_by`` per group (NULLs rank lowest).

    ``max_by`` over a struct is an ordinary aggregate with a map-side
    partial phase, so a hot group is reduced inside every task before the
    shuffle; no window sorts a whole group.
    """
    order = F.struct(*order_by)
    picked = df.groupBy(*group_by).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return picked.select(*group_by, *[F.col(f"_v.{v}").alias(v) for v in values])
