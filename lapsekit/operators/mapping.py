"""Field mapping between schemas: rename, compute, fill with literals or defaults."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.functions.dates import timestamp_literal


class Literal:
    """A constant for a mapped column, typed so that NULL keeps its type."""

    def __init__(self, value, data_type: T.DataType | str | None = None):
        self.value = value
        self.data_type = data_type

    def column(self) -> Column:
        c = F.lit(self.value)
        return c.cast(self.data_type) if self.data_type is not None else c


def map_fields(df: DataFrame, mapping: Mapping[str, str | Column | Literal]) -> DataFrame:
    """Select exactly the target columns of ``mapping``, in its order.

    A value is a source column name, a Column expression or a
    :class:`Literal`; columns of ``df`` not named are dropped.
    """
    cols = []
    for target, source in mapping.items():
        if isinstance(source, Literal):
            cols.append(source.column().alias(target))
        elif isinstance(source, str):
            cols.append(F.col(source).alias(target))
        else:
            cols.append(source.alias(target))
    return df.select(*cols)


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill columns the way column defaults fill them on insert (e.g. created_at = run time).

    Datetimes become TIMESTAMP_NTZ constants independent of the session time zone.
    """
    def const(v):
        return timestamp_literal(v) if isinstance(v, dt.datetime) else F.lit(v)

    return df.withColumns({k: const(v) for k, v in defaults.items()})
