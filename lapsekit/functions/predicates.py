"""Row predicates of the reminder rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_stage(status: Column | str, value: str, flag: Column | str) -> Column:
    """In escalation stage ``value`` with its sent flag exactly 0 (NULL blocks)."""
    return (_col(status) == F.lit(value)) & (_col(flag) == F.lit(0))


def unsent(flag: Column | str) -> Column:
    """Not yet sent: 0 or NULL. Written as ``IS NULL OR = 0`` so it is pushed to the scan."""
    f = _col(flag)
    return f.isNull() | (f == F.lit(0))


def has_content(text: Column | str) -> Column:
    """Not NULL and holding a character other than the space U+0020.

    Spark's ``trim`` strips only U+0020, so a tab or other whitespace counts
    as content, exactly as a space-only trim does in the source database.
    """
    t = _col(text)
    return t.isNotNull() & (F.trim(t) != F.lit(""))


def fold(text: Column | str) -> Column:
    """Case- and space-insensitive form: strip U+0020 at both ends, then lowercase."""
    return F.lower(F.trim(_col(text)))
