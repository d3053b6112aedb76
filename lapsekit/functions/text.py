"""Message rendering and deterministic identities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render(template: str, *values: Column | str) -> Column:
    """Fill a ``%s`` template; NULL values render as empty text.

    ``format_string`` alone would print the word ``null`` and ``concat``
    would make the whole message NULL, so every value is coalesced first.
    """
    args = [F.coalesce(_col(v).cast("string"), F.lit("")) for v in values]
    return F.format_string(template, *args)


def iso_date(d: Column | str) -> Column:
    """DATE as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def stable_id(*parts: Column | str) -> Column:
    """SHA-256 of the named parts; equal inputs give equal ids on every run.

    The parts are serialised as a JSON object, so a NULL part and an empty
    string stay distinguishable and no separator can be forged by the data.
    """
    cols = [_col(p).alias(f"p{i}") for i, p in enumerate(parts)]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def notice_id(job: Column | str, run_date: Column | str, kind: Column | str, *key: Column | str) -> Column:
    """Identity of a notice: job, run day, kind and notice key."""
    return stable_id(job, run_date, kind, *key)
