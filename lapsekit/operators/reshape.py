"""Reshape the wide certificate columns into one row per certificate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.rules import CERTIFICATES, Certificate


def unpivot_certificates(
    investigators: DataFrame,
    certs: Sequence[Certificate] = CERTIFICATES,
    keep: Sequence[str] = ("investigator_id", "name", "email_address"),
) -> DataFrame:
    """One row per investigator and certificate, NULLs kept, in a single scan.

    Columns: ``keep`` + cert, cert_pos, expiry_date, sent_60, sent_30.
    ``inline`` over an array of structs is a generator in the same stage, so
    the reshape adds no shuffle.
    """
    entries = [
        F.struct(
            F.lit(c.name).alias("cert"),
            F.lit(c.position).alias("cert_pos"),
            F.col(c.expiry).alias("expiry_date"),
            F.col(c.sent_60).cast("int").alias("sent_60"),
            F.col(c.sent_30).cast("int").alias("sent_30"),
        )
        for c in certs
    ]
    return investigators.select(*keep, F.inline(F.array(*entries)))
