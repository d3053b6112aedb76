"""Labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.tables import utf8


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents, picked by a hash of the id.

    ``usable`` is a condition on the labels' ``doc_id``. Only the picked
    ids, a number the caller bounds, are sent to every executor.
    """
    picked = (
        labels.where(usable & F.col(label).isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id")).limit(most)
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).join(F.broadcast(picked), "doc_id")
