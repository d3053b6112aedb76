"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder). ``docs`` is what the stage
before it kept, with the columns of the documents table; the folder holds the
tables that a stage needs besides (labels, benchmark). The result of a stage
is written before the next one reads it.

All stages treat odd rows alike. A null text counts as empty, and an empty one
is scored, linked and packed like any other. A row with a null id can't be named
by a verdict, so every filter keeps it. Rows that share an id are one document:
they stay or go together, and none is merged. Other columns are passed on
whatever their names, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm import catalog, decontamination, line_alignment, packing, quality_trees, simhash
from lapsekit.llm.tables import table, written
from lapsekit.llm.training import fold


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from those of ``docs`` with a label."""
    model = quality_trees.train(docs, table(spark, sf_dir, "labels"), fold("doc_id", 5) != 0)
    rejected = quality_trees.quality_scores(docs, model).where(F.col("score") < catalog.QUALITY_THRESHOLD).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete blocks of lines that an earlier document holds; every document stays."""
    deduplicated = line_alignment.without_repeated_blocks(docs)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicate_groups(docs, catalog.SHINGLE_WORDS, catalog.FINGERPRINT_BITS)
    surplus = groups.where("id <> component").select(F.col("id").alias("doc_id"))
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = decontamination.contaminated(docs, table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    pieces = packing.token_pieces(docs, catalog.tokenizer_file(), catalog.SEQUENCE_TOKENS)
    return packing.packed(pieces, catalog.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", delete_copied_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
