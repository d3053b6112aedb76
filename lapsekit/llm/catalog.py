"""The corpus jobs by name: each reads the tables of a folder and returns its whole result."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm import (
    cover_tree, dataset_manifest, decontamination, filter_audit, line_alignment, packing, quality_trees,
    repeated_passages as passages, sharding, simhash, toxicity, url_reputation, vector_search,
)
from lapsekit.llm.tables import table
from lapsekit.llm.training import fold

SHARDS = 8
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS, FINGERPRINT_BITS = 3, 2
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.7
SAME_VECTOR_COSINE = 0.95
SITE_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}


def tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, by integer inner product."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = table(spark, root, "embeddings").where(~odd).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector"))
    return vector_search.top_matches(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    return sharding.byte_shards(table(spark, root, "documents"), SHARDS).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every page: by site rule, or by how the labelled pages of its host turned out.

    A page's path names the document taken from it (``/en/123``); a page whose
    document is labelled as low quality or toxic turned out badly.
    """
    labels = table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    pages = table(spark, root, "pages").select("page_id", "url").withColumn(
        "doc_id", F.regexp_extract(url_reputation.url_path("url"), r"^/[a-z]+/(\d+)", 1).try_cast("long"))
    return url_reputation.judge_urls(pages.join(labels, "doc_id", "left"), SITE_RULES)


def line_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one holds."""
    return line_alignment.without_repeated_blocks(table(spark, root, "documents")).select("doc_id", "text", "copied_from")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents is held out of training."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    scores = quality_trees.quality_scores(docs, quality_trees.train(docs, labels, fold("doc_id", 5) != 0))
    return scores.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with their place and edit distance."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, root, "documents"), tokenizer_file(), SEQUENCE_TOKENS)
    return packing.packed(pieces, SEQUENCE_TOKENS)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, root, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a third of the documents is held out of training."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    scores = toxicity.toxicity_scores(docs, toxicity.train(docs, labels, fold("doc_id", 3) != 1))
    return scores.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))


def passages_repeated(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that several documents hold."""
    return passages.repeated_passages(table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of the filters.

    The filters: A under 200 words, B fewer than half of the words distinct, C over
    2% capitals, D any of ``#$%&*|``, E a text that a smaller doc_id holds.
    """
    labels = table(spark, root, "labels").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    docs = table(spark, root, "documents").select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    checked = filter_audit.checked_texts(docs, ["part"]).join(labels, "id", "left").fillna(0, ["good", "toxic"])
    counts = filter_audit.failure_counts(checked, ["part", "good", "toxic"])
    kinds = {kind: F.col(kind) * F.col("rows") for kind in ("good", "toxic")}
    return filter_audit.order_interactions(counts.withColumns(kinds), "ABCDE", "part", list(kinds))


def dataset_manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle root over all documents, each one's proof, and a check of a partly altered copy.

    The copy has the capitals A to Z of every fifth document (by a hash of its id) in
    lower case, which the roots folded from it must reveal.
    """
    docs = table(spark, root, "documents")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return dataset_manifest.merkle_manifest(
        docs, "source", "doc_id", dataset_manifest.row_digest(*before, F.col("text")),
        F.when(fold("doc_id", 5) == 0, dataset_manifest.row_digest(*before, lowered)),
    ).withColumnRenamed("id", "doc_id")


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's number of near duplicates and its group; one of each group is kept."""
    groups = cover_tree.near_duplicate_vectors(table(spark, root, "embeddings"), SAME_VECTOR_COSINE)
    return groups.select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
