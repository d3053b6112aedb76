"""The whole pipeline on a small corpus and on odd tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_the_columns_and_lose_only_what_they_reject(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
    kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert kept < ids and len(kept) > 0.6 * len(ids)


def test_empty_corpus(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
    assert docs.count() == 0


def test_odd_rows_and_clashing_columns_pass_all_stages(spark, tmp_path):
    one, two = "the first shared line is long enough to count", "and so is the second line that both of them hold"
    own = "\n".join(f"sentence {i} of a made-up text that no other document holds" for i in range(9))
    rows = [(1, f"{one}\n{two}"), (2, f"{own}\n{one}\n{two}"), (2, f"{own}\n{one}\n{two}"), (3, None), (4, ""), (None, own), (5, f"{one}\n{two}")]
    docs = spark.createDataFrame(
        [(i, t, "en", "s", None, 7, "x", "y") for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, id int, component string, copied_from string").withColumnRenamed("copied_from", "score")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    kept = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    # 3, 4 and 5 have no words left and are near duplicates of each other.
    assert kept == sorted([(1, rows[0][1]), (2, own), (2, own), (3, None), (None, own)], key=str)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert packed.count() == len(kept)
