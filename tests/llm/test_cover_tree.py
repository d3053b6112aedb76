"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lapsekit.llm import cover_tree
from lapsekit.llm.cover_tree import Links, near_duplicate_vectors


def _plain(rows: list[tuple], least: float) -> dict:
    """(links, component) by id, from the cosine of every pair."""
    usable = [(i, np.array(v, float)) for i, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links, component = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    pairs = [(i, j) for i, a in usable for j, b in usable if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least]
    for i, _ in pairs:
        links[i] += 1
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            if component[j] < component[i]:
                component[i], changed = component[j], True
    return {i: (links[i], component[i]) for i in links}


@pytest.mark.parametrize("block", [cover_tree.BLOCK, 20])
def test_links_and_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK", block)  # small blocks: cells of several parts
    monkeypatch.setattr(cover_tree, "MOST_CELLS", 9)
    draw = np.random.default_rng(5)
    base = draw.normal(size=(40, 8))
    near = np.repeat(base[:12], 15, axis=0) + draw.normal(size=(180, 8)) * 0.15
    vectors = [*base.tolist(), *near.tolist(), *[base[3].tolist()] * 50, (base[4] * 7).tolist()]
    vectors += [None, [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [], [1.0, 0.0], [1.0, 0.01]]
    rows = [(int(i), v) for i, v in zip(draw.permutation(len(vectors)), vectors, strict=True)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as id", "'y' as vector", "0 as links")
    got = near_duplicate_vectors(table, 0.95).collect()
    assert len(got) == len(rows)
    expected = _plain(rows, 0.95)
    assert {r["id"]: (r["links"], r["component"]) for r in got} == expected
    assert len({c for _, c in expected.values()}) < len(rows) - 100


def test_no_vectors_null_ids_and_repeated_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert near_duplicate_vectors(spark.createDataFrame([], schema), 0.9).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([(1, None)], schema), 0.9).collect() == [(1, 0, 1)]
    rows = [(None, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.1])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, schema), 0.9).collect()
    assert sorted(got, key=str) == sorted([(None, 0, None), (2, 2, 2), (2, 2, 2), (3, 2, 2)], key=str)


@pytest.mark.parametrize("spread", [0.001, 0.05, 0.3, 5.0])
def test_traversal_finds_every_pair_of_large_sets(spread):
    draw = np.random.default_rng(7)
    vectors = np.repeat(draw.normal(size=(30, 16)), 60, axis=0) + draw.normal(size=(1800, 16)) * spread
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    weights = draw.integers(1, 4, len(vectors))
    links = Links(vectors, weights, 0.95)
    halves = [cover_tree.cover_tree(vectors, rows) for rows in (np.arange(0, 1800, 2), np.arange(1, 1800, 2))]
    for a, b in ((0, 0), (1, 1), (0, 1)):
        links.traverse(halves[a], halves[b])
    near = vectors @ vectors.T >= 0.95
    np.fill_diagonal(near, False)
    assert (links.counts == near @ weights).all()
    assert ((links.group[:, None] == links.group[None, :]) | ~near).all()
