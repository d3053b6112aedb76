"""Dataset manifest and filter audit against plain versions of both."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lapsekit.llm.dataset_manifest import fold, merkle_manifest, row_digest
from lapsekit.llm.filter_audit import checked_texts, failure_counts, order_interactions


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for level in levels[:-1]:
        start = at - at % 16
        found.append(("".join(level[start:at]), "".join(level[at + 1 : start + 16])))
        at //= 16
    return found


def test_manifest_equals_a_plain_tree(spark):
    # Group sizes around the limits of runs and superblocks; extra columns with names used inside.
    sizes = {None: 1, "": 17, "a": 4096, "b": 4097, "z": 16, "é": 9000}
    rows = [(source, 7 * i + k, None if i % 5 == 0 else "x" * (i % 9)) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [("z", None, "no id")]
    docs = spark.createDataFrame(rows, "source string, id long, text string").selectExpr("*", "1 as position", "2 as leaf", "'x' as named")
    leaf = row_digest(F.col("id"), F.col("text"))
    got = merkle_manifest(docs.repartition(7), "source", "id", leaf, F.when(F.col("id") % 3 == 0, row_digest(F.col("id"), F.lit("altered"))), proofs=True).collect()

    def plain(i, text):
        return _hash("".join("-" if v is None else f"{len(str(v))}:{v}" for v in (i, text)))

    trees = {source: _levels([plain(i, text) for s, i, text in sorted((r for r in rows if r[0] == source), key=lambda r: (r[1] is not None, r[1]))]) for source in sizes}
    top = _levels([trees[source][-1][0] for source in sizes])
    expected = {}
    for k, tree in enumerate(trees.values()):
        for i, node in enumerate(tree[0]):
            expected[node] = (tree[-1][0], top[-1][0], _siblings(tree, i) + _siblings(top, k))
    assert len(got) == len(rows) == len(expected)
    for r in got:
        subroot, root, path = expected[r["leaf"]]
        assert (r["subroot"], r["root"], r["path"]) == (subroot, root, path)
        assert r["proof_sha256"] == _hash("".join(left + right for left, right in path))
        altered = r["id"] is not None and r["id"] % 3 == 0
        assert r["verified"] is not altered and r["verified"] is (r["folded_root"] == root)
        assert fold(r["leaf"], path) == root


def test_manifest_of_no_rows_and_of_repeated_rows(spark):
    none = spark.createDataFrame([], "source string, id long")
    assert merkle_manifest(none, "source", "id", row_digest(F.col("id"))).count() == 0
    twice = spark.createDataFrame([("s", 1), ("s", 1)], "source string, id long")
    got = merkle_manifest(twice, "source", "id", row_digest(F.col("id"))).collect()
    node = _hash("1:1")
    assert [(r["leaf"], r["root"], r["verified"]) for r in got] == [(node, _hash(node + node), True)] * 2


def _plain_failures(rows):
    """The filters that each (id, part, text, good) fails, by name."""
    for i, part, text, good in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        last = float("inf")
        fails = {
            "A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((other or "") == text and (last if j is None else j) < (last if i is None else i) for j, _, other, _ in rows),
        }
        yield part, good, {name for name, failed in fails.items() if failed}


def test_audit_equals_running_the_filters_in_every_order(spark):
    long = " ".join(f"word{i}" for i in range(250))
    rows = [
        (1, "a", long, 1), (2, "b", long, 1), (3, "a", long, 0), (3, "b", long, 1), (4, "a", None, 0), (5, "a", "", 1), (6, "b", "é " * 300, 0),
        (7, "a", long.upper(), 1), (8, "b", long + " 5%", 1), (9, "b", "A\x0bb c", 0), (None, "b", "A\x0bb c", 0), (None, "a", "alone", 1),
        (None, "a", "alone", 1), (0, "b", "a | b", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, part string, text string, good int").selectExpr("*", "'x' as fails", "'y' as digest", "3 as rows")
    counts = failure_counts(checked_texts(docs, ["part", "good"]), ["part", "good"])
    got = order_interactions(counts.withColumn("good", F.col("good") * F.col("rows")), "ABCDE", "part", ["good"]).collect()
    failing = list(_plain_failures(rows))
    expected, removals = {}, Counter()
    for part in ("a", "b"):
        for order in permutations("ABCDE"):
            left, gone = [(good, fails) for p, good, fails in failing if p == part], []
            everything = left
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                expected[part, "".join(order), step] = (
                    len(left), len(out), sum(name in d[1] for d in gone), sum(d[1] == {name} for d in everything), sum(d[0] for d in out))
                gone += out
                removals[part, name] += len(out)
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:8] for r in got} == expected
    assert all(r["shapley"] == removals[r["part"], r["filter_order"][r["step"] - 1]] for r in got)
    assert len(got) == 2 * 120 * 5


@pytest.mark.parametrize("schema", ["doc_id long, text string, part string"])
def test_audit_of_no_rows(spark, schema):
    counts = failure_counts(checked_texts(spark.createDataFrame([], schema), ["part"]), ["part"])
    assert order_interactions(counts, "ABCDE", "part").count() == 0
