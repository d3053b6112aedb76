"""Classifiers by held-out accuracy, benchmark search by recall, URL verdicts by hand-worked cases."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsekit.llm import catalog, toxicity
from lapsekit.llm.decontamination import contaminated
from lapsekit.llm.quality_trees import fit
from lapsekit.llm.toxicity import Ftrl
from lapsekit.llm.url_reputation import host_reputation, judge_urls


@pytest.mark.parametrize(("job", "label", "least"), [("document_quality", "quality", 0.95), ("document_toxicity", "toxic", 0.97)])
def test_held_out_accuracy(spark, job, label, least):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = getattr(catalog, job)(spark, root)
    held = scores.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    assert (held["predicted"] == held[label]).mean() >= least
    assert held["score"].between(0, 1).all()


@pytest.mark.parametrize("job", ["document_quality", "document_toxicity"])
def test_odd_and_unlabelled_documents_get_a_score(spark, tmp_path, job):
    spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000), (4, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = getattr(catalog, job)(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows) == [1, 2, 3, 4]
    assert all(r["score"] == pytest.approx(0.5) for r in rows)


def test_trees_learn_an_interaction_and_accept_one_class():
    rows = np.random.default_rng(0).random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    assert ((fit(rows, labels).score(rows) > 0.5) == labels).mean() > 0.97
    assert (fit(rows, np.ones(2000)).score(rows) > 0.9).all()


def test_edited_benchmark_items_are_found(spark):
    draw = random.Random(2)
    vocabulary = [f"word{i}" for i in range(2000)]
    items = [draw.choices(vocabulary, k=draw.randrange(8, 60)) for _ in range(150)]
    docs = []
    for i, item in enumerate(items):
        copy = list(item)
        for _ in range(len(item) // 5):
            at = draw.randrange(len(copy))
            copy[at : at + draw.randrange(2)] = draw.choices(vocabulary, k=draw.randrange(2))
        docs.append((i, " ".join(draw.choices(vocabulary, k=40) + copy).title() + ", and more.", "x"))
    docs += [(1000 + i, " ".join(draw.choices(vocabulary, k=400)), "x") for i in range(100)] + [(2000, None, "x"), (2001, "", "x"), (None, "a", "x")]
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (900, None), (901, "two words")], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(table, benchmark).collect()}
    assert found <= {(i, i) for i in range(150)}
    assert len(found) >= 0.95 * 150
    assert contaminated(table, benchmark.limit(0)).count() == 0


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}


def test_longest_rule_decides(spark):
    urls = {
        "http://A.Example.ORG/es/1?q=/x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, None, "x") for i, url in enumerate(urls)], "page_id long, url string, bad int, host string")
    got = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(urls.values())


def test_bad_hosts_are_blocked_once_there_is_evidence(spark):
    outcomes = [("bad.spam.com", 1)] * 60 + [("new.spam.com", 1)] + [("fine.com", 0)] * 60 + [("fine.com", 1)] + [("unseen.net", None)]
    outcomes += [(f"h{i}.com", 0) for i in range(50)] + [("one.mixed.com", 1)] + [("two.mixed.com", 0)] * 20
    table = spark.createDataFrame(outcomes, "host string, bad int")
    got = {r["host"]: r for r in host_reputation(table).collect()}
    # One bad page condemns a host only where its domain is known to be bad.
    assert min(got["bad.spam.com"]["surely"], got["new.spam.com"]["surely"]) > 0.5 > got["one.mixed.com"]["surely"]
    assert got["fine.com"]["rate"] < 0.2 and got["unseen.net"]["pages"] == 0
    pages = table.selectExpr("monotonically_increasing_id() page_id", "concat('http://', host, '/') url", "bad")
    assert {r["host"] for r in judge_urls(pages, {}).where("verdict = 'block'").collect()} == {"bad.spam.com", "new.spam.com"}


def test_optimiser_equals_a_loop_over_single_weights():
    draw, settings = random.Random(4), Ftrl(alpha=0.5, l1=0.1, l2=0.01)
    rows = [(np.array(sorted(draw.sample(range(40), 9))), draw.randrange(2)) for _ in range(300)]
    z, n = [0.0] * 40, [0.0] * 40

    def weight(i):
        return 0.0 if abs(z[i]) <= 0.1 else -(z[i] - math.copysign(0.1, z[i])) / ((settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2)

    for at, label in rows:
        held = {i: weight(i) for i in at.tolist()}
        error = 1 / (1 + math.exp(-sum(held.values()))) - label
        for i, w in held.items():
            z[i] += error - (math.sqrt(n[i] + error**2) - math.sqrt(n[i])) / settings.alpha * w
            n[i] += error**2
    assert settings.fit(rows)[:40] == pytest.approx([weight(i) for i in range(40)])


def test_order_of_the_rows_does_not_change_toxicity_scores(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    one, two = (toxicity.train(d, labels, F.lit(True)) for d in (docs, docs.orderBy(F.desc("doc_id")).repartition(5)))
    assert len(one) and (one == two).all()


@pytest.mark.parametrize("least_words", [1, 3])
def test_leaks_equal_a_search_of_every_part(spark, least_words):
    def fewest_edits(item, text):
        row = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            row, last = [i], row
            for j, other in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (word != other)))
        return min(row)

    draw = random.Random(12)
    vocabulary = [f"w{i}" for i in range(60)]
    items = {i: draw.choices(vocabulary, k=n) for i, n in enumerate([1, 2, 2, 3, 4, 5, 6, 8, 10, 15, 20, 30])}
    texts = {}
    for i in range(250):
        item = list(draw.choice(list(items.values())))
        for _ in range(draw.randrange(3)):
            item[draw.randrange(len(item))] = draw.choice(vocabulary)
        texts[i] = draw.choices(vocabulary, k=draw.randrange(20)) + item + draw.choices(vocabulary, k=draw.randrange(20))
    expected = {}
    for i, text in texts.items():
        for j, item in items.items():
            edits = fewest_edits(item, text)
            if len(item) >= least_words and edits <= 0.2 * len(item) + 1e-9:
                expected[i, j] = edits
    docs, benchmark = (spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{name} long, text string") for rows, name in ((texts, "doc_id"), (items, "item_id")))
    got = contaminated(docs, benchmark, least_words=least_words).collect()
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in got}.items() <= expected.items()
    assert len(got) >= 0.97 * len(expected) > 100
    assert all(fewest_edits(items[r["item_id"]], texts[r["doc_id"]][r["start_word"] : r["end_word"]]) == r["edits"] for r in got)


def test_trees_score_like_a_walk_through_their_nodes():
    draw = np.random.default_rng(3)
    rows = draw.random((500, 4))
    trees = fit(rows, (rows[:, 0] + draw.random(500) * 0.2 > rows[:, 2]).astype(float), trees=12, depth=3)
    for row, score in zip(rows[:60], trees.score(rows), strict=False):
        total = trees.base
        for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - len(feature)]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))


def test_host_reputation_equals_plain_shrinkage(spark):
    draw = random.Random(9)
    hosts = [f"{sub}.{domain}.{suffix}" for suffix in ("com", "org", "co.uk") for domain in "abcd" for sub in "xyz"]
    rates = {host: draw.random() for host in hosts}
    pages = [(host, draw.choice([None, int(draw.random() < rates[host])])) for host in hosts for _ in range(draw.randrange(30))]
    levels = {host: (host.split(".", 2)[2], host.split(".", 1)[1], host) for host, _ in pages}

    known = [(levels[host], bad) for host, bad in pages if bad is not None]
    priors, rate = {}, (sum(bad for _, bad in known) + 0.5) / (len(known) + 1)
    for level in range(3):
        groups = {key[level]: (rate if level == 0 else priors[key[level - 1]]) for key in levels.values()}
        counts = {g: (sum(k[level] == g for k, _ in known), sum(bad for k, bad in known if k[level] == g)) for g in groups}
        excess = sum((bad - n * groups[g]) ** 2 - n * groups[g] * (1 - groups[g]) for g, (n, bad) in counts.items())
        pairs = sum(n * (n - 1) * groups[g] * (1 - groups[g]) for g, (n, _) in counts.items())
        weight = 1 / min(max(excess / pairs, 0.001), 0.9) - 1
        priors |= {g: (bad + weight * groups[g]) / (n + weight) for g, (n, bad) in counts.items()}
    got = host_reputation(spark.createDataFrame(pages, "host string, bad int")).collect()
    assert {r["host"]: r["rate"] for r in got} == pytest.approx({host: priors[host] for host in levels})
    assert all(r["surely"] < r["rate"] for r in got)
