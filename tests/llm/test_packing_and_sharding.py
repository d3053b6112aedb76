"""Packing, sharding and vector search: exact round trips, laws and brute force."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import duckdb
import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsekit.llm import catalog
from lapsekit.llm.packing import packed, packing_plan, token_pieces
from lapsekit.llm.sharding import byte_shards, hash_cuts, minimax_cuts
from lapsekit.llm.vector_search import TOP_MATCHES_SQL, score_bounds, top_matches

TEXTS = [None, "", "One two", "don't STOP", "Ünï ß—ẞ ﬁ 日本語 é", "a\x1cb \u0085c ½", "x " * 5000, "same", "same", "<|endoftext|> in a text"]


@given(st.lists(st.integers(1, 50), max_size=200), st.integers(50, 60))
@settings(max_examples=60, deadline=None)
def test_plan_fills_sequences_without_gaps_or_overlap(lengths, capacity):
    counts = {n: lengths.count(n) for n in set(lengths)}
    sequences = defaultdict(list)
    for length, count in counts.items():
        runs = [row for row in packing_plan(counts, capacity).tolist() if row[0] == length]
        for i in range(count):
            _, first, sequence, each, offset = [row for row in runs if row[1] <= i][-1]
            sequences[sequence + (i - first) // each].append((offset + (i - first) % each * length, length))
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)]).tolist()
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]]
        assert ends[-1] <= capacity
    # At most one sequence can be half empty.
    assert len(sequences) <= 2 * sum(lengths) / capacity + 1


@given(st.lists(st.integers(21, 60), min_size=1, max_size=8))
@example([30, 27, 24, 21])
@settings(max_examples=100, deadline=None)
def test_large_pieces_take_the_fewest_sequences(lengths):
    def fewest(rest):
        if not rest:
            return 0
        first, *others = rest
        return 1 + min(fewest(others), *(fewest(others[:i] + others[i + 1 :]) for i, n in enumerate(others) if first + n <= 60), len(rest))

    plan = packing_plan({n: lengths.count(n) for n in set(lengths)}, 60)
    assert 1 + max(first + (lengths.count(length) - piece - 1) // each if piece == max(plan[plan[:, 0] == length, 1]) else first
                   for length, piece, first, each, _ in plan.tolist()) == fewest(lengths)


def test_packed_pieces_give_back_every_token(spark):
    tokenizer = Tokenizer.from_file(catalog.tokenizer_file())
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = packed(token_pieces(docs, catalog.tokenizer_file(), 64), 64).collect()
    expected = set()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(i, at // 64, at, len(ids[at : at + 64]), crc32(ids[at : at + 64].tobytes())) for at in range(0, len(ids), 64)}
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got} == expected
    assert len(got) == len(expected)
    assert len({(r["sequence_id"], r["offset"]) for r in got}) == len(got)


@given(st.lists(st.integers(0, 30), min_size=1, max_size=9), st.integers(1, 4))
@settings(max_examples=80, deadline=None)
def test_cuts_have_the_smallest_largest_shard(sizes, shards):
    def best(rest, parts):
        if parts == 1:
            return sum(rest)
        return min(max(sum(rest[:i]), best(rest[i:], parts - 1)) for i in range(len(rest) + 1))

    cuts = [0, *minimax_cuts(np.array(sizes), shards), len(sizes)]
    assert cuts == sorted(cuts)
    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(sizes, shards)


@pytest.mark.parametrize("hot", [0, 4000])
def test_cuts_between_ranges_are_those_of_single_places(spark, monkeypatch, hot):
    monkeypatch.setattr("lapsekit.llm.sharding.RANGE_BITS", 4)
    monkeypatch.setattr("lapsekit.llm.sharding.SPLIT_BITS", 3)
    draw = np.random.default_rng(hot)
    places = draw.integers(-(2**63), 2**63 - 1, 500)
    places[:250] = places[250:]  # every text twice
    sizes = draw.integers(1, 90, 500)
    sizes[7] += hot
    cuts = hash_cuts(spark.createDataFrame(list(zip(places.tolist(), sizes.tolist())), "place long, size long"), 8)
    shards = np.searchsorted(cuts, places, side="right")
    alone = np.array([sizes[places == place].sum() for place in np.unique(places)])
    best = np.diff([0, *np.cumsum(alone)[np.array(minimax_cuts(alone, 8)) - 1], alone.sum()]).max()
    assert np.bincount(shards, sizes, 8).max() == best


def test_shards_keep_equal_texts_together_and_number_rows(spark):
    rows = [(i, f"text {i % 300}" if i % 3 else "one hot text", 5, 0) for i in range(3000)] + [(3000, None, 5, 0), (3001, "", 5, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int, shard int")
    got = byte_shards(docs, 4).collect()
    assert len(got) == len(rows)
    texts, slots = defaultdict(set), defaultdict(list)
    for r in got:
        texts[rows[r["id"]][1] or ""].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        assert (r["size"], r["text_crc32"]) == (len(rows[r["id"]][1] or "") + 1, crc32((rows[r["id"]][1] or "").encode()))
    assert all(len(s) == 1 for s in texts.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert byte_shards(docs.limit(0), 4).count() == 0


def test_rows_with_the_id_of_the_query_hide_no_match(spark):
    own = [(7, [100_000, 5])] * 20
    vectors = spark.createDataFrame([*own, *[(100 + i, [10 * i, i]) for i in range(50)]], "vec_id long, vector array<long>")
    query = spark.createDataFrame([(7, [1000, 1])], vectors.schema)
    found = [(r["query_id"], r["vec_id"], r["score"]) for r in top_matches(vectors, query, 3).orderBy("rank").collect()]
    assert found == [(7, 149, 490_049), (7, 148, 480_048), (7, 147, 470_047)]
    assert top_matches(vectors.where("vec_id = 7"), query, 3).count() == 0


@given(st.integers(0, 2**32), st.sampled_from([1, 3, 64, 700]), st.sampled_from([2, 1000, 10**6]))
@settings(max_examples=40, deadline=None)
def test_bounds_hold_the_exact_score(seed, dims, size):
    draw = np.random.default_rng(seed)
    vectors, queries = draw.integers(-size, size, (50, dims)), draw.integers(-size, size, (20, dims))
    low = vectors.min(axis=1).astype(float)
    width = np.maximum((vectors.max(axis=1) - low) / 255, 1e-9)
    cells = (np.rint((vectors - low[:, None]) / width[:, None]) - 128).astype(np.int8)
    lower, upper = score_bounds(queries, cells, low, width)
    exact = queries @ vectors.T
    assert (lower <= exact).all() and (exact <= upper).all()


def test_near_copies_and_a_vector_close_to_every_query(spark, monkeypatch):
    monkeypatch.setattr("lapsekit.llm.vector_search.BLOCK", 40)
    draw = np.random.default_rng(5)
    vectors = draw.integers(-1000, 1000, (600, 8))
    vectors[:200] = vectors[0] + draw.integers(0, 2, (200, 8))  # a third are near copies
    vectors[599] = 0
    vectors[:, 0], vectors[599, 0] = 1000, 10**7  # the best match of every query
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, vector array<long>")
    scores = vectors @ vectors.T
    expected = {
        (q, rank + 1, v, int(scores[q, v])) for q in range(0, 600, 3)
        for rank, v in enumerate(sorted(set(range(600)) - {q}, key=lambda v: (-scores[q, v], v))[:10])
    }
    assert {tuple(r) for r in top_matches(table, table.where("vec_id % 3 = 0")).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_equals_brute_force(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{root}/embeddings.parquet'")
        expected = db.execute(TOP_MATCHES_SQL).fetchall()
    assert sorted(map(tuple, catalog.nearest_vectors(spark, root).collect())) == sorted(expected)


def test_search_with_ties_odd_lengths_and_nulls(spark):
    vectors = [(i, [1, 2]) for i in range(30)] + [(40, [9, 9]), (41, [1]), (42, None), (43, [None, 1]), (None, [1, 1])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = top_matches(table, table.where("vec_id in (3, 41, 42)"), k=3).orderBy("rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in got] == [(3, 40, 27), (3, 0, 5), (3, 1, 5)]
    assert top_matches(table.limit(0), table.limit(0)).count() == 0
