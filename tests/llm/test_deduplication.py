"""SimHash groups, copied lines and repeated passages against brute force and edge cases."""

from __future__ import annotations

import random

import pytest
import xxhash

from lapsekit.llm import components
from lapsekit.llm.components import connected_components
from lapsekit.llm.line_alignment import patience, without_repeated_blocks
from lapsekit.llm.repeated_passages import repeated_passages
from lapsekit.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups
from lapsekit.llm.tables import written

DOCS = "doc_id long, text string, fingerprint string, line string"


def _documents(spark, texts):
    """Made-up texts with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], DOCS)


def _plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "one TWO", "a b c", "a b c d a b c", "é x  y\tz\nw", "word " * 70_000])
def test_fingerprint_counts_every_shingle(text):
    assert fingerprint(text.encode(), 3) == _plain_fingerprint(text)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(40):
        words = [draw.choice("red green blue white black".split()) + str(draw.randrange(50)) for _ in range(300)]
        texts += [" ".join(words), " ".join(words[:-1]), " ".join(words[1:])]
    texts += [None, "", "  ", "same", "same"]
    rows = list(enumerate(texts))
    prints = {i: _plain_fingerprint(t or "") for i, t in rows}
    smallest = dict(zip(prints, prints))
    for _ in rows:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    smallest[b] = min(smallest[b], smallest[a])
    got = near_duplicate_groups(_documents(spark, rows), 3, 2).collect()
    assert {r["id"]: r["component"] for r in got} == smallest
    assert len(set(smallest.values())) < len(rows) - 5


def test_values_looked_up_are_never_gathered_in_the_driver(spark, tmp_path):
    spark.range(1, 4).selectExpr("id", "id AS fingerprint").write.parquet(f"{tmp_path}/prints")
    links = fingerprint_links(spark.read.parquet(f"{tmp_path}/prints"), 2)
    assert sorted(map(tuple, links.collect())) == [(1, 2), (1, 3), (2, 3)]
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_groups_and_links_are_never_gathered_in_the_driver(spark, monkeypatch):
    plans = []

    def planned(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, label)

    monkeypatch.setattr(components, "written", planned)
    chain = components.connected_components(spark.createDataFrame([(1, 2), (2, 3), (4, 3)], "a long, b long"))
    assert {r["node"]: r["component"] for r in chain.collect()} == dict.fromkeys([1, 2, 3, 4], 1)
    groups = near_duplicate_groups(_documents(spark, [(1, "one two three"), (2, "one two three"), (3, None)]), 3, 2)
    assert {r["id"]: r["component"] for r in groups.collect()} == {1: 1, 2: 1, 3: 3}
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) > 2
    assert not any("Broadcast" in plan for plan in plans)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (101, 100)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(61), 0) | dict.fromkeys(range(100, 140), 100)


def test_no_links_and_no_documents(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    none = _documents(spark, [])
    assert near_duplicate_groups(none, 3, 2).count() == 0
    assert without_repeated_blocks(none).count() == 0
    assert repeated_passages(none).count() == 0


def test_copied_lines_leave_the_later_document(spark):
    one, two = "the first shared line is long enough to count", "and so is the second line that both of them hold"
    rows = [
        (1, f"{one}\n\n{two}\nonly here"), (2, f"own words\n{one}\n\n{two}\nmore of them"), (3, f"{one}\n\n{two}\nonly here"),
        (4, "ok"), (5, "ok"), (6, None), (7, ""), (8, "mine\nmine\nmine"),
    ]
    got = {r["doc_id"]: r["text"] for r in without_repeated_blocks(_documents(spark, rows)).collect()}
    assert got == dict(rows) | {2: "own words\nmore of them", 3: ""} or got == dict(rows) | {2: "own words\n\nmore of them", 3: ""}


def test_a_changed_line_between_copied_ones_stays(spark):
    one, two = "the first shared line is long enough to count", "and so is the second line that both of them hold"
    rows = [(1, f"{one}\nten patients took part\n{two}"), (2, f"{one}\nnine patients took part\n{two}"), (3, f"{one}\n\n{two}")]
    got = {r["doc_id"]: r["text"] for r in without_repeated_blocks(_documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "nine patients took part", 3: ""}


def test_patience_keeps_the_common_order():
    # Lines 5 and 6 changed places in the source; line 9 repeats.
    own, source = [1, 6, 5, 9, 9, 7], [1, 0, 5, 6, 0, 9, 0, 0, 7]
    aligned = patience(own, source)
    assert [own[i] for i, _ in aligned] in ([1, 6, 9, 7], [1, 5, 9, 7])
    assert all(own[i] == source[j] for i, j in aligned)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(aligned, aligned[1:]))


def test_copies_become_empty_whatever_else_holds_their_lines(spark):
    short = [f"short line {i}" for i in range(6)]
    long = "a line that is long enough to be deleted by itself"
    rows = [(i, f"{line}\nown {i}") for i, line in enumerate(short)]  # each short line has another first holder
    texts = ["\n".join(short), "\n".join(["again and again"] * 5), f"{long}\nits end", f"\n{short[0]}\n\n\n{long}\n"]
    rows += [(6, f"{long}\nanother end")] + [(10 + i, text) for i, text in enumerate(texts)] + [(20 + i, text) for i, text in enumerate(texts)]
    rows += [(30, f"mine\n{texts[0]}\n{texts[1]}\nalso mine"), (31, f"{texts[1]}\n{texts[0]}")]
    got = {r["doc_id"]: r["text"] for r in without_repeated_blocks(_documents(spark, rows)).collect()}
    assert {i: got[i] for i in range(20, 24)} == dict.fromkeys(range(20, 24), "")
    assert (got[30], got[31]) == ("mine\nalso mine", "")
    assert (got[10], got[11]) == (texts[0], texts[1])


def test_every_shared_passage_is_found(spark):
    draw = random.Random(5)

    def fresh(n):
        return [f"w{draw.randrange(10**9)}" for _ in range(n)]

    rows, expected = [], {}
    for k in range(40):
        passage = fresh(draw.randrange(50, 120))
        for copy in range(draw.randrange(2, 6)):
            before = fresh(draw.randrange(0, 90))
            doc_id = 10 * k + copy
            rows.append((doc_id, " ".join(before + passage + fresh(draw.randrange(0, 90)))))
            expected[doc_id] = (len(before), len(before) + len(passage))
    rows += [(1000, " ".join(fresh(300))), (1001, None), (1002, "short"), (1003, " ".join(expected_words := fresh(49))), (1004, " ".join(expected_words))]
    found = repeated_passages(_documents(spark, rows)).collect()
    spans = {}
    for r in found:  # a part that only later documents repeat has a row of its own
        start, end = spans.get(r["doc_id"], (10**9, 0))
        spans[r["doc_id"]] = (min(start, r["start_word"]), max(end, r["end_word"]))
    assert spans == expected
    left = {i: (text or "").split() for i, text in rows}
    for r in found:
        if r["removable"]:
            left[r["doc_id"]][r["start_word"] : r["end_word"]] = [None] * (r["end_word"] - r["start_word"])
    remaining = {word for words in left.values() for word in words}
    assert remaining >= {word for _, text in rows for word in (text or "").split()}
    assert any(r["removable"] for r in found)


def test_a_passage_is_found_beside_longer_partial_matches(spark):
    draw = random.Random(11)

    def fresh(n):
        return [f"w{draw.randrange(10**9)}" for _ in range(n)]

    rows = []
    for group in range(60):  # two documents share 50 words; others share more of their end, but nothing before it
        passage, tail = fresh(50), fresh(30)
        cut = draw.randrange(5, 30)
        texts = [passage + fresh(40), passage + tail] + [fresh(60) + passage[cut:] + tail[:k] for k in (0, 2, 4)]
        rows += [(10 * group + i, " ".join(words)) for i, words in enumerate(texts)]
    found = {(r["doc_id"], r["start_word"]) for r in repeated_passages(_documents(spark, rows)).collect()}
    assert found >= {(10 * group + i, 0) for group in range(60) for i in (0, 1)}


def test_a_passage_around_a_very_common_one_is_found(spark):
    draw = random.Random(17)

    def fresh(n):
        return [f"w{draw.randrange(10**9)}" for _ in range(n)]

    common = fresh(40)  # too short to count by itself
    rows = [(1000 + i, " ".join(fresh(50) + common + fresh(50))) for i in range(1500)]
    for pair in range(20):
        own = fresh(20)
        rows += [(2 * pair + i, " ".join(fresh(30) + own + common + fresh(50))) for i in (0, 1)]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "200")
    try:
        found = repeated_passages(_documents(spark, rows)).collect()
    finally:
        spark.conf.set(batch, before)
    assert sorted((r["doc_id"], r["start_word"], r["end_word"], r["removable"], r["other_doc"]) for r in found) == [
        (i, 30, 90, i % 2 == 1, i ^ 1) for i in range(40)]


def test_passages_equal_a_comparison_of_all_stretches(spark):
    draw = random.Random(23)
    template = [f"w{i}" for i in range(70)]
    # Made-up ids 32 and 700 stand where texts from one template differ; 65,000 more make chance matches likely.
    texts = [template[:30] + [f"v{n}"] + template[31:50] for n in (32, 700)]
    texts += [template[:45] + [f"x{draw.randrange(65_000)}"] + template[46:] for _ in range(700)]
    texts += [texts[5] + ["end"], texts[9][:49], ["own"] * 60, ["own"] * 55, texts[7]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] + [(3, "another text under the same id"), (3, " ".join(texts[8]))]
    holders = {}
    for i, text in rows:
        words = text.split()
        for at in range(len(words) - 49):
            holders.setdefault(tuple(words[at : at + 50]), set()).add(i)
    repeated, removable = set(), set()
    for i, text in rows:
        words = text.split()
        for at in range(len(words) - 49):
            held = holders[tuple(words[at : at + 50])]
            if len(held) > 1:
                (removable if min(held) < i else repeated).update((i, n) for n in range(at, at + 50))
    got = {True: set(), False: set()}
    for r in repeated_passages(_documents(spark, rows)).collect():
        got[r["removable"]].update((r["doc_id"], n) for n in range(r["start_word"], r["end_word"]))
    assert got == {True: removable, False: repeated}
    assert not any(i in (0, 1) for i, _ in removable) and removable


def test_lines_of_repeated_rows_and_odd_line_ends(spark):
    one, two = "the first shared line is long enough to count", "and so is the second line that both of them hold"
    rows = [(1, f"{one}\n{two}"), (2, f"\t{one}\r\n{two} \r\nown\r"), (2, f"\t{one}\r\n{two} \r\nown\r"), (3, f"{one}\n{two}"), (3, f"{two}\n{one}"), (None, one)]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], "doc_id long, text string, copied_from string, blocks string, row int")
    got = without_repeated_blocks(docs)
    assert got.columns == ["doc_id", "text", "blocks", "row", "copied_from"]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(
        [rows[0], (2, "own\r"), (2, "own\r"), *rows[3:]], key=str)


def test_no_line_that_only_one_document_holds_is_deleted_and_no_copied_run_stays(spark):
    draw = random.Random(31)
    pool = [f"line number {i} of a made-up text" for i in range(60)]
    texts = []
    for _ in range(80):
        lines = [draw.choice(pool) + draw.choice(["", "", f" {draw.randrange(10**6)}"]) for _ in range(draw.randrange(1, 9))]
        source = draw.choice(texts).split("\n") if texts else []
        at = draw.randrange(len(source) + 1)
        texts.append("\n".join(lines + source[at : at + 4]))
    got = {r["doc_id"]: r["text"].split("\n") for r in without_repeated_blocks(_documents(spark, list(enumerate(texts)))).collect()}
    earlier_lines, earlier_pairs = set(), set()
    for i, text in enumerate(texts):
        lines = text.split("\n")
        # Two lines hold 40 characters: a pair that an earlier document holds may not stay, a line that none holds must.
        assert [line for line in lines if line not in earlier_lines] == [line for line in got[i] if line not in earlier_lines]
        copied = {n for n in range(len(lines) - 1) if (lines[n], lines[n + 1]) in earlier_pairs}
        assert len(got[i]) <= max(1, sum(n not in copied and n - 1 not in copied for n in range(len(lines))))
        earlier_lines |= set(lines)
        earlier_pairs |= set(zip(lines, lines[1:]))
