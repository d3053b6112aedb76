"""Deleting blocks of lines that a document shares with earlier ones.

At each line begins, and ends, a shortest run of lines that holds the least
number of characters worth deleting. Together these runs cover every longer
copied block, so each run that an earlier document holds is deleted. The
runs grow with the lines of the corpus, also where thousands of documents are
copies of each other, and no repeated line is too frequent to count.

A run also links its later holders to the first document that holds it. Each
linked pair is aligned by patience diff over all of its lines, which extends
the deleted blocks across single changed lines.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.tables import written

_BASE = 0x9E3779B97F4A7C15


def _longest_rising(rows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of (position, source position) whose source positions rise."""
    tails: list[int] = []
    chosen: list[int] = []
    before: list[int] = []
    for i, row in enumerate(rows):
        at = bisect_left(tails, row[1])
        before.append(chosen[at - 1] if at else -1)
        if at == len(tails):
            tails.append(row[1])
            chosen.append(i)
        else:
            tails[at], chosen[at] = row[1], i
    path, i = [], chosen[-1] if chosen else -1
    while i >= 0:
        path.append(rows[i])
        i = before[i]
    return path[::-1]


def patience(own: list[int], source: list[int]) -> list[tuple[int, int]]:
    """Align two lists of lines: (position, source position) of equal lines, both rising.

    Common beginnings and ends are aligned first, then the lines that occur
    once in both lists, by their longest common order. The gaps between these
    anchors are aligned in the same way, where lines that repeat elsewhere may
    be single. In a gap without single lines, the first occurrence of a line
    belongs to the first in the source, the second to the second.
    """
    aligned: list[tuple[int, int]] = []
    open_parts = [(0, len(own), 0, len(source))]
    while open_parts:
        at, end, source_at, source_end = open_parts.pop()
        while at < end and source_at < source_end and own[at] == source[source_at]:
            aligned.append((at, source_at))
            at, source_at = at + 1, source_at + 1
        while at < end and source_at < source_end and own[end - 1] == source[source_end - 1]:
            end, source_end = end - 1, source_end - 1
            aligned.append((end, source_end))
        places: dict[int, list[int]] = {}
        for i in range(source_at, source_end):
            places.setdefault(source[i], []).append(i)
        times = Counter(own[at:end])
        anchors = _longest_rising([
            (i, places[own[i]][0]) for i in range(at, end) if times[own[i]] == 1 and len(places.get(own[i], ())) == 1])
        if anchors:
            aligned += anchors
            fences = [(at - 1, source_at - 1), *anchors, (end, source_end)]
            open_parts += [(a + 1, b, c + 1, d) for (a, c), (b, d) in zip(fences, fences[1:]) if a + 1 < b and c + 1 < d]
            continue
        seen: Counter[int] = Counter()
        rows = []
        for i in range(at, end):
            if seen[own[i]] < len(places.get(own[i], ())):
                rows.append((i, places[own[i]][seen[own[i]]]))
                seen[own[i]] += 1
        aligned += _longest_rising(rows)
    return sorted(aligned)


def common_blocks(aligned: list[tuple[int, int]], sizes: list[int], least: int) -> list[tuple[int, int]]:
    """(first, last) positions of runs that adjoin in both documents and hold ``least`` characters.

    One position may be missing in both: an empty line, which has no hash, or
    a line that only one of them changed.
    """
    blocks, start = [], 0
    for i in range(1, len(aligned) + 1):
        step = aligned[i][0] - aligned[i - 1][0] if i < len(aligned) else 0
        if not 1 <= step <= 2 or step != aligned[i][1] - aligned[i - 1][1]:
            if sum(sizes[at] for at, _ in aligned[start:i]) >= least:
                blocks.append((aligned[start][0], aligned[i - 1][0]))
            start = i
    return blocks


def line_runs(lines: np.ndarray, sizes: np.ndarray, docs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, hash) of every line by itself, and of the shortest runs of ``least`` characters from and up to it.

    No run leaves its document; ``docs`` tells the document of each line, and
    ``sizes`` are positive.
    """
    count, each = len(lines), np.arange(len(lines))
    read = np.concatenate([[0], np.cumsum(sizes)])
    onwards = np.searchsorted(read, read[:-1] + least) - 1
    backwards = np.searchsorted(read, read[1:] - least, side="right") - 1
    first, last = np.concatenate([each, each, backwards]), np.concatenate([each, onwards, each])
    inside = (first >= 0) & (last < count)
    first, last = first[inside], last[inside]
    inside = docs[first] == docs[last]
    first, last = np.divmod(np.unique(first[inside] * count + last[inside]), max(count, 1))
    # Sums of line hashes times powers of an odd number; the inverse power makes equal runs equal wherever they stand.
    powers = np.cumprod(np.full(count, _BASE, np.uint64))
    inverse = np.cumprod(np.full(count, pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.astype(np.uint64) * powers)])
    return first, last, ((sums[last + 1] - sums[first]) * inverse[first]).view(np.int64)


def _runs_of_documents(least: int):
    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            counts = batch["sizes"].map(len).to_numpy()
            sizes = np.concatenate(batch["sizes"].to_list()).astype(np.int64)
            filled = np.flatnonzero(sizes)
            docs = np.repeat(np.arange(len(batch)), counts)[filled]
            positions = filled - (np.cumsum(counts) - counts)[docs]
            first, last, runs = line_runs(np.concatenate(batch["lines"].to_list())[filled], sizes[filled], docs, least)
            read = np.concatenate([[0], np.cumsum(sizes[filled])])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy()[docs[first]], "start": positions[first], "end": positions[last],
                "size": read[last + 1] - read[first], "run": runs})

    return per_batch


def _within(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` positions lie in one of the ranges."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.asarray(ends) + 1, -1)
    return np.cumsum(steps[:-1]) > 0


def _copied_runs(least: int):
    """Per document: the copied runs, the lines that earlier documents hold, and the documents to align it with."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for start, end, size, first_doc, sizes in zip(*(batch[c] for c in ("start", "end", "size", "first_doc", "sizes")), strict=True):
                whole, held = size >= least, np.unique(start[start == end])
                partners = np.empty(0, np.int64)
                if not _within(start[whole], end[whole], len(sizes))[held].all():
                    docs, of_doc = np.unique(first_doc, return_inverse=True)
                    partners = docs[np.bincount(of_doc, size) >= least]
                found.append((start[whole], end[whole], held, np.unique(first_doc[whole]), partners))
            columns = zip(*found, strict=True) if found else [[]] * 5
            yield batch[["doc_id", "lines", "sizes"]].assign(
                **dict(zip(("starts", "ends", "held", "sources", "partners"), map(list, columns), strict=True)))

    return per_batch


def _aligned_blocks(least: int):
    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, source, lines, sizes, source_lines, source_sizes in batch[
                    ["doc_id", "source", "lines", "sizes", "source_lines", "source_sizes"]].itertuples(index=False):
                at, source_at = np.flatnonzero(sizes), np.flatnonzero(source_sizes)
                pairs = patience(lines[at].tolist(), source_lines[source_at].tolist())
                places = [(int(at[i]), int(source_at[j])) for i, j in pairs]
                found += [(doc_id, source, *block) for block in common_blocks(places, sizes.tolist(), least)]
            yield pd.DataFrame(found, columns=["doc_id", "source", "start", "end"])

    return per_batch


def _deleted_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copied runs and aligned blocks as ranges of lines, without the lines that no earlier document holds."""
    for batch in batches:
        starts, ends, sources = [], [], []
        for row in batch.itertuples(index=False):
            count, filled = len(row.sizes), np.flatnonzero(row.sizes)
            gone = _within(row.starts, row.ends, count)
            if row.block_starts is not None:
                held = np.zeros(count, bool)
                held[row.held] = True
                gone |= _within(row.block_starts, row.block_ends, count) & held
            # Empty lines go with the lines on both sides, or with the whole text.
            between = np.searchsorted(filled, np.arange(count))
            before, after = gone[filled[np.maximum(between - 1, 0)]], gone[filled[np.minimum(between, len(filled) - 1)]]
            inner = (between > 0) & (between < len(filled))
            gone = np.where(row.sizes > 0, gone, before & after & inner | gone[filled].all())
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            starts.append(edges[::2])
            ends.append(edges[1::2] - 1)
            sources.append(np.union1d(row.sources, [] if row.block_sources is None else row.block_sources).astype(np.int64))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "starts": starts, "ends": ends, "sources": sources})


def _stripped(line: Column) -> Column:
    """A line without ASCII white space at its ends, such as a tab or a carriage return."""
    return F.trim(line, F.lit(" \t\r\x0b\x0c"))


def _one_text_each(docs: DataFrame) -> DataFrame:
    """(doc_id, text) once for every id that stands with one text only."""
    texts = F.xxhash64("text")
    repeated = written(
        docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.min(texts).alias("one"), F.max(texts).alias("other"))
        .where("n > 1").select("doc_id", (F.col("one") == F.col("other")).alias("same")), "repeated-ids")
    copies = docs.join(repeated.where("same"), "doc_id").select("doc_id", "text").dropDuplicates(["doc_id"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(copies)


def without_repeated_blocks(docs: DataFrame, least: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with lines copied from earlier documents deleted, and an array column ``copied_from``.

    Earlier means a smaller id. Lines are compared without surrounding white
    space; a block of common lines goes if it holds at least ``least``
    characters. The first holder keeps its lines, and a line inside a block
    that no earlier document holds stays too, so none is lost. Every row
    stays: a text of ``least`` characters or more that is a copy throughout
    becomes empty, a null text or id changes nothing. Repeats inside one
    document stay. Rows repeated exactly all get the same result; an id that
    stands with several texts is left alone and out of the comparison. A
    column ``copied_from`` of ``docs`` is replaced.
    """
    named = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    lines = F.split("text", "\n")
    lined = written(_one_text_each(named).select(
        "doc_id", F.transform(lines, lambda line: F.xxhash64(_stripped(line))).alias("lines"),
        F.transform(lines, lambda line: F.length(_stripped(line))).alias("sizes")), "lines")
    runs = lined.mapInPandas(_runs_of_documents(least), "doc_id long, start int, end int, size int, run long")
    # Written by itself, so that the join with it can split a run that many documents hold.
    repeated = written(
        runs.groupBy("run").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("last_doc > first_doc").select("run", "first_doc"), "repeated-runs")
    columns = ["start", "end", "size", "first_doc"]
    gathered = (
        runs.join(repeated, "run").where("doc_id > first_doc")
        .groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("rows")).select("doc_id", *[F.col(f"rows.{c}").alias(c) for c in columns])
    )
    copied = written(gathered.join(lined, "doc_id").mapInPandas(
        _copied_runs(least),
        "doc_id long, lines array<long>, sizes array<int>, starts array<int>, ends array<int>, held array<int>, "
        "sources array<long>, partners array<long>"), "copied-runs")
    partners = lined.select(F.col("doc_id").alias("source"), F.col("lines").alias("source_lines"), F.col("sizes").alias("source_sizes"))
    aligned = (
        copied.select("doc_id", "lines", "sizes", F.explode("partners").alias("source")).join(partners, "source")
        .mapInPandas(_aligned_blocks(least), "doc_id long, source long, start int, end int")
        .groupBy("doc_id").agg(F.collect_list(F.struct("source", "start", "end")).alias("rows"))
        .select("doc_id", F.col("rows.start").alias("block_starts"), F.col("rows.end").alias("block_ends"), F.col("rows.source").alias("block_sources"))
    )
    blocks = copied.drop("lines", "partners").join(aligned, "doc_id", "left").mapInPandas(
        _deleted_ranges, "doc_id long, starts array<int>, ends array<int>, sources array<long>"
    ).where(F.size("starts") > 0).select("doc_id", F.arrays_zip("starts", "ends").alias("blocks"), "sources")
    # The columns of ``docs`` stay inside a struct, so that none can clash with those joined to it.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col("row")[text_col]
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.exists("blocks", lambda block: i.between(block["starts"], block["ends"])))
    joined = rows.join(blocks, F.col("row")[id_col].cast("long") == F.col("doc_id"), "left")
    left = F.when(F.col("blocks").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[(left if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "copied_from"], F.col("sources").alias("copied_from"))
