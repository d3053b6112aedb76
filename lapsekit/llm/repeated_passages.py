"""Passages that occur in several documents, found with a sparse suffix array.

A suffix array over every word of a corpus is as large as the corpus times
the context compared. Here only suffixes that begin at a minimiser are kept:
the word position whose 12-word gram has the smallest hash among neighbouring
positions. Equal passages select equal positions, so every shared passage of
``min_words`` words holds a kept position in each of its copies. The kept
suffixes are sorted over the cluster, neighbours are compared, and matches
extend to the left and right of their positions. Where more suffixes begin
with the same gram than are compared as neighbours, the stretches of words
around them are grouped over the cluster instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.tables import utf8, written
from lapsekit.llm.words import hashed, mixed

GRAM = 12
#: Sorted suffixes that are compared again with the next batch; grams of more suffixes are frequent.
_CARRIED = 500


def gram_hashes(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` words from each position of ``at``."""
    grams = np.zeros(len(at), np.uint64)
    for i in range(GRAM):
        grams = grams * np.uint64(0x100000001B3) + codes[at + i]
    return mixed(grams)


def minimisers(words: list[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, gram hashes) such that any ``min_words`` consecutive words hold one."""
    if len(words) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = gram_hashes(hashed(words).astype(np.uint64), np.arange(len(words) - GRAM + 1))
    window = min_words - GRAM + 1
    chosen = np.unique(sliding_window_view(grams, window).argmin(axis=1) + np.arange(len(grams) - window + 1))
    return chosen, grams[chosen]


def _kept_positions(min_words: int):
    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [minimisers(text.split(), min_words) for text in batch["text"]]
            sizes = [len(at) for at, _ in found]
            if sum(sizes):
                yield pd.DataFrame({
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes),
                    "position": np.concatenate([at for at, _ in found]).astype(np.int32),
                    "gram": np.concatenate([grams for _, grams in found]).view(np.int64),
                })

    return per_batch


def _contexts(min_words: int):
    """The hashed words after each position's gram and before the position, nearest first, as sortable bytes."""
    side = min_words - GRAM
    reach = np.arange(side)

    def per_document(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, positions, grams, frequent in zip(
                    *(batch[c] for c in ("doc_id", "text", "positions", "grams", "frequent")), strict=True):
                codes = hashed(text.split())
                # An id can stand twice with different texts; each has only its own grams.
                own = np.flatnonzero(positions + GRAM <= len(codes))
                own = own[gram_hashes(codes.astype(np.uint64), positions[own]).view(np.int64) == grams[own]]
                # Zero: past an end of the text, equal to nothing.
                padded = np.pad(np.maximum(codes, 1).astype(">u4"), side)
                at = positions[own][:, None] + side
                yield pd.DataFrame({
                    "after": [row.tobytes() for row in padded[at + GRAM + reach]],
                    "before": [row.tobytes() for row in padded[at - 1 - reach]],
                    "doc_id": doc_id, "position": positions[own], "gram": grams[own], "frequent": frequent[own].astype(bool),
                })

    return lambda batches: _joined(per_document(batches), 10_000)


def _joined(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at least ``rows``."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def _running(start: np.ndarray, column: pd.Series) -> np.ndarray:
    """Row ``n`` holds every suffix's hash of ``start`` and the first ``n`` words of ``column``."""
    codes = np.frombuffer(b"".join(column), ">u4").reshape(len(column), -1).astype(np.uint64)
    hashes = np.empty((codes.shape[1] + 1, len(codes)), np.uint64)
    hashes[0] = start
    for i, code in enumerate(codes.T):
        hashes[i + 1] = mixed(hashes[i] * np.uint64(0x100000001B3) + code)
    return hashes


def _filled(column: pd.Series) -> np.ndarray:
    """How many words of ``column`` lie inside the text."""
    return (np.frombuffer(b"".join(column), ">u4").reshape(len(column), -1) != 0).sum(axis=1)


def stretches(rows: pd.DataFrame, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the stretches of ``min_words`` words around each suffix's gram, and which lie inside the text.

    Row ``n`` is the stretch with ``n`` words to the left of the position.
    """
    right = _running(rows["gram"].to_numpy(np.int64).view(np.uint64), rows["after"])
    left = _running(np.zeros(len(rows), np.uint64), rows["before"])
    reach = np.arange(min_words - GRAM + 1)
    keys = mixed(right[::-1] * np.uint64(0x9E3779B97F4A7C15) + left)
    return keys, (reach[::-1, None] <= _filled(rows["after"])) & (reach[:, None] <= _filled(rows["before"]))


def suffix_matches(rows: pd.DataFrame, min_words: int) -> pd.DataFrame:
    """What the suffixes ``rows`` share with those of other documents, to the left and right of their positions.

    Of several suffixes with a common beginning, the one that matches furthest
    to the right is not always the one that matches far enough to the left.
    So every stretch of ``min_words`` words around a position is compared
    with all neighbours at once, by its hash.
    """
    keys, whole = stretches(rows, min_words)
    reach = np.arange(len(keys))
    doc, at = rows["doc_id"].to_numpy(), rows["position"].to_numpy()

    order = np.argsort(keys, axis=None)
    holders = np.broadcast_to(doc, keys.shape).ravel()[order]
    ordered = keys.ravel()[order]
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.append(firsts, len(ordered)))
    least, most = np.empty_like(holders), np.empty_like(holders)
    least[order], most[order] = (np.repeat(pick.reduceat(holders, firsts), sizes) for pick in (np.minimum, np.maximum))
    least, most = least.reshape(keys.shape), most.reshape(keys.shape)

    sides = []
    for shared, others in ((whole & (least < doc), least), (whole & (least == doc) & (most > doc), most)):
        hit = np.flatnonzero(shared.any(axis=0))
        nearest, furthest = shared.argmax(axis=0)[hit], reach[-1] - shared[::-1].argmax(axis=0)[hit]
        sides.append(pd.DataFrame({
            "doc_id": doc[hit], "start_word": at[hit] - furthest, "end_word": at[hit] + min_words - nearest,
            "other_doc": others[furthest, hit]}))
    return pd.concat(sides)


def _neighbour_matches(min_words: int):
    """Matches between neighbours of a sorted partition; suffixes of frequent grams pass unchanged."""

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            often = batch.pop("frequent").to_numpy(bool)
            if often.any():
                yield batch[often].assign(start_word=None, end_word=None, other_doc=None)
            if often.all():
                continue
            rows = batch[~often] if last is None else pd.concat([last, batch[~often]], ignore_index=True)
            last = rows.tail(_CARRIED)
            yield suffix_matches(rows, min_words).assign(after=None, before=None, position=None, gram=None)

    return per_partition


def _context_stretches(min_words: int):
    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys, whole = stretches(batch, min_words)
                reach, row = np.nonzero(whole)
                yield batch[["context", "least", "most"]].iloc[row].assign(reach=reach, stretch=keys[reach, row].view(np.int64))

    return per_batch


def _frequent_matches(suffixes: DataFrame, min_words: int) -> DataFrame:
    """What :func:`suffix_matches` finds, for any number of suffixes with a common beginning.

    Equal contexts are taken together first, so a large group of copies costs
    as much as one of them.
    """
    suffixes = suffixes.withColumn("context", F.xxhash64("gram", "after", "before"))
    contexts = suffixes.groupBy("context").agg(
        F.first("gram").alias("gram"),
        F.first("after").alias("after"), F.first("before").alias("before"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    around = written(contexts.mapInPandas(
        _context_stretches(min_words), "context long, least long, most long, reach int, stretch long"), "stretches")
    shared = around.groupBy("stretch").agg(F.min("least").alias("least"), F.max("most").alias("most")).where("least < most")
    # Written by itself, so that the join with it can split a context that many documents hold.
    of_context = written(
        around.select("context", "reach", "stretch").join(shared, "stretch")
        .groupBy("context").agg(F.sort_array(F.collect_list(F.struct("reach", "least", "most"))).alias("shared")), "shared-contexts")
    matched = suffixes.select("context", "doc_id", "position").join(of_context, "context")
    doc = F.col("doc_id")

    def side(held, other: str) -> DataFrame:
        found = matched.withColumn("shared", F.filter("shared", held)).where(F.size("shared") > 0)
        nearest, furthest = F.element_at("shared", 1), F.element_at("shared", -1)
        return found.select(
            "doc_id", (F.col("position") - furthest["reach"]).alias("start_word"),
            (F.col("position") + min_words - nearest["reach"]).alias("end_word"), furthest[other].alias("other_doc"))

    return side(lambda s: s["least"] < doc, "least").union(side(lambda s: (s["least"] == doc) & (s["most"] > doc), "most"))


def repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start_word, end_word, removable, other_doc): word spans that other documents repeat.

    Words are split at ASCII white space and compared exactly. A span holds at
    least ``min_words`` words (end exclusive); overlapping spans of a document
    are merged. ``removable`` spans also stand in a document with a smaller
    id (``other_doc`` is one that holds it), so deleting all of them keeps
    at least one copy of every passage. Null or short texts and rows with a
    null id have no spans; repeats inside one document do not count, nor do
    those among rows of the same id.
    """
    narrow = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text"))
    kept = written(narrow.mapInPandas(_kept_positions(min_words), "doc_id long, position int, gram long"), "minimisers")
    # Written by itself, so that the join with it can split a gram that holds many positions.
    shared = written(
        kept.groupBy("gram").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count(F.lit(1)).alias("n"))
        .where("a < b").select("gram", (F.col("n") > _CARRIED).alias("frequent")), "shared-grams")
    positions = (
        kept.join(shared, "gram").groupBy("doc_id").agg(F.collect_set(F.struct("position", "gram", "frequent")).alias("at"))
        .select("doc_id", F.col("at.position").alias("positions"), F.col("at.gram").alias("grams"), F.col("at.frequent").alias("frequent"))
    )
    suffixes = narrow.join(positions, "doc_id").mapInPandas(
        _contexts(min_words), "after binary, before binary, doc_id long, position int, gram long, frequent boolean")
    # All suffixes of a gram meet in one partition, except those of frequent grams, which are dealt out evenly.
    dealt = F.when(F.col("frequent"), F.xxhash64("doc_id", "position")).otherwise(F.col("gram"))
    found = written(suffixes.repartition(dealt).sortWithinPartitions("gram", "after", "before", "doc_id", "position").mapInPandas(
        _neighbour_matches(min_words),
        "doc_id long, start_word int, end_word int, other_doc long, after binary, before binary, position int, gram long"), "suffix-matches")
    columns = ["doc_id", "start_word", "end_word", "other_doc"]
    frequent = _frequent_matches(found.where("position is not null").select("gram", "after", "before", "doc_id", "position"), min_words)
    spans = found.where("position is null").select(*columns).union(frequent).withColumn("removable", F.col("other_doc") < F.col("doc_id"))
    of_doc = Window.partitionBy("doc_id", "removable").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(of_doc.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("_new", F.coalesce(F.col("start_word") > reached, F.lit(True)).cast("int"))
        .withColumn("_island", F.sum("_new").over(of_doc.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "removable", "_island")
        .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("other_doc").alias("other_doc"))
        .select("doc_id", "start_word", "end_word", "removable", "other_doc")
    )
