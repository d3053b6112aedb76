"""Dealing documents into shards of nearly equal bytes that keep equal texts together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.tables import number_within, utf8, written

#: Leading bits of the text hash that order the texts at first; 65,536 sizes reach the driver.
RANGE_BITS = 16
#: Bits by which a range is split where a shard may end.
SPLIT_BITS = 12


def fill_back(ends: np.ndarray, shards: int, capacity: int) -> list[int]:
    """The earliest start of each shard, filling from the last shard back; ``ends`` are running totals from 0."""
    starts = [len(ends) - 1]
    for _ in range(shards):
        starts.append(int(np.searchsorted(ends, ends[starts[-1]] - capacity)))
    return starts[::-1]


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Where to cut ordered sizes into ``shards`` runs whose largest sum is smallest.

    Returns the first group of every shard but the first. The smallest capacity
    that suffices is found by binary search, filling shards greedily to check
    one. Many cuts can meet it; of those, each shard takes its even part of
    what is left, as nearly as the capacity allows.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = int(max(sizes.max(initial=0), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if fill_back(ends, shards, middle)[0] == 0:
            high = middle
        else:
            low = middle + 1
    earliest, cuts, at = fill_back(ends, shards, low), [], 0
    for shard in range(1, shards):
        even = ends[at] + (ends[-1] - ends[at]) / (shards - shard + 1)
        after = int(np.searchsorted(ends, even))
        nearest = after - 1 if after and even - ends[after - 1] < ends[min(after, len(sizes))] - even else after
        latest = int(np.searchsorted(ends, ends[at] + low, side="right")) - 1
        at = min(max(nearest, earliest[shard], at), latest)
        cuts.append(at)
    return cuts


def blocking(sizes: np.ndarray, shards: int, cuts: list[int]) -> list[int]:
    """The groups at which shards one byte smaller than the largest of ``cuts`` would stop.

    If none of them can be split, no finer grouping allows a smaller capacity.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    largest = int(np.diff(ends[[0, *cuts, len(sizes)]]).max())
    if largest <= -(-ends[-1] // shards):
        return []
    return sorted({start - 1 for start in fill_back(ends, shards, largest - 1)[:-1] if start})


def hash_cuts(rows: DataFrame, shards: int) -> list[int]:
    """The least ``place`` of every shard but the first, with the smallest largest shard.

    ``rows`` has ``place``, a hash, and ``size``; equal places stay together.
    The places are first summed in ranges. A range where a smaller shard would
    have to end is split, until all such ranges are single places. So the cuts
    are those of the single places, but the driver sees few of their sizes.
    """

    def first(bits: int) -> Column:
        return F.shiftleft(F.shiftright("place", 64 - bits), 64 - bits)

    def ranges(rows: DataFrame, bits: int) -> list[tuple[int, int, int, bool]]:
        """(first place, bits, size, whether it holds several places) of each range."""
        sums = rows.groupBy(first(bits).alias("first")).agg(F.sum("size"), F.min("place") < F.max("place"))
        return [(at, bits, size, several) for at, size, several in sums.collect()]

    held = sorted(ranges(rows, RANGE_BITS))
    while True:
        sizes = np.array([size for _, _, size, _ in held], np.int64)
        cuts = minimax_cuts(sizes, shards)
        split = {held[i] for i in blocking(sizes, shards, cuts) if held[i][3]}
        if not split:
            return [held[cut][0] if cut < len(held) else 2**63 - 1 for cut in cuts]
        held = [part for part in held if part not in split]
        for bits in {bits for _, bits, _, _ in split}:
            inside = first(bits).isin([at for at, own, _, _ in split if own == bits])
            held += ranges(rows.where(inside), min(bits + SPLIT_BITS, 64))
        held.sort()


def byte_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot): contiguous shards over the order of text hashes.

    A row's size is the UTF-8 bytes of its text and one more. Equal texts have
    equal hashes and share a shard; null and empty texts count as equal. Slots
    number a shard's rows from 0. Repeated rows and rows with a null id each
    take a slot of their own. Texts are read once and never shuffled.
    """
    text = utf8(text_col)
    rows = written(
        docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("place"),
        ), "sizes")
    cuts = F.array(*[F.lit(cut).cast("long") for cut in hash_cuts(rows, shards)])
    sharded = rows.withColumn("shard", F.size(F.filter(cuts, lambda cut: cut <= F.col("place"))))
    return number_within(sharded, "shard", ["id"], "slot").select("id", "size", "text_crc32", "shard", F.col("slot").cast("long"))
