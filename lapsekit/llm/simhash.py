"""SimHash fingerprints of texts and near-duplicate groups by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.components import connected_components
from lapsekit.llm.tables import utf8, written

SEED = 42
#: Shingle hashes whose bits are counted at a time; bounds memory for very long texts.
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of UTF-8 bytes; bit b is set if over half the shingle hashes set it.

    ASCII letters are lower-cased and words split at ASCII white space.
    Repeated shingles count each time; a text of fewer words than a shingle
    is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    firsts, lasts = starts[: len(words) - span].tolist(), ends[span:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(firsts), _CHUNK):
        part = [digest(joined[i:j], SEED) for i, j in zip(firsts[at : at + _CHUNK], lasts[at : at + _CHUNK], strict=True)]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(firsts)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long) for every row of ``docs``."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints.view(np.int64)})

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    return narrow.mapInPandas(per_batch, "id long, fingerprint long")


def _ball(bits: int, radius: int) -> list[int]:
    """Every mask of ``bits`` bits with at most ``radius`` set."""
    return [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) ids, a < b, of fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row (id, fingerprint) per distinct fingerprint. A
    fingerprint is cut into two 32-bit segments. Two that differ in at most
    ``max_bits`` bits differ in at most half as many in one of the segments,
    so looking up every value within that distance of a segment finds every
    partner; the whole distance is then checked.

    The looked-up values are many times the rows they come from, which Spark's
    size estimate does not see, so the join is told to sort and merge: else
    all of them could be gathered in the driver and sent to every executor.
    """
    segments = F.array(
        F.struct(F.lit(0).alias("segment"), F.shiftrightunsigned("fingerprint", 32).alias("value")),
        F.struct(F.lit(1).alias("segment"), F.col("fingerprint").bitwiseAND(0xFFFFFFFF).alias("value")),
    )
    entries = prints.select("id", "fingerprint", F.inline(segments))
    masks = F.array(*[F.lit(m).cast("long") for m in _ball(32, max_bits // 2)])
    probes = (
        entries.select(F.col("id").alias("a"), F.col("fingerprint").alias("print_a"), "segment", "value", F.explode(masks).alias("mask"))
        .select("a", "print_a", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
    )
    found = entries.join(probes.hint("merge"), ["segment", "value"]).where(
        (F.col("a") < F.col("id")) & (F.bit_count(F.col("print_a").bitwiseXOR(F.col("fingerprint"))) <= max_bits)
    )
    return found.select("a", F.col("id").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component) per row; component = smallest id reachable over links.

    Rows with equal fingerprints collapse to one before the search, so a group
    of thousands of copies costs one entry. Null and empty texts share
    fingerprint 0 and link like any other. A null id keeps its fingerprint but
    names no group (its component is the group's smallest id, or null).

    The joins are told to sort and merge, as each side can have a row per
    document. Their files are so small that Spark would otherwise gather
    the fingerprints of a large corpus in the driver.
    """
    prints = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(parts.hint("merge"), distinct["id"] == parts["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component"))
    return prints.join(grouped.hint("merge"), "fingerprint")
