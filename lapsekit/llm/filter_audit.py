"""What each filter of a chain removes, in every order in which the filters could run.

A document's fate under any order depends only on the set of filters it fails,
so the corpus is first counted per such set. The audit then works on these
few counts: a matrix of the sets and a matrix of each filter's position in
each order, combined by minimum, give the step at which every set is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.llm.tables import utf8

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"
#: UTF-8 bytes that continue a code point.
_CONTINUING = bytes(range(0x80, 0xC0))
#: Order in which a document without an id holds its text: after all others.
_LAST = 2**63 - 1


def text_failures(text: bytes) -> int:
    """Filters that a UTF-8 text fails by itself, as bits 0 to 3.

    Bit 0: under 200 words. Bit 1: fewer than half of the words are distinct.
    Bit 2: over 2% of the characters are capitals A to Z. Bit 3: any of ``#$%&*|``.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUING))
    return (
        (len(words) < 200)
        | (2 * len(set(words)) < len(words)) << 1
        | (100 * capitals > 2 * characters) << 2
        | any(symbol in text for symbol in _SYMBOLS) << 3
    )


def checked_texts(docs: DataFrame, keep: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fails``, ``digest`` and the columns ``keep`` for every row of ``docs``.

    ``fails`` is that of :func:`text_failures` and ``digest`` stands for the text. A null
    text counts as empty.
    """

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("_text")
            yield batch.assign(fails=[text_failures(t) for t in texts], digest=[hashlib.sha256(t).digest() for t in texts])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), *keep, utf8(text_col).alias("_text"))
    schema = T.StructType([*narrow.schema.fields[:-1], T.StructField("fails", T.IntegerType()), T.StructField("digest", T.BinaryType())])
    return narrow.mapInPandas(check, schema)


def failure_counts(checked: DataFrame, by: Sequence[str]) -> DataFrame:
    """(``by``, ``fails``, ``rows``): how many documents fail which filters.

    ``checked`` has ``id``, ``fails`` and ``digest``. Bit 4 of the resulting ``fails`` marks a
    text that a row with a smaller id holds too; rows that share an id are no
    copies of each other, and null ids come after all others.

    Every row is first counted as a copy, and the first holder of each text is
    then moved, so a group of copies is never joined or gathered.
    """
    copy = F.lit(1 << 4)
    groups = checked.withColumn("id", F.coalesce("id", F.lit(_LAST))).groupBy("digest", "id", "fails", *by).agg(F.count(F.lit(1)).alias("rows"))
    held = groups.groupBy("digest", "id").agg(F.collect_list(F.struct(*by, "fails", "rows")).alias("holders"))
    first = held.groupBy("digest").agg(F.min_by("holders", "id").alias("holders")).select(F.inline("holders"))
    as_copy = F.col("fails").bitwiseOR(copy).alias("fails")
    moved = first.select(*by, "fails", "rows").union(first.select(*by, as_copy, -F.col("rows")))
    return groups.select(*by, as_copy, "rows").union(moved).groupBy(*by, "fails").agg(F.sum("rows").alias("rows")).where("rows > 0")


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each row of ``fails`` is removed under each order.

    ``fails`` (sets x filters) is true where a filter removes; ``positions``
    (orders x filters) holds each filter's place. A set that no filter
    removes has a step past the last one.
    """
    filters = fails.shape[1]
    delay = np.where(fails, 0, filters)
    return (delay[:, None, :] + positions[None, :, :]).min(axis=2).clip(max=filters)


def order_effects(fails: np.ndarray, weights: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """Effects of every step of every order, each an array (orders x steps).

    ``weights`` (sets x kinds) counts the documents of each kind in each set;
    the first kind holds all documents. ``removed`` has a last axis of kinds.
    """
    sets, filters = fails.shape
    positions = np.argsort(orders, axis=1)
    steps = removal_steps(fails, positions)
    removed = np.zeros((len(orders), filters + 1, weights.shape[1]), np.int64)
    np.add.at(removed, (np.arange(len(orders))[None, :].repeat(sets, 0), steps), weights[:, None, :])
    removed = removed[:, :filters]
    counts = removed[:, :, 0]
    failing = fails.T @ weights[:, 0]
    alone = (fails & (fails.sum(axis=1) == 1)[:, None]).T @ weights[:, 0]
    per_filter = np.take_along_axis(counts, positions, axis=1).sum(axis=0)
    return {
        "removed": removed, "kept": weights[:, 0].sum() - counts.cumsum(axis=1), "redundant": failing[orders] - counts,
        "unique_fails": alone[orders], "shapley": per_filter[orders],
    }


def order_interactions(counts: DataFrame, filters: Sequence[str], part: str, kinds: Sequence[str] = ()) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter removes there.

    ``counts`` has one or more rows per part and set of failed filters:
    ``part``, ``fails`` (bit i set: ``filters[i]`` fails), ``rows`` and, for each of
    ``kinds``, how many of the rows are of that kind. Columns: ``part``,
    ``filter_order`` (names joined), ``step`` from 1, ``kept`` after the step, ``removed``,
    ``redundant`` (failing the filter but removed before), ``unique_fails`` (failing
    no other filter), ``<kind>_lost``, and ``shapley`` (the filter's removals summed
    over all orders). All orders are listed, so the filters must be few.
    """
    orders = np.array(list(permutations(range(len(filters)))))
    names = ["".join(filters[f] for f in order) for order in orders]
    measures = ["kept", "removed", "redundant", "unique_fails", *[f"{kind}_lost" for kind in kinds], "shapley"]

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, sets in zip(batch["part"], batch["sets"], strict=True):
                table = np.array([list(s.values()) for s in sets], np.int64)
                fails = (table[:, :1] >> np.arange(len(filters)) & 1).astype(bool)
                effects = order_effects(fails, table[:, 1:], orders)
                lost = effects.pop("removed")
                columns = effects | {"removed": lost[:, :, 0]} | {f"{kind}_lost": lost[:, :, 1 + i] for i, kind in enumerate(kinds)}
                yield pd.DataFrame({
                    "part": name, "filter_order": np.repeat(names, len(filters)), "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
                    **{m: columns[m].ravel() for m in measures},
                })

    sums = counts.groupBy(F.col(part).alias("part"), "fails").agg(*[F.sum(c).cast("long").alias(c) for c in ("rows", *kinds)])
    parts = sums.groupBy("part").agg(F.collect_list(F.struct("fails", "rows", *kinds)).alias("sets"))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in measures)
    return parts.mapInPandas(audit, schema).withColumnRenamed("part", part)
