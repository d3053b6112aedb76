"""Packing tokenised documents into fixed-length training sequences.

How well a piece packs depends on its length alone, so the packing is planned
on the count of pieces per length: at most as many numbers as a sequence has
tokens, however large the corpus. The plan says which run of pieces of a
length goes to which run of sequences, and every piece finds its place from
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lapsekit.llm.tables import number_within, written

#: Encoded words a task remembers before it starts afresh.
_REMEMBERED = 1_000_000


#: Words whose letters have one form only, so that lower-casing is all the normalising they need.
#: "<" may begin a special token.
_SIMPLE = regex.compile("[!-;=-~\u00a1-\u024f]+")


class _Words(dict):
    """Token ids of words, as bytes, encoded on first use.

    The tokenizer never joins text across a space, so the ids of a text are
    the ids of its words in order, and most words of a corpus repeat. A
    simple word is cut with the tokenizer's own pattern and its parts go to
    the BPE model directly, each different part once; any other word takes
    the tokenizer's full path.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        steps = json.loads(tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.parts = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.encode, self.bpe, self.known = tokenizer.encode, tokenizer.model.tokenize, {}
        self.bytewise = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def part(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            spelled = part if part.isascii() else self.bytewise(part)[0][0]
            ids = self.known[part] = b"".join(t.id.to_bytes(4, "little") for t in self.bpe(spelled))
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
            self.known.clear()
        if word.isascii() and word.isalpha():
            ids = self.part(word.lower())
        elif _SIMPLE.fullmatch(word):
            ids = b"".join(map(self.part, self.parts(word.lower())))
        else:
            ids = np.array(self.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's tokens and ``end_id``, cut at ``capacity``.

    ``tokenizer_file``, readable on every executor, is a BPE tokenizer that
    lower-cases, splits by a pattern and drops white space. Null and empty
    texts are the end id alone. Repeated rows and rows with a null id have
    pieces of their own.
    """
    width = 4 * capacity

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = _Words(Tokenizer.from_file(tokenizer_file)).__getitem__
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = b"".join(map(ids_of, text.replace("\n", " ").split(" "))) + end
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    rows.append((doc_id, at // width, at // 4, len(piece) // 4, crc32(piece)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return narrow.mapInPandas(per_batch, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first piece, first sequence, pieces per sequence, offset), sorted.

    Pieces longer than a third of ``capacity`` go at most two to a sequence:
    each of the longest left is matched with the longest that still fits
    beside it. Shorter ones, longest first, fill the smallest gap that holds
    them, and open sequences only when no gap does. Sequences in the same
    state are handled together, so the work does not grow with the counts.
    """
    left, placed = dict(counts), dict.fromkeys(counts, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    runs: dict[int, list[tuple[int, int]]] = {}  # gap -> (first sequence, sequences)
    gaps: list[int] = []  # the gaps in ``runs``, ascending
    opened = 0

    def keep(gap: int, first: int, sequences: int) -> None:
        if gap and sequences:
            if gap not in runs:
                runs[gap] = []
                insort(gaps, gap)
            runs[gap].append((first, sequences))

    def put(length: int, gap: int, first: int, sequences: int, each: int = 1) -> int:
        plan.append((length, placed[length], first, each, capacity - gap))
        placed[length] += sequences * each
        left[length] -= sequences * each
        return gap - each * length

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        fits = bisect_left(large, capacity - longest + 1)
        while fits and left[large[fits - 1]] <= (large[fits - 1] == longest):  # a single piece is no partner of itself
            large.pop(fits - 1)
            fits -= 1
        partner = large[fits - 1] if fits else None
        if partner == longest:
            sequences = left[longest] // 2
            gap = put(longest, capacity, opened, sequences, 2)
        else:
            sequences = min(left[longest], left[partner]) if partner else left[longest]
            gap = put(longest, capacity, opened, sequences)
            if partner:
                gap = put(partner, gap, opened, sequences)
        keep(gap, opened, sequences)
        opened += sequences

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                sequences = -(-left[length] // (capacity // length))
                keep(capacity, opened, sequences)
                opened += sequences
                continue
            gap = gaps[at]
            first, sequences = runs[gap].pop()
            if not runs[gap]:
                del runs[gap], gaps[at]
            each = min(gap // length, left[length])
            full = min(sequences, left[length] // each)
            keep(gap, first + full, sequences - full)
            keep(put(length, gap, first, full, each), first, full)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset; no sequence exceeds ``capacity`` tokens.

    Expects the columns of :func:`token_pieces`; they are written once.
    """
    pieces = written(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = packing_plan(counts, capacity)

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        most = max(counts.values(), default=0) + 1
        keys = plan[:, 0] * most + plan[:, 1]
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch.pop("number").to_numpy()
            _, first, sequence, each, offset = plan[np.searchsorted(keys, length * most + number, side="right") - 1].T
            into = number - first
            yield batch.assign(sequence_id=sequence + into // each, offset=offset + into % each * length)

    numbered = number_within(pieces, "length", ["doc_id", "piece"], "number").select(*pieces.columns, F.col("number").cast("long"))
    return numbered.mapInPandas(
        per_batch, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
