"""Finding benchmark items in documents, also with words changed, added or left out.

Edit distance is expensive to search by, Hamming distance is not. The CGK
embedding walks through a word sequence, at each step writing the current word
and moving on or staying by a random bit of that word and step. Two sequences
that take the same walk agree in most places even where words were inserted or
deleted, so sampled places make keys for locality-sensitive hashing. Windows
of each item's length are looked up this way, and what is found is verified by
the exact edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.tables import utf8
from lapsekit.llm.words import mixed, plain_words

#: Independent walks, keys taken from each, and places sampled for a key.
WALKS, KEYS, PLACES = 8, 4, 3
#: Words looked at together; bounds a task's memory.
_WORDS_AT_ONCE = 2_000_000
#: UTF-8 bytes of benchmark text that go to the tasks at a time.
BLOCK_BYTES = 8_000_000
#: Bits of a word triple's slot, and how many fewer the table of one item length uses.
_GRAM_BITS, _COARSER = 22, 4


class Match(NamedTuple):
    """One item found in one document; word positions, end exclusive."""

    text: int
    item: int
    start_word: int
    end_word: int
    edits: int


class _Vocabulary(dict):
    """Numbers of the words that items use; 0 for any other word."""

    def __missing__(self, word: bytes) -> int:
        return 0


def walk_keys(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """LSH keys, one row per start, of the embedded windows ``symbols[start:start + length]``."""
    steps = 3 * length
    random = np.random.default_rng(length)
    keys = np.empty((len(starts), WALKS * KEYS), np.uint64)
    for walk in range(WALKS):
        multipliers = random.integers(1, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1)
        # Places past the item's length are mostly the end of the walk, the same for all.
        places = random.integers(0, length * 3 // 2, (KEYS, PLACES))
        key = np.zeros((KEYS, len(starts)), np.uint64)
        at = np.zeros(len(starts), np.int64)
        for step in range(places.max() + 1):
            word = np.where(at < length, symbols[np.minimum(starts + at, len(symbols) - 1)], 0).astype(np.uint64)
            for k in np.flatnonzero((places == step).any(axis=1)):
                key[k] = mixed(key[k] * np.uint64(31) + word + np.uint64(step + 1))
            at += ((word + np.uint64(1)) * multipliers[step] >> np.uint64(63)).astype(np.int64)
        keys[:, walk * KEYS : (walk + 1) * KEYS] = key.T
    return keys


def best_end(item: np.ndarray, text: np.ndarray, anchored: bool = False) -> tuple[int, int]:
    """(edits, end) of the cheapest alignment of ``item`` with a part of ``text``.

    The part may begin anywhere, or at the first word if ``anchored``.
    """
    columns = np.arange(len(text) + 1)
    row = columns if anchored else np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item.tolist(), 1):
        moved = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[i], moved]) - columns) + columns
    end = int(row.argmin())
    return int(row[end]), end


class ItemIndex:
    """Benchmark items by length, with what is needed to look windows up."""

    def __init__(self, texts: list[bytes], similarity: float, least_words: int = 3):
        self.vocabulary = _Vocabulary()
        self.items: list[np.ndarray] = []
        for text in texts:
            self.items.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)], np.int64))
        #: Items too short for word triples, which must occur exactly.
        self.short = [i for i, item in enumerate(self.items) if max(least_words, 1) <= len(item) < 3]
        by_length = defaultdict(list)
        for i, item in enumerate(self.items):
            if len(item) >= max(least_words, 3):
                by_length[len(item)].append(i)
        self.groups = []
        self.any_gram = np.zeros(1 << _GRAM_BITS, bool)
        for length, members in sorted(by_length.items()):
            allowed = math.floor((1 - similarity) * length + 1e-9)
            together = np.concatenate([self.items[i] for i in members])
            starts = np.arange(len(members)) * length
            slots: dict[int, list[int]] = defaultdict(list)
            for i, keys in zip(members, walk_keys(together, starts, length).tolist(), strict=True):
                for key in set(keys):
                    slots[key].append(i)
            triples = np.concatenate([self.grams(self.items[i]) for i in members])
            self.any_gram[triples] = True
            grams = np.zeros(1 << (_GRAM_BITS - _COARSER), bool)
            grams[triples >> _COARSER] = True
            self.groups.append((length, allowed, max(length - 2 - 3 * allowed, 0), grams, slots, np.array(sorted(slots), np.uint64)))

    @staticmethod
    def grams(symbols: np.ndarray) -> np.ndarray:
        """A slot for every three words in a row; slot 0 if one is foreign to all items."""
        s = symbols.astype(np.uint64)
        code = (mixed((s[:-2] * np.uint64(0x100000001B3) + s[1:-1]) * np.uint64(0x100000001B3) + s[2:]) >> np.uint64(64 - _GRAM_BITS)).astype(np.int64)
        return np.where((symbols[:-2] > 0) & (symbols[1:-1] > 0) & (symbols[2:] > 0), code | 1, 0)

    @staticmethod
    def _windows(met: np.ndarray, length: int, needed: int) -> np.ndarray:
        """Starts of the windows of ``length`` words that hold ``needed`` of the marked triples."""
        before = np.concatenate([[0], np.cumsum(met)])
        starts = np.arange(len(met))
        return np.flatnonzero(before[np.minimum(starts + length - 2, len(met))] - before[starts] >= needed)

    def find(self, texts: list[np.ndarray]) -> list[Match]:
        """The closest occurrence of each item in each text, if it is close enough.

        The ``allowed`` edits spoil at most three word triples each, so a
        window that has fewer triples of any item than remain cannot match
        and is not looked up; nothing else is left out.
        """
        if not self.groups and not self.short:
            return []
        symbols, ends = self._joined(texts)
        exact = self._exact(symbols, ends)
        if not self.groups:
            return exact
        least = min(needed for _, _, needed, *_ in self.groups)
        dense = self._windows(self.any_gram[self.grams(symbols)], self.groups[-1][0], least)
        near = np.unique(np.searchsorted(ends, dense, side="right"))
        return exact + [m._replace(text=int(near[m.text])) for m in self._looked_up([texts[i] for i in near if i < len(texts)])]

    def _exact(self, symbols: np.ndarray, ends: np.ndarray) -> list[Match]:
        """The first occurrence of each short item in each text."""
        matches = []
        for i in self.short:
            item = self.items[i]
            same = np.logical_and.reduce([symbols[at : len(symbols) - len(item) + 1 + at] == word for at, word in enumerate(item)])
            places = np.flatnonzero(same)
            held, first = np.unique(np.searchsorted(ends, places, side="right"), return_index=True)
            for text, start in zip(held.tolist(), places[first].tolist(), strict=True):
                start -= int(ends[text - 1]) if text else 0
                matches.append(Match(text, i, start, start + len(item), 0))
        return matches

    @staticmethod
    def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All texts with a foreign word after each, and where each ends."""
        parts = [part for text in texts for part in (text, [0])]
        return np.concatenate([*parts, [0, 0]]).astype(np.int64), np.cumsum([len(text) + 1 for text in texts])

    def _looked_up(self, texts: list[np.ndarray]) -> list[Match]:
        symbols, ends = self._joined(texts)
        grams = self.grams(symbols) >> _COARSER
        found = defaultdict(list)
        for length, allowed, needed, own, slots, known in self.groups:
            starts = self._windows(own[grams], length, needed)
            for at in range(0, len(starts), 100_000):
                part = starts[at : at + 100_000]
                keys = walk_keys(symbols, part, length)
                for row, column in zip(*np.nonzero(np.isin(keys, known)), strict=True):
                    start = int(part[row])
                    text = int(np.searchsorted(ends, start, side="right"))
                    if text == len(texts):
                        continue
                    for item in slots[int(keys[row, column])]:
                        found[text, item, allowed].append(start)
        matches = []
        for (text, item, allowed), starts in sorted(found.items()):
            first = int(ends[text]) - len(texts[text]) - 1
            matches.append(self._verified(texts[text], text, item, allowed, sorted({start - first for start in starts})))
        return [match for match in matches if match]

    def _verified(self, words: np.ndarray, text: int, item: int, allowed: int, starts: list[int]) -> Match | None:
        """The best alignment around the windows found, or none within ``allowed`` edits."""
        wanted, best, reached = self.items[item], None, -1
        reach = len(wanted) + allowed
        for i, start in enumerate(starts):
            if i + 1 < len(starts) and starts[i + 1] - start <= reach:
                reached = start if reached < 0 else reached
                continue
            low = max((reached if reached >= 0 else start) - allowed, 0)
            part, reached = words[low : start + reach], -1
            edits, end = best_end(wanted, part)
            if edits <= allowed and (best is None or edits < best.edits):
                _, size = best_end(wanted[::-1], part[:end][::-1], anchored=True)
                best = Match(text, item, low + end - size, low + end, edits)
        return best


def _finder(item_ids: list[int], item_texts: list[bytes], similarity: float, least_words: int):
    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = ItemIndex(item_texts, similarity, least_words)
        number = index.vocabulary.__getitem__

        def matches(ids: list[int], texts: list[np.ndarray]) -> pd.DataFrame:
            rows = [(ids[m.text], item_ids[m.item], m.start_word, m.end_word, m.edits, 1 - m.edits / len(index.items[m.item])) for m in index.find(texts)]
            return pd.DataFrame(rows, columns=["doc_id", "item_id", "start_word", "end_word", "edits", "similarity"])

        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = plain_words(text)
                ids.append(doc_id)
                texts.append(np.fromiter(map(number, words), np.int32, len(words)))
                held += len(words)
                if held > _WORDS_AT_ONCE:
                    yield matches(ids, texts)
                    ids, texts, held = [], [], 0
            yield matches(ids, texts)

    return per_batch


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, least_words: int = 3) -> DataFrame:
    """(doc_id, item_id, start_word, end_word, edits, similarity): benchmark items that documents hold.

    An item of n words counts as held if some part of the text turns into it
    with at most ``(1 - similarity) * n`` words changed, added or removed. Case
    and ASCII punctuation do not matter. A pair appears once, with its closest
    occurrence. Items of fewer than ``least_words`` words are no evidence and are
    never found, as a word or two occur in most texts; null and empty texts hold nothing; rows with a null id are left out.

    The benchmark is taken in blocks of :data:`BLOCK_BYTES`, each matched
    against all documents, so that what the tasks receive stays bounded.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), utf8("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    narrow = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        part = narrow.mapInPandas(
            _finder([r["item_id"] for r in rows], [bytes(r["text"]) for r in rows], similarity, least_words),
            "doc_id long, item_id long, start_word int, end_word int, edits int, similarity double")
        found = part if found is None else found.union(part)
    return found
