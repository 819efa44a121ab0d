"""Benchmark passages in documents, by the q-gram lemma and banded alignment.

If a passage of m characters occurs with at most k edits, the occurrence shares
at least m + 1 - q(k + 1) q-grams with it, all within k + 1 neighbouring
diagonals (place in the text less place in the passage). Shared q-grams are
counted in overlapping bands of diagonals; a band that meets the bound is
aligned with the passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.words import mix

Q, EDIT_RATE = 12, 0.06
FILTER_BITS = 22
BLOCK = 1 << 20
_MATCH = "doc_id long, item_id long, start long, end long, edits int"


def _simple_characters() -> np.ndarray:
    """Each character in lower case where that is one character, and white space as a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x1E944):
        if (low := chr(c).lower()) != chr(c) and len(low) == 1:
            table[c] = ord(low)
        elif chr(c).isspace():
            table[c] = 32
    return table


_SIMPLE: list[np.ndarray] = []


def characters(text: str) -> np.ndarray:
    if not _SIMPLE:
        _SIMPLE.append(_simple_characters())
    return _SIMPLE[0][np.frombuffer(text.encode("utf-32-le"), np.uint32)]


def q_grams(chars: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` = 12 characters from each place on."""
    if len(chars) < Q:
        return np.zeros(0, np.uint64)
    base = [np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in range(5)]
    one = chars.astype(np.uint64)
    two = one[:-1] * base[1] + one[1:]
    four = two[:-2] * base[2] + two[2:]
    eight = four[:-4] * base[4] + four[4:]
    return mix(eight[:-4] * base[4] + four[8:])


class Passages:
    """The q-grams of a bounded set of passages."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [(i, characters(t)) for i, t in items]
        self.items = [(i, t, k) for i, t in texts for k in [min(int(EDIT_RATE * len(t)), (len(t) + 1) // Q - 2)] if len(t) >= 2 * Q]
        grams = [q_grams(t) for _, t, _ in self.items]
        key = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(key, kind="stable")
        self.key = key[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else key.astype(np.int64)
        self.width = np.array([max(k, 0) + 1 for *_, k in self.items], np.int64)
        self.least = np.array([len(t) + 1 - Q * (max(k, 0) + 1) for _, t, k in self.items], np.int64)
        self.likely = np.zeros(1 << FILTER_BITS, bool)
        self.likely[self.key >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(item_id, start, end, edits)`` of the passages in a whole text, the best match per place."""
        chars = characters(text)
        places, firsts, lasts = [], [], []
        for at in range(0, len(chars), BLOCK):
            grams = q_grams(chars[at:at + BLOCK + Q - 1])
            near = np.flatnonzero(self.likely[grams >> np.uint64(64 - FILTER_BITS)])
            first, last = (np.searchsorted(self.key, grams[near], side) for side in ("left", "right"))
            places.append(near[last > first] + at), firsts.append(first[last > first]), lasts.append(last[last > first])
        if not places or not (total := sum(map(len, places))):
            return []
        place, first, n = np.concatenate(places), np.concatenate(firsts), np.concatenate(lasts) - np.concatenate(firsts)
        hit = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        item = self.item[hit]
        band = (np.repeat(place, n) - self.place[hit]) // self.width[item]
        both = np.concatenate((band, band - 1)) + (1 << 31)
        bands, counts = np.unique(np.tile(item, 2) << 32 | both, return_counts=True)
        good = bands[counts >= self.least[bands >> 32]]
        found = []
        for i, b in zip((good >> 32).tolist(), ((good & 0xFFFFFFFF) - (1 << 31)).tolist()):
            item_id, passage, k = self.items[i]
            edits, start, end = align(passage, chars, b * (k + 1), 2 * (k + 1))
            if edits <= k:
                found.append((edits, item_id, start, end))
        best: dict[int, list] = {}
        for edits, item_id, start, end in sorted(found):
            if all(end <= s or start >= e for _, s, e, _ in best.setdefault(item_id, [])):
                best[item_id].append((item_id, start, end, edits))
        return [m for ms in best.values() for m in ms]


def align(passage: np.ndarray, chars: np.ndarray, diagonal: int, width: int) -> tuple[int, int, int]:
    """``(edits, start, end)`` of the best occurrence of a passage within ``width`` diagonals from ``diagonal`` on."""
    at = np.arange(width) + diagonal
    window = np.full(len(passage) + width, 0xFFFFFFFF, np.uint32)
    lo, hi = max(diagonal, 0), min(diagonal + len(window), len(chars))
    if hi > lo:
        window[lo - diagonal:hi - diagonal] = chars[lo:hi]
    one = 1 << 32
    step = np.arange(width) * one
    best = np.arange(width, dtype=np.int64)
    for i, c in enumerate(passage.tolist()):
        best = best + (window[i:i + width] != c) * one
        best[:-1] = np.minimum(best[:-1], last[1:] + one) if i else best[:-1]
        best = np.minimum.accumulate(best - step) + step
        last = best
    j = int(best.argmin())
    start, end = diagonal + int(best[j] & 0xFFFFFFFF), diagonal + len(passage) + j
    return int(best[j] >> 32), max(start, 0), min(end, len(chars))


def _groups(benchmark: DataFrame, id_col: str, text_col: str, chars_per_pass: int):
    """The passages in groups of bounded size."""
    group, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).where(
            F.col(text_col).isNotNull()).distinct().toLocalIterator():
        group.append((row[0], row[1]))
        size += len(row[1])
        if size >= chars_per_pass:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", passage_col: str = "text", chars_per_pass: int = 4_000_000) -> DataFrame:
    """``(doc_id, item_id, start, end, edits)`` for every benchmark passage found in a document.

    A passage may differ in up to 6 percent of its characters; case and kind of
    white space don't count. ``start`` and ``end`` are character places, the end exclusive.
    Passages under 24 characters are not searched. Null and empty texts and
    passages match nothing; repeated rows match alike. A benchmark of more than
    ``chars_per_pass`` characters is searched in several passes over ``docs``.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    found = None
    for group in _groups(benchmark, item_col, passage_col, chars_per_pass):
        passages = docs.sparkSession.sparkContext.broadcast(Passages(group))

        def search(batches, passages=passages):
            for batch in batches:
                rows = [(doc, *m) for doc, text in zip(*(c.to_pylist() for c in batch.columns)) if text
                        for m in passages.value.find(text)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.int32()])],
                        ["doc_id", "item_id", "start", "end", "edits"])

        part = texts.mapInArrow(search, _MATCH)
        found = part if found is None else found.union(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], _MATCH)
