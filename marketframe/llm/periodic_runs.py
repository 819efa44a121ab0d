"""Periodic runs: stretches of words that repeat with a fixed period, as in looped or generated text.

A run of period ``q`` holds a Lyndon word of ``q`` words, smaller than all its own endings. Such a word is the
longest Lyndon word at its place, for one of the two orders of words. So each place gives two candidates;
suffix trees of the text and of its reversal tell in constant time how far the repetition goes on to both sides.

Every part of a run is repeated nearby. Trees are grown only over stretches of which this holds, which is a small
part of ordinary text; it changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.suffix_tree import SuffixTree
from marketframe.llm.words import combine

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edges[0::2], edges[1::2]


def _repeated_nearby(words: np.ndarray, times: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches outside which there is no run of ``times`` periods and ``least`` words.

    In a run of period ``q``, each sequence of ``size`` words occurs again ``q`` words before or after. So a stretch
    keeps only sequences that occur again within a ``times``-th of its length.
    """
    size = min(max(least, times * q) - 2 * q + 1 for q in range(1, least + 1))
    grams = combine(words.astype(np.uint64), size)
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return twice, twice
    places = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, grams), len(twice) - 1)] == grams)
    places = places[np.argsort(grams[places], kind="stable")]
    gaps = np.where(grams[places[1:]] == grams[places[:-1]], places[1:] - places[:-1], len(words))
    nearest = np.full(len(grams), len(words))
    nearest[places] = np.minimum(np.append(gaps, len(words)), np.concatenate(([len(words)], gaps)))
    keep = nearest < len(words)
    while True:
        starts, ends = _stretches(keep)
        length = ends - starts + size - 1
        room = np.where(length >= least, length // times, 0)
        far = np.flatnonzero(keep)
        far = far[nearest[far] > np.repeat(room, ends - starts)]
        if not len(far):
            return starts, ends + size - 1
        keep[far] = False


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place, the next one with a smaller value; the length if there is none."""
    out, open_places = [len(rank)] * len(rank), []
    for at, value in enumerate(rank.tolist()):
        while open_places and open_places[-1][1] > value:
            out[open_places.pop()[0]] = at
        open_places.append((at, value))
    return np.array(out)


def _runs_between(words: np.ndarray, times: int, least: int) -> np.ndarray:
    """Rows of start, length and period of all runs in a sequence of numbers from 0 on."""
    n, forward, backward = len(words), SuffixTree(words.tolist()), SuffixTree(words[::-1].tolist())
    place = np.tile(np.arange(n), 2)
    period = np.concatenate([_next_smaller(rank)[:n] for rank in (forward.rank, -forward.rank)]) - place
    inside = place + period <= n
    place, period = place[inside], period[inside]
    after = forward.common_prefix(place, place + period)
    before = backward.common_prefix(n - place, n - place - period)
    runs = np.stack([place - before, before + period + after, period], 1)
    return np.unique(runs[runs[:, 1] >= np.maximum(least, times * period)], axis=0)


def find_runs(words: list, times: int = 4, least: int = 6) -> np.ndarray:
    """Rows of start, length and period, by start and then period, of all runs in a list of words."""
    if len(words) < least:
        return np.zeros((0, 3), np.int64)
    known = {}
    numbers = np.fromiter(map(known.setdefault, words, range(len(words))), np.int64, len(words))
    found = [np.zeros((0, 3), np.int64)]
    for start, end in zip(*_repeated_nearby(numbers, times, least)):
        found.append(_runs_between(numbers[start:end], times, least) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without those that a run repeats."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def with_runs(docs: DataFrame, text_col: str = "text", times: int = 4, least: int = 6) -> DataFrame:
    """Adds ``runs`` and ``collapsed`` to every row.

    ``runs`` lists start, length and period, in words from 0 on, of each stretch of at least ``times`` periods and
    ``least`` words that repeats with this smallest period and can't be extended. ``collapsed`` is the text with each
    run cut down to its first period and words joined by single spaces. Words are what ASCII white space separates.
    Null and empty texts have no runs and collapse to an empty text. Columns named ``runs`` or ``collapsed`` are replaced.
    """
    if times < 2 or least < 2:
        raise ValueError("a run has at least two periods and two words")

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        sizes, rows, left = [0], [], []
        for text in texts:
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            runs = find_runs(words, times, least)
            rows.append(runs)
            sizes.append(sizes[-1] + len(runs))
            left.append(_collapsed(words, runs))
        columns = np.concatenate(rows).T if rows else np.zeros((3, 0), np.int64)
        flat = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], fields=list(_RUN_TYPE))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), flat), pa.array(left, pa.binary()).cast(pa.string())],
                                          ["runs", "collapsed"])

    found = docs.withColumn("runs", search(F.col(text_col).cast("string")))
    return found.withColumn("collapsed", F.col("runs.collapsed")).withColumn("runs", F.col("runs.runs"))
