"""Hashed words and word shingles of whole texts, with NumPy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
Each word becomes one 64-bit hash: a polynomial over a random value per byte,
taken from running sums, so a text costs a few passes over its bytes.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting is much faster here than the hash table of ``np.unique``."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def _blocks(text: bytes):
    """The text in pieces of about ``BLOCK`` bytes, cut at white space only."""
    data, at = np.frombuffer(text, dtype=np.uint8), 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data):
            gaps = np.flatnonzero(SPACE[data[end:end + BLOCK]])
            end = end + int(gaps[0]) if len(gaps) else min(end + BLOCK, len(data))
            if len(gaps):
                break
        yield data[at:end]
        at = end


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order."""
    found = []
    for data in _blocks(text):
        inside = np.concatenate(([False], ~SPACE[data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if not len(edges):
            continue
        starts, ends = edges[0::2], edges[1::2]
        powers, inverse = _power_tables(len(data) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers[:len(data)])))
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def combine(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return mix(out)


def shingle_set(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text)
    if 0 < len(words) < size:
        return combine(words, len(words)) ^ np.uint64(len(words))
    return distinct(combine(words, size))
