"""Counted word n-grams in a trie whose pointers are Elias-Fano coded.

A context has one label per word seen after it. Labels lie in order of their
context, and the monotone numbers at which each context's labels begin are a row of bits: a one
per label and a zero after each context's last.
"""

from __future__ import annotations

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ZEROS = (8 - _BITS.sum(axis=1)).astype(np.uint8)
# The places of each byte's zeros, in order: a stable sort puts zeros first.
_ZERO_AT = np.argsort(_BITS, axis=1, kind="stable").astype(np.uint8)


class Pointers:
    """Where each parent's children begin, found by selecting zeros in a row of bits."""

    @staticmethod
    def pack(children: np.ndarray) -> dict[str, np.ndarray]:
        bits = np.ones(int(children.sum()) + len(children), np.uint8)
        bits[np.cumsum(children + 1) - 1] = 0
        bits = np.append(bits, np.zeros(-len(bits) % 64, np.uint8))
        packed = np.packbits(bits, bitorder="little")
        zeros = _ZEROS[packed].reshape(-1, 8).sum(axis=1)
        return {"bits": packed, "before": (np.cumsum(zeros) - zeros).astype(np.uint32)}

    def __init__(self, bits: np.ndarray, before: np.ndarray):
        self.words, self.before = bits.reshape(-1, 8), before

    def begin(self, parent: np.ndarray) -> np.ndarray:
        """The first child of each parent: the ones before the zero that ends the parent before it."""
        k = np.maximum(parent - 1, 0)
        word = np.searchsorted(self.before, k, side="right") - 1
        left = k - self.before[word]
        zeros = np.cumsum(_ZEROS[self.words[word]], axis=1, dtype=np.int64)
        byte = (zeros <= left[:, None]).sum(axis=1)
        rows = np.arange(len(k))
        left = left - np.where(byte > 0, zeros[rows, byte - 1], 0)
        place = word * 64 + byte * 8 + _ZERO_AT[self.words[word, byte], left]
        return np.where(parent > 0, place - k, 0)


class Trie:
    """All n-grams of some contexts, from hashed contexts, labels of the words after them, and counts; repeated ones are added up.

    ``at`` is the n-gram of each given entry. By Witten and Bell, a context that was
    seen ``c`` times before ``k`` different words leaves ``k / (c + k)`` to words not seen after it.
    """

    def __init__(self, context: np.ndarray, label: np.ndarray, times: np.ndarray):
        order = np.lexsort((label, context))
        context, label = context[order], label[order]
        head = np.ones(len(order), bool)
        head[1:] = context[1:] != context[:-1]
        new = head.copy()
        new[1:] |= label[1:] != label[:-1]
        self.at = np.empty(len(order), np.int64)
        self.at[order] = np.cumsum(new) - 1
        counts = np.bincount(self.at, weights=times)
        parent = np.cumsum(head[new]) - 1
        self.contexts, self.labels = context[head], label[new]
        kinds, total = np.bincount(parent), np.bincount(parent, weights=counts)
        self.pointers = Pointers(**Pointers.pack(kinds))
        self.log_p = np.log10(counts / (total + kinds)[parent])
        self.log_back = np.log10(kinds / (total + kinds))

    def score(self, context: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each n-gram was seen, and its log10 probability or else what its context leaves to shorter ones."""
        if not len(self.contexts):
            return np.zeros(len(context), bool), np.zeros(len(context))
        parent = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        known = self.contexts[parent] == context
        lo, end = self.pointers.begin(parent), self.pointers.begin(parent + 1)
        hi, last = end.copy(), len(self.labels) - 1
        while (open_ := lo < hi).any():
            middle = (lo + hi) >> 1
            less = self.labels[np.minimum(middle, last)] < label
            lo, hi = np.where(open_ & less, middle + 1, lo), np.where(open_ & ~less, middle, hi)
        found = np.minimum(lo, last)
        seen = known & (lo < end) & (self.labels[found] == label)
        return seen, np.where(seen, self.log_p[found], np.where(known, self.log_back[parent], 0.0))
