"""Suffix trees of number sequences, and common prefixes of any two suffixes in constant time."""

from __future__ import annotations

import numpy as np


def _grow(symbols: list[int]) -> tuple[list[int], list[int], list[dict | None]]:
    """Ukkonen's tree of a sequence whose last symbol occurs only once: edge starts, edge ends and children of each node.

    A leaf has no children. Leaves are made in the order of the suffixes that they end.
    """
    n = len(symbols)
    starts, ends, links, children = [0], [0], [0], [{}]
    node = edge = depth = waiting = 0
    for at, symbol in enumerate(symbols):
        waiting += 1
        inner = 0
        while waiting:
            if not depth:
                edge = at
            below = children[node]
            child = below.get(symbols[edge])
            if child is None:
                below[symbols[edge]] = len(starts)
                if inner:
                    links[inner] = node
                    inner = 0
            else:
                start = starts[child]
                span = ends[child] - start
                if depth >= span:
                    edge, depth, node = edge + span, depth - span, child
                    continue
                middle = start + depth
                if symbols[middle] == symbol:
                    depth += 1
                    if inner:
                        links[inner] = node
                    break
                fork = len(starts)
                starts.append(start)
                ends.append(middle)
                links.append(0)
                children.append({symbols[middle]: child, symbol: fork + 1})
                below[symbols[start]] = fork
                starts[child] = middle
                if inner:
                    links[inner] = fork
                inner = fork
            starts.append(at)
            ends.append(n)
            links.append(0)
            children.append(None)
            waiting -= 1
            if node:
                node = links[node]
            elif depth:
                depth -= 1
                edge = at - waiting + 1
    return starts, ends, children


class SuffixTree:
    """The suffixes of a sequence of numbers from 0 on; the end of the sequence sorts before every number.

    ``rank`` holds the place of each suffix, the empty one included, in sorted order.
    """

    def __init__(self, symbols: list[int]):
        starts, ends, children = _grow([*symbols, -1])
        suffix_of, count = {}, 0
        for node, below in enumerate(children):
            if below is None:
                suffix_of[node] = count
                count += 1
        # An Euler tour in sorted order. Between two leaves it climbs to their lowest common ancestor, the shallowest node on the way.
        order, shallowest, low, tour = [], [], 0, [(0, 0)]
        while tour:
            node, above = tour.pop()
            low = min(low, above)
            below = children[node]
            if below is None:
                order.append(suffix_of[node])
                shallowest.append(low)
                low = count
            else:
                depth = above + ends[node] - starts[node]
                tour.extend([(below[s], depth) for s in sorted(below, reverse=True)])
        self.rank = np.empty(count, np.int64)
        self.rank[order] = np.arange(count)
        self._least = [np.array(shallowest, np.int32)]
        while 2 << len(self._least) - 1 <= count:
            last, step = self._least[-1], 1 << len(self._least) - 1
            self._least.append(np.minimum(last[:-step], last[step:]))

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from ``a`` and from ``b`` on share, for pairs of different places."""
        left, right = self.rank[a], self.rank[b]
        left, right = np.minimum(left, right) + 1, np.maximum(left, right) + 1
        level = np.frexp((right - left).astype(np.float64))[1] - 1
        out = np.empty(len(left), np.int64)
        for k in np.unique(level):
            here = np.flatnonzero(level == k)
            out[here] = np.minimum(self._least[k][left[here]], self._least[k][right[here] - (1 << int(k))])
        return out
