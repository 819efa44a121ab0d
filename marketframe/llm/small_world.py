"""Hierarchical navigable small-world graphs over unit vectors, built and searched for many vectors at once."""

from __future__ import annotations

import pickle

import numpy as np

from marketframe.llm.words import distinct

DEGREE = 16
BUILD_BEAM = 48
BATCH = 512


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` most similar nodes found from the entries for each query, best first, and their similarities.

    Every step visits the unseen neighbours of each query's best open nodes,
    until no open node is left among its best.
    """
    n, rows = len(links), len(queries)
    ids, near = np.full((rows, beam), -1, np.int64), np.full((rows, beam), -np.inf, np.float32)
    open_ = np.zeros((rows, beam), bool)
    seen = np.zeros((rows, n), bool)
    at, node = np.repeat(np.arange(rows), entries.shape[1]), entries.reshape(-1)
    at, node = at[node >= 0], node[node >= 0]
    while len(at):
        fresh = ~seen[at, node]
        key = distinct(at[fresh] * n + node[fresh])
        at, node = key // n, key % n
        if not len(at):
            new_rows = np.zeros(0, np.int64)
        else:
            seen[at, node] = True
            found = np.einsum("ij,ij->i", queries[at], vectors[node])
            new_rows, first, size = np.unique(at, return_index=True, return_counts=True)
            place = np.arange(len(at)) - np.repeat(first, size)
            line = np.repeat(np.arange(len(new_rows)), size)
            more_ids = np.full((len(new_rows), size.max()), -1, np.int64)
            more_near = np.full(more_ids.shape, -np.inf, np.float32)
            more_ids[line, place], more_near[line, place] = node, found
            both_ids, both_near = np.hstack((ids[new_rows], more_ids)), np.hstack((near[new_rows], more_near))
            both_open = np.hstack((open_[new_rows], more_ids >= 0))
            best = np.argsort(-both_near, axis=1, kind="stable")[:, :beam]
            ids[new_rows], near[new_rows], open_[new_rows] = (np.take_along_axis(x, best, 1) for x in (both_ids, both_near, both_open))
        chosen = open_ & (np.cumsum(open_, axis=1) <= max(4, beam // 8))
        at, column = np.nonzero(chosen)
        open_[at, column] = False
        around = links[ids[at, column]]
        at, node = np.repeat(at, around.shape[1]), around.reshape(-1)
        at, node = at[node >= 0], node[node >= 0]
    return ids, near


def _spread(vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` links per node: candidates closer to it than to any link chosen before, then the next closest."""
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    among = vectors[np.maximum(ids, 0)]
    among = among @ among.transpose(0, 2, 1)
    valid = (ids >= 0) & (ids != own[:, None])
    valid[:, 1:] &= ids[:, 1:] != ids[:, :-1]
    kept = np.zeros(ids.shape, bool)
    for j in range(ids.shape[1]):
        blocked = (kept & (among[:, j] > near[:, j, None])).any(axis=1)
        kept[:, j] = valid[:, j] & ~blocked & (kept.sum(axis=1) < degree)
    rank = np.where(kept, 0, np.where(valid, 1, 2)) * ids.shape[1] + np.arange(ids.shape[1])
    best = np.argsort(rank, axis=1)[:, :degree]
    out = np.where(np.take_along_axis(valid, best, 1), np.take_along_axis(ids, best, 1), -1)
    return np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=-1)


def _similar(vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.where(ids >= 0, np.einsum("ij,ikj->ik", vectors[rows], vectors[np.maximum(ids, 0)]), -np.inf)


def _layer(vectors: np.ndarray, degree: int, entry) -> np.ndarray:
    """Links among all ``vectors``, added in batches that are never larger than what is already linked."""
    n = len(vectors)
    links = np.full((n, degree), -1, np.int64)
    done = 0
    while done < n:
        new = np.arange(done, min(n, done + max(64, min(done, BATCH))))
        inside = vectors[new] @ vectors[new].T
        top = np.argsort(-inside, axis=1, kind="stable")[:, :BUILD_BEAM // 2 + 1]
        ids, near = new[top], np.take_along_axis(inside, top, 1)
        if done:
            found = search(vectors[:done], links[:done], vectors[new], entry(new, done), BUILD_BEAM)
            ids, near = np.hstack((ids, found[0])), np.hstack((near, found[1]))
        links[new] = _spread(vectors, new, ids, near, degree)
        source, target = np.repeat(new, degree), links[new].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        changed, first, size = np.unique(target, return_index=True, return_counts=True)
        for part in range(0, len(changed), 2048):
            rows, begin, count = changed[part:part + 2048], first[part:part + 2048], np.minimum(size[part:part + 2048], 2 * degree)
            back = np.full((len(rows), count.max()), -1, np.int64)
            line = np.repeat(np.arange(len(rows)), count)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            back[line, place] = source[np.repeat(begin, count) + place]
            ids = np.hstack((links[rows], back))
            links[rows] = _spread(vectors, rows, ids, _similar(vectors, rows, ids), degree)
        done = int(new[-1]) + 1
    return links


class SmallWorld:
    """A graph of layers; each holds the first nodes of the one below, which are linked more widely."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * DEGREE:
            sizes.append(sizes[-1] // DEGREE)
        self.layers: list[np.ndarray] = []
        for i, size in enumerate(reversed(sizes)):
            self.layers.append(_layer(self.vectors[:size], 2 * DEGREE if i == len(sizes) - 1 else DEGREE, self._entries))

    def _entries(self, rows: np.ndarray, done: int) -> np.ndarray:
        """Nodes to start from in the layer under construction."""
        found = self.descend(self.vectors[rows])
        return np.where(found < done, found, 0)

    def descend(self, queries: np.ndarray, layers: int | None = None) -> np.ndarray:
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:layers]:
            entry = search(self.vectors[:len(links)], links, queries, entry, 8)[0]
        return entry

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        return search(self.vectors, self.layers[-1], queries, self.descend(queries, -1), min(beam, len(self.vectors)))

    def to_bytes(self) -> bytes:
        """The layers without the vectors."""
        return pickle.dumps([links.astype(np.int32) for links in self.layers])

    @classmethod
    def from_bytes(cls, data: bytes, vectors: np.ndarray) -> SmallWorld:
        graph = cls.__new__(cls)
        graph.vectors, graph.layers = np.ascontiguousarray(vectors, np.float32), pickle.loads(data)
        return graph
