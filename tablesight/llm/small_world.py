"""Hierarchical navigable small-world graphs as flat neighbour arrays, built and searched with numpy.

Every vector is in the lowest layer and, with a chance falling by a fixed factor
per layer, in those above. A search walks from the sparse top layer down; in
each layer it keeps a beam of the nearest vectors seen and expands them until
none is left. Many queries advance together, so each step is a few array
operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Neighbours of a vector in a layer, beam while building, and how much sparser each layer is.
WIDTH = 32
BUILD_BEAM = 80
SPARSER = 24
# Queries that advance together.
TOGETHER = 256


class Layer(NamedTuple):
    members: np.ndarray  # positions of the layer's vectors in the whole graph
    links: np.ndarray  # neighbours of each, as places in the layer; -1 for none


class Graph(NamedTuple):
    vectors: np.ndarray
    layers: list[Layer]  # lowest first


def _beam(vectors: np.ndarray, norms: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` nearest vectors found for each query, nearest first, and their distances less the query's own norm."""
    count, n = len(queries), len(vectors)
    seen = np.zeros((count, n + 1), bool)
    ids = np.full((count, size), n)
    far = np.full((count, size), np.inf, np.float32)
    opened = np.zeros((count, size), bool)

    def distances(who: np.ndarray, which: np.ndarray) -> np.ndarray:
        at = np.minimum(which, n - 1)
        return np.where(which < n, norms[at] - 2 * np.matmul(vectors[at], queries[who][:, :, None])[..., 0], np.inf).astype(np.float32)

    def merge(who: np.ndarray, new: np.ndarray) -> None:
        seen[who[:, None], new] = True
        every = np.concatenate([ids[who], new], 1)
        apart = np.concatenate([far[who], distances(who, new)], 1)
        done = np.concatenate([opened[who], np.zeros(new.shape, bool)], 1)
        best = np.argpartition(apart, size - 1, 1)[:, :size]
        ids[who], far[who], opened[who] = (np.take_along_axis(x, best, 1) for x in (every, apart, done))

    live = np.arange(count)
    merge(live, entries)
    while len(live):
        waiting = np.where(opened[live], np.inf, far[live])
        pick = np.argpartition(waiting, min(4, size) - 1, 1)[:, : min(4, size)]
        ready = np.isfinite(np.take_along_axis(waiting, pick, 1))
        some = ready.any(1)
        live, pick, ready = live[some], pick[some], ready[some]
        if not len(live):
            break
        opened[live[:, None], pick] |= ready
        near = links[np.minimum(ids[live[:, None], pick], n - 1)]
        near = np.where(ready[:, :, None] & (near >= 0), near, n).reshape(len(live), -1)
        near[seen[live[:, None], near]] = n
        near.sort(1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        new = (near < n).sum(1).max()
        if new:
            near.sort(1)
            merge(live, near[:, :new])
    order = np.argsort(far, 1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)


def _spread(vectors: np.ndarray, norms: np.ndarray, near: np.ndarray, apart: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` of each row's candidates (nearest first): those nearer to the vector than to any chosen before, then the rest."""
    n, out = len(vectors), np.full((len(near), width), -1, np.int32)
    for a in range(0, len(near), TOGETHER):
        ids, far = near[a : a + TOGETHER], apart[a : a + TOGETHER]
        x = vectors[np.minimum(ids, n - 1)]
        length = norms[np.minimum(ids, n - 1)]
        between = length[:, :, None] + length[:, None, :] - 2 * np.matmul(x, x.transpose(0, 2, 1))
        kept = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            kept[:, j] = (ids[:, j] < n) & ~(kept[:, :j] & (between[:, j, :j] < far[:, j, None])).any(1)
        rank = np.argsort(np.where(ids < n, ~kept, 2), 1, kind="stable")[:, :width]
        chosen = np.take_along_axis(ids, rank, 1)
        out[a : a + TOGETHER, : chosen.shape[1]] = np.where(chosen < n, chosen, -1)
    return out


def _reach_all(links: np.ndarray) -> None:
    """Give every vector that none links to a place among the links of one of its own neighbours."""
    known = np.bincount(links[links >= 0], minlength=len(links))
    for v in np.flatnonzero(known == 0):
        for u in links[v][links[v] >= 0]:
            row = links[u]
            spare = np.flatnonzero((row < 0) | (known[row] > 1))
            if len(spare):
                known[row[spare[-1]]] -= row[spare[-1]] >= 0
                row[spare[-1]] = v
                known[v] = 1
                break


def _layer(vectors: np.ndarray) -> np.ndarray:
    """Neighbour array of one layer; vectors join in growing groups, linked both ways."""
    n = len(vectors)
    norms = (vectors * vectors).sum(1)
    links = np.full((n, WIDTH), -1, np.int32)
    size = min(n, 512)

    def near_all(who: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        apart = norms[who][:, None] + norms[:count] - 2 * vectors[who] @ vectors[:count].T
        apart[np.arange(len(who)), who] = np.inf
        order = np.argsort(apart, 1)[:, :BUILD_BEAM]
        apart = np.take_along_axis(apart, order, 1)
        return np.where(np.isfinite(apart), order, n), apart

    links[:size] = _spread(vectors, norms, *near_all(np.arange(size), size), WIDTH)
    while size < n:
        new = np.arange(size, min(n, size + max(128, size // 6)))
        entries = np.tile(np.arange(0, size, max(1, size // 16))[:16], (len(new), 1))
        found = [_beam(vectors[:size], norms[:size], links[:size], vectors[new[a : a + TOGETHER]], entries[a : a + TOGETHER], BUILD_BEAM) for a in range(0, len(new), TOGETHER)]
        near, apart = (np.concatenate(x) for x in zip(*found))
        near = np.where(near < size, near, n)
        links[new] = _spread(vectors, norms, near, apart + norms[new][:, None], WIDTH)
        # Links back: each reached vector chooses anew among its neighbours and the nearest newcomers.
        source, target = np.repeat(new, WIDTH), links[new].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        length = norms[source] + norms[target] - 2 * np.einsum("ij,ij->i", vectors[source], vectors[target])
        order = np.lexsort((length, target))
        source, target = source[order], target[order]
        reached, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        near = np.full((len(reached), 2 * WIDTH), n)
        near[:, :WIDTH] = np.where(links[reached] >= 0, links[reached], n)
        fits = rank < WIDTH
        near[np.searchsorted(reached, target[fits]), WIDTH + rank[fits]] = source[fits]
        for a in range(0, len(reached), 4 * TOGETHER):
            part, at = near[a : a + 4 * TOGETHER], reached[a : a + 4 * TOGETHER]
            held = np.minimum(part, n - 1)
            apart = norms[at][:, None] + norms[held] - 2 * np.matmul(vectors[held], vectors[at][:, :, None])[..., 0]
            apart[part == n] = np.inf
            order = np.argsort(apart, 1)
            links[at] = _spread(vectors, norms, np.take_along_axis(part, order, 1), np.take_along_axis(apart, order, 1), WIDTH)
        size = int(new[-1]) + 1
        _reach_all(links[:size])
    return links


def build(vectors: np.ndarray, seed: int = 7) -> Graph:
    """Graph over the rows of ``vectors``; equal input gives an equal graph."""
    vectors = np.ascontiguousarray(vectors, np.float32)
    height = np.random.default_rng(seed).geometric(1 - 1 / SPARSER, len(vectors))
    layers = []
    for level in range(1, int(height.max(initial=1)) + 1):
        members = np.flatnonzero(height >= level)
        layers.append(Layer(members.astype(np.int32), _layer(vectors[members])))
    return Graph(vectors, layers)


def search(graph: Graph, queries: np.ndarray, beam: int) -> np.ndarray:
    """Positions of the ``beam`` nearest vectors found for each query, nearest first; the number of vectors stands for none."""
    n = len(graph.vectors)
    out = np.full((len(queries), beam), n)
    for a in range(0, len(queries), TOGETHER):
        part = np.ascontiguousarray(queries[a : a + TOGETHER], np.float32)
        start = np.tile(graph.layers[-1].members[:8], (len(part), 1)).astype(np.int64)
        for level in reversed(range(len(graph.layers))):
            members, links = graph.layers[level]
            vectors = graph.vectors[members] if level else graph.vectors
            entries = np.searchsorted(members, np.minimum(start, members[-1]))
            entries = np.where(start < n, entries, len(members))
            found, _ = _beam(vectors, (vectors * vectors).sum(1), links, part, entries, beam if not level else 16)
            start = np.where(found < len(members), members[np.minimum(found, len(members) - 1)], n)
        out[a : a + TOGETHER] = start
    return out
