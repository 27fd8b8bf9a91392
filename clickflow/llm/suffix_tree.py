"""Suffix trees of integer sequences, and the periodic runs found with them.

Ukkonen's algorithm builds the tree of a sequence in one pass.  An Euler tour of
the tree, with a table of range minima over it, then tells in constant time how far
two suffixes agree: as far as their lowest common ancestor is deep.

A run is a longest stretch in which elements ``period`` places apart are equal.
The first full period of a run holds a Lyndon word (smaller than its own proper
suffixes) in the order of the elements or in the opposite one, and it is the longest
such word that starts there.  So a candidate for each place and order, extended in
both directions, gives every run.
"""

from __future__ import annotations

import numpy as np


def suffix_tree(symbols: list[int], kinds: int) -> tuple[dict, list, list, list]:
    """The suffix tree of ``symbols``, which lie in ``1..kinds-1``; a 0 is added as their end.

    Returns the edges, which map ``node * kinds + first symbol`` to the node below (node 0
    is the root), and for each node where the edge to it starts and ends in ``symbols``
    and the suffix that it stands for, -1 for inner nodes.
    """
    s = [*symbols, 0]
    n = len(s)
    edges: dict[int, int] = {}
    start, end, link, suffix = [0], [0], [0], [-1]
    node = length = edge = 0
    first = 0  # the longest suffix that has no leaf yet
    for i, c in enumerate(s):
        fresh = 0
        while first <= i:
            key = node * kinds + (s[edge] if length else c)
            below = edges.get(key)
            if below is None:
                edges[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                suffix.append(first)
                if fresh:
                    link[fresh] = node
                    fresh = 0
            else:
                at = start[below]
                if length:
                    span = end[below] - at
                    if length >= span:
                        node = below
                        edge += span
                        length -= span
                        continue
                if s[at + length] == c:
                    if fresh:
                        link[fresh] = node
                    if not length:
                        edge = i
                    length += 1
                    break
                middle = len(start)
                edges[key] = middle
                edges[middle * kinds + s[at + length]] = below
                edges[middle * kinds + c] = middle + 1
                start += (at, i)
                end += (at + length, n)
                link += (0, 0)
                suffix += (-1, first)
                start[below] = at + length
                if fresh:
                    link[fresh] = middle
                fresh = middle
            first += 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge += 1
    return edges, start, end, suffix


class CommonPrefixes:
    """How far suffixes of a sequence agree, in constant time for each pair."""

    def __init__(self, symbols: np.ndarray):
        kinds = int(symbols.max(initial=0)) + 1
        edges, start, end, suffix = suffix_tree(symbols.tolist(), kinds)
        keys = np.fromiter(edges, np.int64, len(edges))
        nodes = np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(keys)
        keys, children = keys[order] // kinds, nodes[order].tolist()
        bounds = np.searchsorted(keys, np.arange(len(start) + 1)).tolist()
        spans = (np.array(end) - np.array(start)).tolist()
        # The tour's depths: of each leaf, and of the node between it and the next one.
        leaves, depths = [], []
        stack = [(0, bounds[0], bounds[1])]
        while stack:
            depth, at, stop = stack.pop()
            while at < stop:
                child = children[at]
                at += 1
                if suffix[child] >= 0:
                    leaves.append(suffix[child])
                    depths.append(depth)
                else:
                    stack.append((depth, at, stop))
                    depth += spans[child]
                    at, stop = bounds[child], bounds[child + 1]
            if stack:
                depths[-1] = stack[-1][0]
        #: Place of each suffix in sorted order; the last one is the empty suffix.
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self._minima = [np.array(depths, np.int32)]
        width = 1
        while 2 * width < len(depths):
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the common prefixes of the suffixes ``a`` and ``b``, which must differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            table = self._minima[k]
            out[own] = np.minimum(table[low[own]], table[high[own] - (1 << int(k))])
        return out


def next_smaller(ranks: list[int]) -> list[int]:
    """For each place the next one with a smaller rank, or the end."""
    out = [len(ranks)] * len(ranks)
    waiting: list[int] = []
    for i, r in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > r:
            out[waiting.pop()] = i
        waiting.append(i)
    return out


def periodic_runs(symbols: np.ndarray, least_periods: int = 2,
                  least_length: int = 2) -> np.ndarray:
    """``start, length, period`` of all runs of ``symbols``, by start, then period.

    Only runs of at least ``least_periods`` periods (2 or more) and ``least_length``
    elements count.
    """
    n = len(symbols)
    none = np.empty((0, 3), np.int64)
    if n < max(2, least_length):
        return none
    ids = np.unique(symbols, return_inverse=True)[1] + 1
    ahead = CommonPrefixes(ids)
    ranks = ahead.rank[:n]
    ends = [next_smaller(r.tolist()) for r in (ranks, -ranks)]
    at = np.tile(np.arange(n), 2)
    period = np.concatenate(ends) - at
    # The first root of a run starts less than a period after it.
    possible = at + (least_periods - 1) * period <= n
    at, period = at[possible], period[possible]
    right = ahead(at, at + period)
    long = right > (least_periods - 2) * period
    at, period, right = at[long], period[long], right[long]
    if not len(at):
        return none
    back = CommonPrefixes(ids[::-1])
    left = back(n - at, n - at - period)
    length = left + period + right
    own = (length >= least_periods * period) & (length >= least_length)
    found = np.stack([at - left, period, length], axis=1)[own]
    return np.unique(found, axis=0)[:, [0, 2, 1]] if len(found) else none
