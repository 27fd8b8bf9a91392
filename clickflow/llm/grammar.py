"""Compress id sequences by a grammar of frequent pairs, and read any part back.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new symbol,
again and again.  Here each round replaces every pair that is more frequent than
the pairs it overlaps, so a few rounds over arrays do the work of thousands of
single replacements, and later rounds look only at places where a frequent pair
can still be.  A rule's symbol is ``first_rule`` plus its number, and its
expansion length is kept, so a position in the original sequence is found
without expanding what lies before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SYMBOL = np.dtype("<u4")

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence: its symbols, and the two symbols and length of each rule."""

    first_rule: int
    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray

    def sizes(self, symbols: np.ndarray | None = None) -> np.ndarray:
        """Ids that each of ``symbols`` stands for; of the whole sequence by default."""
        symbols = self.symbols if symbols is None else symbols
        out = np.ones(len(symbols), np.int64)
        rules = np.flatnonzero(symbols >= self.first_rule)
        out[rules] = self.lengths[symbols[rules] - self.first_rule]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        ends = np.cumsum(self.sizes(symbols))
        out = np.empty(ends[-1] if len(ends) else 0, SYMBOL)
        at = np.concatenate([[0], ends[:-1]])[:len(ends)]
        out[at] = symbols
        at = at[symbols >= self.first_rule]
        while len(at):  # each rule leaves its first symbol in its place, and the second behind that
            number = out[at] - self.first_rule
            first, second = self.left[number], self.right[number]
            behind = at + self.sizes(first)
            out[at], out[behind] = first, second
            at = np.concatenate([at[first >= self.first_rule], behind[second >= self.first_rule]])
        return out

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the original sequence; only their symbols are expanded."""
        ends = np.cumsum(self.sizes())
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.empty(0, SYMBOL)
        first = int(np.searchsorted(ends, start, "right"))
        last = int(np.searchsorted(ends, stop, "left"))
        before = int(ends[first - 1]) if first else 0
        return self.expand(self.symbols[first:last + 1])[start - before:stop - before]


def _numbered(pairs: np.ndarray, least_uses: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for the pair at each place, and the pair of each number.

    A pair's number is its hash slot.  Other pairs of the same slot get numbers
    beyond the slots, unless the whole slot has fewer than ``least_uses`` places.
    """
    bits = min(20, len(pairs).bit_length() + 1)
    which = (pairs * _MIX >> np.uint64(64 - bits)).astype(np.int64)
    known = np.zeros(1 << bits, np.uint64)
    known[which] = pairs
    other = np.flatnonzero(known[which] != pairs)
    if len(other):
        other = other[np.bincount(which)[which[other]] >= least_uses]
        more = pa.array(pairs[other]).dictionary_encode()
        which[other] = len(known) + more.indices.to_numpy()
        known = np.concatenate([known, more.dictionary.to_numpy()])
    return which, known


def _odd_places(repeats: np.ndarray) -> np.ndarray:
    """Every second place of each stretch; ``repeats`` marks, from the second on, places that go
    on with one."""
    inside = np.flatnonzero(repeats) + 1
    step = np.arange(len(inside))
    begins = np.diff(inside, prepend=-1) > 1
    return inside[(step - np.maximum.accumulate(np.where(begins, step, 0))) % 2 == 0]


def _ranks(known: np.ndarray, uses: np.ndarray, least_uses: int) -> np.ndarray:
    """A rank of its own for each pair with enough uses, more uses first in rank; 0 for others.

    Pairs with equal uses are ranked by hash.  In text order, a long passage that
    occurs several times would get only one of its pairs replaced in each round.
    """
    rank = np.zeros(len(known), np.int32)
    enough = np.flatnonzero(uses >= least_uses)
    rank[enough[np.lexsort((known[enough] * _MIX, uses[enough]))]] = \
        np.arange(1, len(enough) + 1, dtype=np.int32)
    return rank


def compress(ids: np.ndarray, least_uses: int = 4) -> Grammar:
    """The grammar of an id sequence.

    A pair gets a rule if a round uses it at least ``least_uses`` times, and the
    rounds end when no pair is left that can be used so often.  A pair that is
    too rare stays so, and new pairs arise only beside a replaced one.  So a
    round looks only at the places ``live``: those of pairs frequent in the
    last round, and those beside its replacements.
    """
    symbols = ids.astype(SYMBOL)
    n = len(symbols)
    first = int(symbols.max(initial=0)) + 1
    left, right = [np.empty(0, SYMBOL)], [np.empty(0, SYMBOL)]
    lengths = np.ones(first, np.int64)
    # Replaced symbols stay where they are; each other one knows its neighbours' places.
    after = np.arange(1, n + 1, dtype=np.int32)
    before = np.arange(-1, n, dtype=np.int32)
    gone = np.zeros(n, bool)
    live = np.arange(n - 1, dtype=np.int32)
    while len(live):
        ahead = after[live]
        pairs = symbols[live].astype(np.uint64)
        pairs <<= np.uint64(32)
        pairs |= symbols[ahead]
        which, known = _numbered(pairs, least_uses)
        joined = ahead[:-1] == live[1:]
        odd = _odd_places(joined & (which[1:] == which[:-1]))
        uses = np.bincount(which, minlength=len(known))
        uses -= np.bincount(which[odd], minlength=len(known))
        rank = _ranks(known, uses, least_uses)[which]
        frequent = rank > 0
        # A pair is replaced where it outranks the pairs that it overlaps.
        best = frequent.copy()
        best[odd] = False
        best[1:] &= ~joined | (rank[1:] >= rank[:-1])
        best[:-1] &= ~joined | (rank[:-1] >= rank[1:])
        at, pair = live[best], which[best]
        chosen = np.bincount(pair, minlength=len(known)) >= least_uses
        if not chosen.any():
            break
        kept = chosen[pair]
        at, rule = at[kept], (np.cumsum(chosen) - 1)[pair[kept]]
        a, b = (known[chosen] >> np.uint64(32)).astype(SYMBOL), known[chosen].astype(SYMBOL)
        left.append(a)
        right.append(b)
        second = after[at]
        symbols[at] = len(lengths) + rule
        lengths = np.concatenate([lengths, lengths[a] + lengths[b]])
        gone[second] = True
        behind = after[second]
        after[at] = behind
        before[behind] = at
        beside = before[at]
        look = np.zeros(n, bool)
        look[live[frequent]] = look[beside[beside >= 0]] = True
        look[second] = look[before[n]] = False  # the last symbol has no pair
        live = np.flatnonzero(look).astype(np.int32)
    return Grammar(first, symbols[~gone], np.concatenate(left), np.concatenate(right),
                   lengths[first:])
