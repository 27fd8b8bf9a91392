"""Find benchmark items in documents, also where up to a few characters in a hundred differ.

By the q-gram lemma, a passage that matches an item of m characters with at most
e edits shares at least m + 1 - q(e + 1) of its q-grams with it, all within e
diagonals of one another.  A document's q-grams are looked up in an index of the
benchmark; only stretches dense enough in such q-grams are looked at by item and
overlapping bands of diagonals, and only bands that reach the bound are verified
by a banded alignment.  Letters are compared without case, and any white space
equals a space.

The benchmark is the query set: its items go to the tasks in blocks of bounded
size, and every document is read once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import held, slices, texts_of
from clickflow.session import ship_package

#: Length of the q-grams.
Q = 10

#: Characters of benchmark text sent to the tasks at a time.
BLOCK_CHARS = 8_000_000

_SLOT_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _folded_characters() -> np.ndarray:
    """The lower-case form of each character up to U+FFFF, and a space for white space."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for code in range(1 << 16):
        ch = chr(code)
        low = " " if ch.isspace() else ch.lower()
        if len(low) == 1:
            table[code] = ord(low)
    return table


_FOLDED = _folded_characters()


def folded(text: str) -> np.ndarray:
    """A text's characters as numbers, letters in lower case; positions stay the same."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    if len(codes) and codes.max() > 0xFFFF:
        return np.where(codes <= 0xFFFF, _FOLDED[codes & 0xFFFF], codes)
    return _FOLDED[codes]


def grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each position."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    out = codes[Q - 1:].astype(np.uint64)
    for k in range(1, Q):
        out *= np.uint64(0x100000001B3)
        out += codes[Q - 1 - k:len(codes) - k]
    return out


def align(item: np.ndarray, text: np.ndarray, edits: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``text``, and where that part ends.

    Only diagonals from 0 to ``len(text) - len(item)`` and ``edits`` more on
    either side are worked out, which holds every part within ``edits`` edits.
    """
    width = max(0, len(text) - len(item)) + 2 * edits + 1
    steps = np.arange(width)
    far = len(item) + len(text) + 1
    padded = np.concatenate([np.full(edits, -1, np.int64), text,
                             np.full(width + len(item), -1)])
    # Cell k of row i stands for text position i + k - edits; a match may begin anywhere.
    row = np.where((steps >= edits) & (steps - edits <= len(text)), 0, far)
    for i, ch in enumerate(item.tolist()):
        new = row + (padded[i:i + width] != ch)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        at = i + 1 + steps - edits
        new[(at < 0) | (at > len(text))] = far
        row = np.minimum.accumulate(new - steps) + steps
    best = int(row.argmin())
    return int(row[best]), len(item) + best - edits


@dataclass(frozen=True)
class BenchmarkIndex:
    """A block of benchmark items with its q-grams."""

    items: tuple[tuple[int, str], ...]
    edit_share: float

    @cached_property
    def codes(self) -> list[np.ndarray]:
        return [folded(text) for _, text in self.items]

    @cached_property
    def edits(self) -> np.ndarray:
        """Edits allowed for each item: the share, or as many as leave a q-gram to find."""
        size = np.array([len(c) for c in self.codes])
        return np.maximum(0, np.minimum((size * self.edit_share).astype(int), size // Q - 1))

    @cached_property
    def bounds(self) -> np.ndarray:
        """Shared q-grams that a match of each item has at least."""
        return np.array([len(c) for c in self.codes]) + 1 - Q * (self.edits + 1)

    @cached_property
    def postings(self) -> tuple[np.ndarray, ...]:
        """Distinct q-grams, where the entries of each begin, and the entries' items and offsets."""
        hashes = [grams(c) for c in self.codes]
        every = np.concatenate(hashes)
        item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        offset = np.concatenate([np.arange(len(h)) for h in hashes])
        order = np.argsort(every, kind="stable")
        distinct, first = np.unique(every[order], return_index=True)
        return distinct, np.append(first, len(every)), item[order], offset[order]

    @cached_property
    def classes(self) -> list[tuple[np.ndarray, np.ndarray, int, int]]:
        """For items of like length: which they are, their q-grams, least bound, longest match."""
        distinct, first, item, _ = self.postings
        size = np.array([len(c) for c in self.codes])
        level = np.log2(np.maximum(size, 1)).astype(int)
        gram = np.repeat(np.arange(len(distinct)), np.diff(first))
        out = []
        for k in np.unique(level[size >= Q]):
            own = (level == k) & (size >= Q)
            has = np.zeros(len(distinct), bool)
            has[gram[own[item]]] = True
            out.append((own, has, int(self.bounds[own].min()),
                        int((size + self.edits)[own].max())))
        return out

    @cached_property
    def filter(self) -> np.ndarray:
        found = np.zeros(1 << _SLOT_BITS, bool)
        found[self.slots(self.postings[0])] = True
        return found

    @staticmethod
    def slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes * _MIX >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def candidates(self, codes: np.ndarray) -> np.ndarray:
        """``(item, first diagonal, last diagonal)`` of the bands that reach their item's bound."""
        distinct, first, item, offset = self.postings
        hashes = grams(codes)
        at = np.flatnonzero(self.filter[self.slots(hashes)])
        gram = np.minimum(np.searchsorted(distinct, hashes[at]), len(distinct) - 1)
        same = distinct[gram] == hashes[at]
        at, gram = at[same], gram[same]
        out = [np.empty((0, 3), np.int64)]
        for own, has, bound, longest in self.classes:
            mine = has[gram]
            places, which = at[mine], gram[mine]
            if len(places) < bound:
                continue
            dense = np.flatnonzero(places[bound - 1:] - places[:len(places) - bound + 1] < longest)
            edge = np.zeros(len(places) + 1, np.int64)
            np.add.at(edge, dense, 1)
            np.add.at(edge, dense + bound, -1)
            kept = np.cumsum(edge[:-1]) > 0
            places, which = places[kept], which[kept]
            count = first[which + 1] - first[which]
            entry = np.repeat(first[which] - np.cumsum(count) + count, count) \
                + np.arange(count.sum())
            places, items = np.repeat(places, count), item[entry]
            keep = own[items]
            items, diagonal = items[keep], (places - offset[entry])[keep]
            # Neighbouring bands overlap: each is e + 1 diagonals and the e + 1 after them.
            width = self.edits[items] + 1
            band = diagonal // width
            lowest = len(codes) + 2
            key, shared = np.unique(items * (4 * lowest) + band + lowest, return_counts=True)
            total = shared.copy()
            neighbour = np.flatnonzero(np.diff(key) == 1)
            total[neighbour] += shared[neighbour + 1]
            items, band = key // (4 * lowest), key % (4 * lowest) - lowest
            good = total >= self.bounds[items]
            items, band = items[good], band[good]
            width = self.edits[items] + 1
            out.append(np.column_stack([items, band * width, (band + 2) * width]))
        return np.concatenate(out)

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """``(text, item, end, edits)`` of the best match of every item in every text."""
        codes = [folded(t) for t in texts]
        gap = np.zeros(1, np.uint32)
        joined = np.concatenate([x for c in codes for x in (c, gap)]) if codes else gap
        begins = np.cumsum([0] + [len(c) + 1 for c in codes])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for i, low, high in self.candidates(joined).tolist():
            item, edits = self.codes[i], int(self.edits[i])
            middle = min(max(0, (low + high + len(item)) // 2), len(joined) - 1)
            row = int(np.searchsorted(begins, middle, "right")) - 1
            begin = max(int(begins[row]), low - edits)
            end = min(int(begins[row + 1]) - 1, high + len(item) + edits)
            part = joined[begin:end]
            exact = part.tobytes().find(item.tobytes())
            if exact >= 0 and exact % 4 == 0:
                wrong, stop = 0, exact // 4 + len(item)
            else:
                wrong, stop = align(item, part, edits)
            found = (wrong, begin - int(begins[row]) + stop)
            if wrong <= edits and found < best.get((row, i), (edits + 1, 0)):
                best[row, i] = found
        return [(row, i, stop, wrong) for (row, i), (wrong, stop) in sorted(best.items())]


def benchmark_blocks(benchmark: DataFrame, edit_share: float) -> Iterator[BenchmarkIndex]:
    """The items in blocks of at most about ``BLOCK_CHARS`` characters; at least one item each."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        F.length("text") >= Q).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        if rows:
            yield BenchmarkIndex(tuple(sorted(map(tuple, rows), key=str)), edit_share)


def shared_index(items: tuple, edit_share: float) -> BenchmarkIndex:
    """This process's index of a block, made once."""
    return held(("benchmark", items, edit_share), lambda: BenchmarkIndex(items, edit_share))


def find_leaks(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.06) -> DataFrame:
    """``doc_id``, ``item_id``, ``end`` and ``edits`` for each benchmark item in each document.

    ``end`` is the position after the best match, the first of equals.  An item
    matches with at most ``edit_share`` edits for each of its characters.  Items
    of fewer than ten characters and null items match nothing; neither do null
    and empty texts.  Repeated documents give their rows each.  Other columns
    are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    docs = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    schema = "doc_id long, item_id long, end long, edits int"
    found = spark.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark, edit_share):
        shared = spark.sparkContext.broadcast(block.items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared_index(shared.value, edit_share)
            for batch in slices(batches):
                rows = np.array(index.find(texts_of(batch)), np.int64).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows[:, 0])),
                     pa.array([index.items[i][0] for i in rows[:, 1]], pa.int64()),
                     pa.array(rows[:, 2]), pa.array(rows[:, 3].astype(np.int32))],
                    ["doc_id", "item_id", "end", "edits"])

        found = found.union(docs.mapInArrow(run, schema))
    return found


def drop_leaked(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.06) -> DataFrame:
    """The documents, all columns, in which :func:`find_leaks` finds nothing."""
    ship_package(documents.sparkSession)
    for block in benchmark_blocks(benchmark, edit_share):
        shared = documents.sparkSession.sparkContext.broadcast(block.items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared_index(shared.value, edit_share)
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in index.find(texts_of(batch))]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
