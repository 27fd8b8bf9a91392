"""Work on whole texts by their distinct words, with a bounded memory of words seen before.

Natural text repeats its words, so a function of a word is worth remembering.
``Remembered`` keeps the function's results for frequent words; ``slices`` cuts
Arrow batches so that a few very long texts, or many short ones, never meet in
memory at once.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Longer words are worked out again each time instead of being remembered.
LONGEST_REMEMBERED = 64

_HELD: dict = {}


def held(key, make: Callable[[], object]):
    """A large helper that this worker process keeps for later tasks.

    Only the last one is kept, so the jobs of a pipeline, which share their
    workers, never hold each other's tables.
    """
    if key not in _HELD:
        release_held()
        _HELD[key] = make()
    return _HELD[key]


def release_held() -> None:
    """Give back the memory of the kept helper; tasks that need none call this first."""
    if _HELD:
        _HELD.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


class Remembered:
    """A function from lists of distinct words to a byte string for each, with a memory.

    The first ``capacity`` words, which hold the frequent ones, are remembered;
    later ones are worked out again in each call.
    """

    def __init__(self, compute: Callable[[list[str]], list[bytes]], capacity: int):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        found = list(map(self._known.get, words))
        missing = [i for i, f in enumerate(found) if f is None]
        if missing:
            new = [words[i] for i in missing]
            made = self._compute(new)
            for i, value in zip(missing, made):
                found[i] = value
            room = self._capacity - len(self._known)
            if room > 0:
                self._known.update((w, v) for w, v in zip(new[:room], made)
                                   if len(w) <= LONGEST_REMEMBERED)
        return found


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in pieces of at most about ``most_bytes`` of text.

    ``column`` holds texts or lists of 64-bit integers.  A longer single row is a piece of
    its own; empty batches give nothing.
    """
    for batch in batches:
        values = batch.column(column)
        sizes = (pc.multiply(pc.list_value_length(values), 8) if pa.types.is_list(values.type)
                 else pc.binary_length(values))
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes + 64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch as strings; a null is an empty text."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def byte_set(members: bytes) -> np.ndarray:
    """Which of the 256 bytes are in ``members``."""
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


def marked(raw: bytes, members: np.ndarray) -> np.ndarray:
    """Marks the bytes of ``raw`` that are in a set."""
    return np.frombuffer(raw.translate(members.tobytes()), bool)


#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = byte_set(b" \t\n\x0b\x0c\r")


class SplitWords:
    """The words of UTF-8 text between bytes of a set, found without a loop over them.

    ``start`` and ``end`` are their places in ``raw``; ``which`` points to each word
    among the distinct ones in ``words``.
    """

    def __init__(self, raw: bytes, between: np.ndarray):
        gap = marked(raw, between)
        edge = np.flatnonzero(np.diff(gap, prepend=True, append=True))
        self.start, self.end = edge[::2], edge[1::2]
        offsets = np.zeros(len(self.start) + 1, np.int32)
        np.cumsum(self.end - self.start, out=offsets[1:])
        found = pa.Array.from_buffers(
            pa.binary(), len(self.start),
            [None, pa.py_buffer(offsets), pa.py_buffer(np.frombuffer(raw, np.uint8)[~gap])]
        ).dictionary_encode()
        self.which = found.indices.to_numpy()
        self.words = found.dictionary
