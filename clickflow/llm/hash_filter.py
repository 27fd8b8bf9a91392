"""A set of 64-bit hashes in bounded memory, to leave out most of what isn't in a table.

It may also hold hashes that nobody put in, but never misses one that was.  So it can
go to every task instead of a table that grows with the data: rows that it lets
through are counted or joined exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most bits of a filter: 64 MB.  Fuller filters let more through.
MOST_BITS = 1 << 29

#: Bits in each part that Spark's bitmap functions make.
PART_BITS = 1 << 15


class HashFilter:
    """Tells which hashes may be in a table."""

    def __init__(self, parts: list[tuple[int, bytes]], size: int):
        self._mask = size - 1
        self._bytes = np.zeros(size // 8, np.uint8)
        for number, bits in parts:
            start = (number - 1) * PART_BITS // 8
            self._bytes[start:start + len(bits)] = np.frombuffer(bits, np.uint8)

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> HashFilter:
        """Holds all values of ``column``, a bigint, of a stored table."""
        size = min(MOST_BITS, max(PART_BITS, 1 << (16 * rows.count()).bit_length()))
        place = F.pmod(F.col(column), F.lit(size)) + 1
        parts = (rows.groupBy(F.bitmap_bucket_number(place).alias("number"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
        return cls([(r.number, r.bits) for r in parts.collect()], size)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & self._mask
        return (self._bytes[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
