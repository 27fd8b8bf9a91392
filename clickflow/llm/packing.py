"""Pack tokenized documents into training sequences of balanced attention cost.

A sequence's cost is estimated as a linear part (its tokens) plus a quadratic
part (the squared length of each document piece in it, as attention stays
inside a document).  Pieces are taken longest first, and each goes to the
cheapest sequence with room left; what doesn't fit is cut off and goes on to
the next cheapest.  The sequences of a block have exactly as much room as the
block has tokens: as many full sequences as possible, and shorter ones whose
lengths are powers of two for the rest, so nothing is padded.

Every task packs its own documents, so no text is shuffled.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickflow.llm.tokens import text_encoder, tokenizer_json
from clickflow.llm.words import slices, texts_of
from clickflow.session import ship_package

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def room_for(tokens: int, length: int) -> list[int]:
    """Lengths of sequences that hold exactly ``tokens``: full ones, then powers of two."""
    full, rest = divmod(tokens, length)
    return [length] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1)
                              if rest >> b & 1]


def pack(sizes: list[int], length: int, token_cost: float = 1.0,
         pair_cost: float = 1.0 / 1024) -> list[tuple[int, int, int, int, int]]:
    """Place documents of ``sizes`` tokens; ``(document, start, length, sequence, offset)`` rows.

    Each token lies in exactly one piece and each sequence is filled without
    gaps.  Documents of no tokens give no piece.
    """
    rows, short = [], []
    sequence = 0
    for doc, size in enumerate(sizes):
        full = size // length
        for k in range(full):
            rows.append((doc, k * length, length, sequence, 0))
            sequence += 1
        if size % length:
            short.append((size % length, -doc))
    short.sort(reverse=True)
    room = room_for(sum(n for n, _ in short), length)
    # A shorter sequence starts at the cost that its missing room would have had.
    open_sequences = [((length - r) * token_cost, sequence + k, 0, r) for k, r in enumerate(room)]
    heapq.heapify(open_sequences)
    for size, doc in short:
        doc = -doc
        start, left = sizes[doc] - size, size
        while left:
            cost, k, used, free = heapq.heappop(open_sequences)
            n = min(left, free)
            rows.append((doc, start, n, k, used))
            start, left = start + n, left - n
            if free > n:
                heapq.heappush(open_sequences, (cost + n * token_cost + n * n * pair_cost,
                                                k, used + n, free - n))
    return rows


def pack_documents(documents: DataFrame, tokenizer: str | None = None,
                   length: int = 1024) -> DataFrame:
    """Pieces of all documents in sequences of at most ``length`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null or empty text is the end id alone; repeated rows are packed each.
    An empty table gives no rows.  ``length`` must be a power of two.

    Returns for each piece its document, the document's ids before it, its
    length, the crc32 of its ids, the document's tokens, its sequence and its
    offset there.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    spark = documents.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(content.value)
        base = TaskContext.get().partitionId() << 36
        for batch in slices(batches):
            ids, ends = encoder.encode(texts_of(batch))
            begins = np.concatenate([[0], ends[:-1]])
            sizes = ends - begins
            pieces = np.array(pack(sizes.tolist(), length), np.int64).reshape(-1, 5)
            doc, start, size, sequence, offset = pieces.T
            at = begins[doc] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + size).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(size),
                 pa.array(crc, pa.int64()), pa.array(sizes[doc]),
                 pa.array(sequence + base), pa.array(offset)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            base += int(sequence.max()) + 1

    columns = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return columns.mapInArrow(run, SCHEMA)
