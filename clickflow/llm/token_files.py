"""Store a corpus's token ids in grammar-compressed shards and read them back.

The file format is a Parquet folder with one row per shard: the ids of a run of
documents, in ascending order of their ids, compressed by a grammar of frequent
pairs (see :mod:`clickflow.llm.grammar`).  Symbols and rules are packed
little-endian unsigned 32-bit integers.  With the rules' expansion lengths a
reader finds and expands any range of ids in a shard without the rest.

| column | holds |
|---|---|
| ``part``, ``shard`` | number of the writing task, and of the shard in it; both follow document order |
| ``start``, ``n_tokens`` | ids of the part before this shard, and in it |
| ``doc_id``, ``doc_tokens`` | the documents in order, and the ids of each with its end id |
| ``first_rule`` | symbol of the first rule; smaller symbols are ids |
| ``symbols``, ``rule_left``, ``rule_right``, ``rule_lengths`` | the grammar |
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.grammar import SYMBOL, Grammar, compress
from clickflow.llm.tokens import text_encoder, tokenizer_json
from clickflow.llm.words import slices, texts_of
from clickflow.session import ship_package

SHARD_SCHEMA = ("part int, shard int, start long, n_tokens long, doc_id array<long>, "
                "doc_tokens array<long>, first_rule long, symbols binary, rule_left binary, "
                "rule_right binary, rule_lengths binary")


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None,
                      shard_bytes: int = 8 << 20) -> None:
    """Encode all documents and write their ids in document order to a new folder.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null or empty text is the end id alone.  Repeated rows are kept, next to
    each other.  ``shard_bytes`` is the text that a shard holds, unless a
    single document has more.
    """
    spark = documents.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(content.value)
        part, start = TaskContext.get().partitionId(), 0
        for shard, batch in enumerate(slices(batches, most_bytes=shard_bytes)):
            ids, ends = encoder.encode(texts_of(batch))
            grammar = compress(ids)
            rules = [grammar.left, grammar.right, grammar.lengths]
            row = [part, shard, start, len(ids), batch.column("doc_id").to_pylist(),
                   np.diff(ends, prepend=0), grammar.first_rule,
                   *(x.astype(SYMBOL).tobytes() for x in (grammar.symbols, *rules))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, TYPES)], NAMES)
            start += len(ids)

    (documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


NAMES = [c.split()[0] for c in SHARD_SCHEMA.split(", ")]
TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
         pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]


def shard_grammar(row: dict) -> Grammar:
    """The grammar in one shard's row."""
    symbols, left, right, lengths = (np.frombuffer(row[c], SYMBOL) for c in NAMES[-4:])
    return Grammar(row["first_rule"], symbols, left, right, lengths.astype(np.int64))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every stored document.

    ``start`` counts the ids of all documents before it, and the checksum is
    that of its ids as little-endian unsigned 32-bit integers.  An empty folder
    gives no rows.
    """
    ship_package(spark)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each writing task, so the running sum is short and small enough to broadcast.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))
                          .alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                ids = shard_grammar(row).decode()
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_id"], pa.int64()),
                     pa.array(row["before"] + row["start"] + ends - sizes), pa.array(sizes),
                     pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.join(F.broadcast(before), "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
