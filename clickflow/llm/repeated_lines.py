"""Delete runs of lines that an earlier document, or an earlier place, already has.

Every shared run of at least ``least_words`` words is made of short windows: the
shortest runs of enough words that begin at one of its lines, or end at one.
Winnowing selects the line with the smallest hash in each window as a
fingerprint.  Equal windows select the same line, so both places of a shared run
are sure to have a fingerprint in common, and a line that is selected in only
one place of the corpus, as most are, can't be part of one.

Fingerprints that stand in several places are joined, and each match is extended
to both sides over the windows around it: a window matches the first place that
has the same lines in the same order, however often one of them stands
elsewhere.  The lines of all windows that have an earlier place are deleted.

Only hashes and places are compared, so no document's lines are sent to another
document, and a window that a third of all documents share meets one first
occurrence instead of all the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.frames import free_name
from clickflow.llm.words import release_held, slices, texts_of
from clickflow.session import scratch_path, ship_package

PRINT_SCHEMA = ("doc_id long, row_key long, print long, place int, "
                "windows array<struct<begin: int, end: int, mark: long>>")


def lines_of(text: str) -> tuple[list[int], list[int]]:
    """Numbers and word counts of a text's lines that have words."""
    counts = [len(line.split()) for line in text.split("\n")]
    where = [i for i, n in enumerate(counts) if n]
    return where, [counts[i] for i in where]


def windows(words: list[int], least_words: int) -> list[tuple[int, int]]:
    """The shortest runs of enough words from each line on, and up to each line.

    ``words`` has the word count of each line.  Together the windows within a
    run of at least ``least_words`` words hold all its lines.
    """
    found = set()
    end = total = 0
    for begin, n in enumerate(words):
        while end < len(words) and total < least_words:
            total += words[end]
            end += 1
        if total < least_words:
            break
        found.add((begin, end))
        total -= n
    begin = total = 0
    for end, n in enumerate(words, 1):
        total += n
        while total - words[begin] >= least_words:
            total -= words[begin]
            begin += 1
        if total >= least_words:
            found.add((begin, end))
    return sorted(found)


def winnowed(hashes: list[int], found: list[tuple[int, int]]) -> dict[int, list[int]]:
    """The windows that select each line, by number; a window selects its last smallest hash."""
    chosen: dict[int, list[int]] = {}
    place = -1
    for k, (begin, end) in enumerate(found):
        if not (k and begin <= place < end <= last):
            place = min(range(begin, end), key=lambda i: (hashes[i], -i))
        last = end
        chosen.setdefault(place, []).append(k)
    return chosen


def fingerprints(documents: DataFrame, least_words: int) -> DataFrame:
    """Each document's fingerprints with the windows that select them.

    ``print`` is the hash of the line at ``place``, and ``mark`` that of all lines
    of a window.  ``place``, ``begin`` and ``end`` count lines that have words;
    ``end`` is the line after the last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_held()
        digest = xxhash.xxh3_64_intdigest
        for batch in slices(batches):
            rows, prints, places, sizes = [], [], [], [0]
            begins, ends, marks = [], [], []
            for row, text in enumerate(texts_of(batch)):
                where, words = lines_of(text)
                if sum(words) < least_words:
                    continue
                lines = text.split("\n")
                raw = b"".join(xxhash.xxh3_64_digest(lines[i].strip()) for i in where)
                hashes = np.frombuffer(raw, ">i8").tolist()
                found = windows(words, least_words)
                for place, own in winnowed(hashes, found).items():
                    rows.append(row)
                    prints.append(hashes[place])
                    places.append(place)
                    sizes.append(len(own))
                    for begin, end in map(found.__getitem__, own):
                        begins.append(begin)
                        ends.append(end)
                        marks.append(digest(raw[8 * begin:8 * end]) - (1 << 63))
            own = pa.array(rows, pa.int64())
            around = pa.StructArray.from_arrays(
                [pa.array(begins, pa.int32()), pa.array(ends, pa.int32()),
                 pa.array(marks, pa.int64())], ["begin", "end", "mark"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(own), batch.column("row_key").take(own),
                 pa.array(prints, pa.int64()), pa.array(places, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), around)],
                ["doc_id", "row_key", "print", "place", "windows"])

    return documents.mapInArrow(run, PRINT_SCHEMA)


def matching_windows(prints: DataFrame) -> DataFrame:
    """The windows around all fingerprints that stand in several places."""
    place = F.struct("row_key", "place")
    several = (prints.groupBy("print").agg(F.min(place).alias("low"), F.max(place).alias("high"))
               .where("low < high").select("print"))
    return (prints.join(several, "print", "left_semi")
            .select("doc_id", "row_key", F.inline("windows")))


def first_places(found: DataFrame) -> DataFrame:
    """For each window with several places the first of them."""
    return (found.groupBy("mark")
            .agg(F.min(F.struct("doc_id", "row_key", "begin")).alias("first"),
                 F.count(F.lit(1)).alias("places")).where("places > 1").drop("places"))


def repeated_ranges(found: DataFrame, first: DataFrame) -> DataFrame:
    """``row_key`` and the ``ranges`` of its lines that an earlier place has too."""
    later = found.join(first, "mark").where(F.struct("doc_id", "row_key", "begin") > F.col("first"))
    return (later.groupBy("row_key")
            .agg(F.collect_set(F.struct("begin", "end")).alias("ranges")))


def without_ranges(text: str, ranges: list[dict]) -> tuple[str, int]:
    """The text without the lines in the ranges, and how many these are."""
    where, _ = lines_of(text)
    gone = {i for r in ranges for i in where[r["begin"]:r["end"]]}
    return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone), len(gone)


def delete_repeated_lines(documents: DataFrame, least_words: int = 50,
                          count_column: str = "deleted_lines") -> DataFrame:
    """All documents, without runs of lines that occurred before, and a count of these lines.

    Needs ``doc_id`` and ``text``; all columns are returned, and
    ``count_column`` is added.  "Before" means in a document with a smaller id
    (a null id counts as the smallest), or earlier in the same one.  A run has
    at least ``least_words`` words; lines are equal if they are so without the
    white space around them.  Null and empty texts stay as they are, and a text
    may become empty.  Rows that are equal in id and text count as one document,
    so neither loses text to the other.
    """
    if count_column in documents.columns:
        raise ValueError(f"the documents already have a column {count_column}")
    spark = documents.sparkSession
    ship_package(spark)
    key, ranges = free_name(documents, "row_key"), free_name(documents, "ranges")
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text"))
    path = scratch_path(spark, "line-prints")
    fingerprints(keyed.select(F.col("doc_id").cast("long").alias("doc_id"),
                              F.col("text").cast("string").alias("text"),
                              F.col(key).alias("row_key")), least_words).write.parquet(path)
    found = matching_windows(spark.read.schema(PRINT_SCHEMA).parquet(path))
    path = scratch_path(spark, "line-windows")
    found.write.parquet(path)
    stored = spark.read.schema(found.schema).parquet(path)
    # Stored, so that the join below shuffles both sides itself and can split a frequent mark.
    first_path = scratch_path(spark, "first-windows")
    first_places(stored).write.parquet(first_path)
    found = repeated_ranges(stored, spark.read.parquet(first_path))
    joined = keyed.join(found.select(F.col("row_key").alias(key), F.col("ranges").alias(ranges)),
                        key, "left").select(*documents.columns, ranges)
    schema = T.StructType([*documents.schema.fields, T.StructField(count_column, T.IntegerType())])
    text_at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_held()
        for batch in slices(batches):
            columns = batch.columns[:-1]
            deleted = np.zeros(batch.num_rows, np.int32)
            hit = np.flatnonzero(batch.column(ranges).is_valid())
            if len(hit):
                texts = batch.column("text").to_pylist()
                for i in hit.tolist():
                    texts[i], deleted[i] = without_ranges(
                        texts[i], batch.column(ranges)[i].as_py())
                columns[text_at] = pa.array(texts, batch.column("text").type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(deleted)],
                                             [*batch.schema.names[:-1], count_column])

    return joined.mapInArrow(run, schema)
