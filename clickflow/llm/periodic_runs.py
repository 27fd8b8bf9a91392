"""Find stretches of a text that repeat the same words over and over.

A run is a longest stretch of words in which words ``period`` places apart are equal,
such as a phrase or a table row that a faulty page gives again and again.  The runs of
a text are found with suffix trees (see :mod:`clickflow.llm.suffix_tree`), and all
periods of a run after its first can be dropped.

In a run of four periods each word occurs four times.  So texts are first cut at words
that are too rare for that, again and again until none is left, which costs a sort; only
the remaining stretches, if any, get trees.  No run is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.suffix_tree import periodic_runs
from clickflow.llm.words import SPACES, SplitWords, release_held, slices, texts_of
from clickflow.session import ship_package

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
RUN_TYPE = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))


def recurring_stretches(words: np.ndarray, texts: np.ndarray, least_uses: int,
                        least_length: int) -> list[np.ndarray]:
    """Places of consecutive words of one text that can lie in a run.

    Within each stretch every word occurs at least ``least_uses`` times.
    """
    at = np.arange(len(words))
    group = texts
    while len(at):
        order = np.lexsort((words[at], group))
        same = np.zeros(len(at), bool)
        same[1:] = ((words[at[order[1:]]] == words[at[order[:-1]]])
                    & (group[order[1:]] == group[order[:-1]]))
        first = np.flatnonzero(~same)
        uses = np.diff(first, append=len(at))
        keep = np.empty(len(at), bool)
        keep[order] = np.repeat(uses >= least_uses, uses)
        at, group = at[keep], group[keep]
        cut = (np.diff(at, prepend=-2) > 1) | (np.diff(group, prepend=-1) != 0)
        group = np.cumsum(cut) - 1
        long = np.bincount(group)[group] >= least_length
        if keep.all() and long.all():
            return np.split(at, np.flatnonzero(cut)[1:])
        at, group = at[long], group[long]
    return []


def find_runs(documents: DataFrame, least_periods: int = 4, least_length: int = 6) -> DataFrame:
    """The runs of every text, and the text with each run reduced to its first period.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    what stands between white space (space, tab, line feed, vertical tab, form feed,
    return), numbered from 0.  Runs have at least ``least_periods`` of their smallest
    period and ``least_length`` words.

    Returns ``doc_id``, ``runs`` (structs of ``start``, ``length`` and ``period`` by
    start, then period) and ``collapsed``, the words left, joined by single spaces.  A
    null text is empty: it has no runs, and nothing is left.  Repeated rows are treated
    each; an empty table gives no rows.  A stretch that may hold runs needs about a
    hundred bytes of memory for each of its words, and 4 more for each doubling.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_held()
        for batch in slices(batches):
            # A line feed ends each text, and so the last word of each.
            texts = [t.encode("utf-8", "replace") + b"\n" for t in texts_of(batch)]
            raw = b"".join(texts)
            split = SplitWords(raw, SPACES)
            text = np.searchsorted(np.cumsum(list(map(len, texts))), split.start, "right")
            before = np.searchsorted(text, np.arange(batch.num_rows + 1))
            keep = np.ones(len(text), bool)
            found = [[] for _ in range(batch.num_rows)]
            for at in recurring_stretches(split.which, text, least_periods, least_length):
                doc = text[at[0]]
                for start, length, period in periodic_runs(
                        split.which[at], least_periods, least_length).tolist():
                    keep[at[start + period:start + length]] = False
                    found[doc].append({"start": int(at[start] - before[doc]),
                                       "length": length, "period": period})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, RUN_TYPE),
                 joined(raw, split, keep, text, batch.num_rows)], ["doc_id", "runs", "collapsed"])

    columns = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return columns.mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def joined(raw: bytes, split: SplitWords, keep: np.ndarray, text: np.ndarray,
           texts: int) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    last = np.zeros(len(keep), bool)
    own = np.flatnonzero(keep)
    last[own] = np.diff(text[own], append=-1) != 0
    # Each word with the byte after it, which becomes the space, but not after the last one.
    size = np.where(keep, split.end - split.start + ~last, 0)
    mark = np.zeros(len(raw) + 1, np.int8)
    mark[split.start[keep]] = 1
    mark[(split.start + size)[keep]] -= 1
    out = np.frombuffer(raw, np.uint8)[np.cumsum(mark[:-1], dtype=np.int8).astype(bool)]
    out = np.where(SPACES[out], np.uint8(32), out)
    offsets = np.zeros(texts + 1, np.int32)
    np.cumsum(np.bincount(text, size, texts).astype(np.int64), out=offsets[1:])
    return pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(offsets),
                                                      pa.py_buffer(out)])


def summarize_runs(documents: DataFrame) -> DataFrame:
    """A row for each document: how many runs it has, its longest one, and digests.

    ``documents`` and runs are as in :func:`find_runs`.  ``start``, ``length``, ``period``
    and ``exponent_milli`` (thousandths of periods) belong to the longest run, of equal
    ones the first; they are null without a run.  ``runs_sha256`` is the digest of the lines
    ``start,length,period`` of all runs, ``collapsed_sha256`` that of the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string(
        "%d,%d,%d\n", r["start"], r["length"], r["period"]))
    top = F.col("top")
    return (find_runs(documents).withColumn("top", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-top["start"]).alias("start"), top["length"].alias("length"),
                    (-top["period"]).alias("period"),
                    F.floor(1000 * top["length"] / -top["period"]).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
