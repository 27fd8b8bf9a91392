"""Find phrases of each language whose words occur together far more often than by chance.

A phrase of two to five words is scored at its weakest cut: how often it occurs,
compared with what the counts of its two parts would give if they met by chance.

The best phrases are found without counting all others.  No part of a phrase occurs
less often than the phrase, so its score can't exceed ``1000 * n / f`` for the count f of
its first or last word among n.  Phrases between rare words, which have the highest bounds,
are grown first, word by word from parts that are frequent enough.  The last score that
still counts then tells up to which count first and last words can matter, and these are
searched next.  After that a language is settled, as its last score can only have risen.
As long as a language has too few phrases, the limit is raised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.hash_filter import HashFilter
from clickflow.llm.words import SplitWords, byte_set, marked, release_held, slices, texts_of
from clickflow.session import scratch_path, ship_package

#: A phrase doesn't go beyond these bytes; blanks separate its words.
PIECE_ENDS = byte_set(b".,;:!?\n\x0b\x0c\r")
BETWEEN = PIECE_ENDS | byte_set(b" \t")

LOWER = bytes(range(256)).lower()

LONGEST = 5


class SliceWords:
    """The words of a batch of texts with their languages.

    Words are held by hashes of word and language, so that a phrase of hashes belongs to
    one language.  For each different pair of both, ``words`` and ``lang`` have the pair,
    ``ids`` its hash and ``uses`` its count; ``which`` points there from each word.
    """

    def __init__(self, batch: pa.RecordBatch):
        texts = [t.encode("utf-8", "replace") + b"\n" for t in texts_of(batch)]
        self.raw = b"".join(texts).translate(LOWER)
        self.split = SplitWords(self.raw, BETWEEN)
        self.text = np.searchsorted(np.cumsum(list(map(len, texts))), self.split.start, "right")
        langs = batch.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        n = max(1, len(self.split.words))
        pairs = pa.array(langs.indices.to_numpy()[self.text] * np.int64(n)
                         + self.split.which).dictionary_encode()
        self.which = pairs.indices.to_numpy()
        self.uses = np.bincount(self.which, minlength=len(pairs.dictionary))
        lang, word = np.divmod(pairs.dictionary.to_numpy(), n)
        self.words = self.split.words.take(pa.array(word))
        self.lang = langs.dictionary.take(pa.array(lang))
        seeds = [xxhash.xxh3_64_intdigest(n.encode("utf-8", "replace")) for n in names]
        self.ids = np.fromiter((xxhash.xxh3_64_intdigest(w, seeds[k]) or 1 for w, k in
                                zip(self.words.to_pylist(), lang.tolist())),
                               np.uint64, len(word)).view(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, id, uses`` of every word, to be added up over tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_held()
        for batch in slices(batches):
            found = SliceWords(batch)
            yield pa.RecordBatch.from_arrays(
                [found.lang, found.words.cast(pa.string()), pa.array(found.ids),
                 pa.array(found.uses)],
                ["lang", "word", "id", "uses"])

    return (texts.mapInArrow(run, "lang string, word string, id long, uses long")
            .groupBy("lang", "word", "id").agg(F.sum("uses").alias("uses")))


def frequent_words(texts: DataFrame, frequent) -> DataFrame:
    """``ids`` of the words of each text that can be in a phrase, with a 0 at every break.

    These are words that ``frequent`` holds, next to another such word of their piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = SliceWords(batch)
            ids = np.where(frequent.value(found.ids), found.ids, 0)[found.which]
            piece = np.cumsum(marked(found.raw, PIECE_ENDS))[found.split.start]
            last = np.diff(piece, append=-1) != 0
            linked = np.zeros(len(ids), bool)  # with the next word
            linked[:-1] = (ids[:-1] != 0) & (ids[1:] != 0) & ~last[:-1]
            keep = linked.copy()
            keep[1:] |= linked[:-1]
            stop = keep & ~linked
            size = np.where(keep, 1 + stop, 0)
            ends = np.cumsum(size)
            out = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
            out[(ends - size)[keep]] = ids[keep]
            offsets = np.zeros(batch.num_rows + 1, np.int32)
            np.cumsum(np.bincount(found.text, size, batch.num_rows).astype(np.int64),
                      out=offsets[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), pa.array(out))], ["ids"])

    return texts.mapInArrow(run, "ids array<long>")


def phrase_hash(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase, given its first words, second words and so on."""
    h = words[0].view(np.uint64)
    for w in words[1:]:
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + w.view(np.uint64)
    return (h ^ (h >> np.uint64(32))).view(np.int64)


def count_phrases(encoded: DataFrame, length: int, rare, known) -> DataFrame:
    """Phrases of ``length`` frequent words that begin or end with a rare one.

    Those with a part that ``known``, the filter of shorter phrases, rules out are skipped.
    Returns ``words``, ``hash``, ``whole`` (both ends are rare) and ``uses``.
    """
    names = [f"w{k}" for k in range(length)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", 2 << 20):
            ids = pc.list_flatten(batch.column("ids")).to_numpy()
            good = rare.value(ids) & (ids != 0)
            n = max(0, len(ids) - length + 1)
            starts = good[:n] | good[length - 1:]
            for k in range(length):
                starts &= ids[k:n + k] != 0
            at = np.flatnonzero(starts)
            if known is not None:
                near = [ids[at + k] for k in range(length)]
                at = at[(~good[at] | known.value(phrase_hash(near[:-1])))
                        & (~good[at + length - 1] | known.value(phrase_hash(near[1:])))]
            words = [ids[at + k] for k in range(length)]
            h = phrase_hash(words)
            order = np.argsort(h)
            words = [w[order] for w in words]
            new = np.zeros(len(at), bool)
            new[:1] = True
            for w in words:
                new[1:] |= w[1:] != w[:-1]
            first = np.flatnonzero(new)
            at, h = at[order[first]], h[order[first]]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(w[first]) for w in words], pa.array(h),
                 pa.array(good[at] & good[at + length - 1]),
                 pa.array(np.diff(first, append=len(order)))], [*names, "hash", "whole", "uses"])

    schema = ", ".join(f"{w} long" for w in names) + ", hash long, whole boolean, uses long"
    return (encoded.mapInArrow(run, schema).groupBy(*names, "hash", "whole")
            .agg(F.sum("uses").alias("uses"))
            .select(F.array(*names).alias("words"), "hash", "whole", "uses"))


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def grow_phrases(encoded: DataFrame, rare: DataFrame, least_uses: int) -> DataFrame:
    """Frequent phrases of two to five words that begin or end with one of ``rare``."""
    spark = encoded.sparkSession
    share = spark.sparkContext.broadcast
    ends, known, levels = share(HashFilter.of(rare, "id")), None, []
    for length in range(2, LONGEST + 1):
        counted = count_phrases(encoded, length, ends, known).where(F.col("uses") >= least_uses)
        levels.append(stored(spark, counted, f"phrases-{length}"))
        known = share(HashFilter.of(levels[-1], "hash"))
    grown = levels[0]
    for level in levels[1:]:
        grown = grown.unionByName(level)
    return grown


def score_phrases(grown: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases between rare words with their scores: ``lang, words, a, l, r, n, score``.

    Left out are phrases that always occur within a longer one.  It is enough to look
    at those with one more word, as counts never rise with the length.
    """
    size = F.size("words")
    longer = grown.where(size > 2)
    inner = longer.select(F.slice("words", 1, size - 1).alias("words"), "uses").unionByName(
        longer.select(F.slice("words", 2, size - 1).alias("words"), "uses"))
    own = grown.where("whole").join(inner, ["words", "uses"], "left_anti")
    counts = words.select(F.array("id").alias("words"), "uses").unionByName(
        grown.select("words", "uses"))
    cuts = own.select("words", F.col("uses").alias("a"),
                      F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = (cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k")))
             .withColumn("right", F.slice("words", F.col("k") + 1, size - F.col("k")))
             .join(counts.select(F.col("words").alias("left"), F.col("uses").alias("l")), "left")
             .join(counts.select(F.col("words").alias("right"), F.col("uses").alias("r")), "right")
             .withColumn("id", F.col("words")[0])
             .join(words.select("id", "lang"), "id").join(totals, "lang"))
    exact = F.expr("(cast(1000 as decimal(38, 0)) * a * n) div (cast(l as decimal(38, 0)) * r)")
    return (parts.groupBy("lang", "words", "a", "n")
            .agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score"))


def rank_phrases(scored: DataFrame, words: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, count and text."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    top = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= most)
    texts = (top.select("words", F.posexplode("words").alias("k", "id"))
             .join(words.select("id", "word"), "id").groupBy("words")
             .agg(F.array_sort(F.collect_list(F.struct("k", "word"))).alias("named"))
             .select("words", F.array_join("named.word", " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (top.join(texts, "words").withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def find_collocations(documents: DataFrame, least_uses: int = 100, most: int = 2000,
                      first_share: float = 0.25) -> DataFrame:
    """The ``most`` best phrases of each language, of those that occur ``least_uses`` times.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored.  A null text is
    empty, and a null language is ``und``.  A to Z are read as lower case.  Texts end and
    phrases stop at ``. , ; : ! ?`` and line ends; words stand between spaces and tabs.
    Repeated rows count each; an empty table, or one without frequent phrases, gives no rows.

    For a phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times, the
    score is ``1000 * a * n / (l * r)``, rounded down, with the language's ``n`` words; the
    lowest of its cuts counts, of equal ones the first.  Phrases that occur only within a
    longer one are left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``; equal scores are ordered by ``a``, then by the phrase.

    ``first_share`` is the share of word occurrences whose words are tried first as ends.
    Words are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.col("text").cast("string").alias("text"))
    vocabulary = stored(spark, count_words(texts), "word-counts")
    totals = stored(spark, vocabulary.groupBy("lang").agg(F.sum("uses").alias("n")), "totals")
    words = stored(spark, vocabulary.where(F.col("uses") >= least_uses), "frequent-words")
    frequent = spark.sparkContext.broadcast(HashFilter.of(words, "id"))
    encoded = stored(spark, frequent_words(texts, frequent), "encoded-texts")

    # For each open language, the count up to which first and last words are searched.
    limits = stored(spark, words.groupBy("lang").agg(
        F.percentile("uses", F.lit(first_share), F.col("uses")).cast("long").alias("limit")),
        "limits")
    settled = []
    while limits.count():
        rare = words.join(limits, "lang").where(F.col("uses") <= F.col("limit"))
        grown = grow_phrases(encoded, stored(spark, rare.select("id"), "rare-words"), least_uses)
        ranked = stored(spark, rank_phrases(score_phrases(grown, words, totals), words, most),
                        "ranked-phrases")
        last = ranked.where(F.col("rank") == most).select("lang", "score")
        bound = F.expr("(cast(1000 as decimal(38, 0)) * n) div greatest(score, 1)")
        # Too few phrases: go on a good deal further, or to the end if most are missing.
        needed = (F.when(F.col("score").isNotNull(), bound)
                  .when(F.col("found") >= most / 2, 8 * F.col("limit"))
                  .otherwise(F.lit((1 << 63) - 1)))
        found = ranked.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        wanted = (limits.join(totals, "lang").join(last, "lang", "left")
                  .join(found, "lang", "left").select("lang", "limit", needed.alias("needed")))
        largest = words.groupBy("lang").agg(F.max("uses").alias("largest"))
        wanted = stored(spark, wanted.join(largest, "lang").select(
            "lang", "limit", F.least("needed", "largest").alias("needed")), "limits")
        done = wanted.where(F.col("needed") <= F.col("limit")).select("lang")
        settled.append(ranked.join(done, "lang", "left_semi"))
        limits = (wanted.where(F.col("needed") > F.col("limit"))
                  .select("lang", F.col("needed").alias("limit")))
    out = spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, "
                                    "r long, n long, score long")
    for part in settled:
        out = out.unionByName(part)
    return out
