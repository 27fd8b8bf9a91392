"""Text quality from how well good and bad example text helps to compress it.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad.  A text is compressed with each, in blocks, and the bytes
that the good dictionary saves over the bad one, per byte of text, become a
probability by logistic calibration.  Text that repeats itself compresses to
nothing with either, saves nothing, and so scores low.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import held, slices, texts_of
from clickflow.session import scratch_path, ship_package

#: Bytes of text compressed at a time.
BLOCK = 2048


def blocks(text: str) -> list[bytes]:
    """The UTF-8 bytes of a text in blocks; an empty text has none."""
    raw = text.encode("utf-8", "replace")
    return [raw[i:i + BLOCK] for i in range(0, len(raw), BLOCK)]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration of the saving per byte."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    intercept: float = 0.0

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(
                dict_data=words, level=3, write_content_size=False, write_checksum=False,
                write_dict_id=False))
        return made

    def saving(self, text: str) -> float:
        """Bytes that the good dictionary saves over the bad one, per byte of text."""
        parts = blocks(text)
        good, bad = (sum(len(c.compress(p)) for p in parts) for c in self._compressors)
        return (bad - good) / max(1, sum(map(len, parts)))

    def score(self, text: str) -> float:
        """Probability that a text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.saving(text) + self.intercept,
                                              -50, 50))))


def calibrate(savings: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps with a slight prior."""
    scale = float(savings.std()) or 1.0
    x = np.column_stack([savings / scale, np.ones(len(savings))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + 0.01 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(w[0] / scale), float(w[1])


def bounded_sample(rows: DataFrame, group: str, most: int, chars: int) -> list:
    """``most`` to twice as many distinct texts of each value of ``group``, or all if it has fewer.

    A text is taken if its hash falls into its group's share, so the choice is
    the same in every run, and thousands of copies count and come as one.  Of a
    longer text, ``chars`` characters are taken.
    """
    rows = rows.select(group, "text", F.xxhash64(group, "text").alias("key"))
    sizes = {r[0]: r[1] for r in rows.groupBy(group)
             .agg(F.approx_count_distinct("key", 0.02)).collect()}
    if not sizes:
        return []
    every = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, max(1, n // most))])
    chosen = rows.where(F.pmod("key", every[F.col(group)]) == 0)
    return sorted(chosen.select(group, F.substring("text", 1, chars).alias("text"), "key")
                  .distinct().drop("key").collect())


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int,
                    chars: int) -> tuple[list, dict[int, int]]:
    """About ``most`` distinct texts of each label, as ``bounded_sample`` draws, and row counts.

    Labels meet only hashes of the texts.  The few texts drawn are then picked
    out of the documents by id, so no text is sent anywhere else.
    """
    keys = documents.select("doc_id", F.xxhash64("text").alias("key")).where("text is not null")
    path = scratch_path(documents.sparkSession, "labelled-texts")
    (keys.join(labels.select("doc_id", F.col("quality").cast("int").alias("quality")), "doc_id")
     .dropna().write.parquet(path))
    rows = documents.sparkSession.read.schema(
        f"doc_id {keys.schema['doc_id'].dataType.simpleString()}, key long, quality int").parquet(path)
    sizes = rows.groupBy("quality").agg(F.count(F.lit(1)).alias("rows"),
                                        F.approx_count_distinct("key", 0.02).alias("texts")).collect()
    if not sizes:
        return [], {}
    every = F.create_map(*[F.lit(x) for r in sizes for x in (r.quality, max(1, r.texts // most))])
    drawn = (rows.where(F.pmod("key", every[F.col("quality")]) == 0)
             .groupBy("quality", "key").agg(F.min("doc_id").alias("doc_id")))
    # At most about twice ``most`` ids a label, whatever the size of the tables.
    texts = (documents.select("doc_id", F.substring("text", 1, chars).alias("text"))
             .join(F.broadcast(drawn.select("doc_id", "quality")), "doc_id"))
    return (sorted(texts.select("quality", "text").distinct().collect()),
            {r.quality: r.rows for r in sizes})


def learn_quality(documents: DataFrame, labels: DataFrame, rows_per_label: int = 1500,
                  chars: int = 20_000, dictionary_bytes: int = 110 * 1024) -> QualityModel:
    """Learn from the ``doc_id`` and ``text`` of documents and the ``quality`` of their labels.

    Quality is 1 for good and 0 for bad text.  A sample of about
    ``rows_per_label`` texts a label, at most ``chars`` characters of each, is
    gathered: half of it trains the dictionaries, the other half the
    calibration.  Rows with a null are ignored.  Without both labels, or with
    too little text for a dictionary, every text scores the share of good rows.
    """
    sample, counts = labelled_sample(documents, labels.where("quality in (0, 1)"),
                                     rows_per_label, chars)
    good = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    prior = float(np.log(good / (1 - good)))
    by_label = {q: [r.text for r in sample if r.quality == q] for q in (0, 1)}
    try:
        bad_words, good_words = (zstandard.train_dictionary(
            dictionary_bytes, [b for t in by_label[q][::2] for b in blocks(t)]).as_bytes()
            for q in (0, 1))
    except zstandard.ZstdError:
        return QualityModel(b"", b"", 0.0, prior)
    model = QualityModel(good_words, bad_words)
    held = [(model.saving(t), q) for q in (0, 1) for t in by_label[q][1::2]]
    savings, labels = np.array([s for s, _ in held]), np.array([q for _, q in held])
    slope, intercept = calibrate(savings, labels)
    # The sample holds both labels alike; the scores follow the labelled rows.
    drawn = (labels.sum() + 0.5) / (len(labels) + 1)
    return QualityModel(good_words, bad_words, slope,
                        intercept + prior - float(np.log(drawn / (1 - drawn))))


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every text.

    Only the text decides.  A null text counts as empty and scores the
    calibration's intercept; repeated rows give a row each; other columns are
    ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(
        (model.good, model.bad, model.slope, model.intercept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = held(("quality", shared.value), lambda: QualityModel(*shared.value))
        for batch in slices(batches):
            scores = np.array([own.score(t) for t in texts_of(batch)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores),
                 pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text") \
        .mapInArrow(run, "doc_id long, score double, predicted int")


def id_remainder(divisor: int) -> Column:
    """The crc32 of ``doc_id`` as text modulo ``divisor``: folds that never change."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor
