"""Fingerprint texts so that likeness follows their edit distance, in native expressions.

An order MinHash keeps, for several hash orders, the smallest few word sequences
of a text and the order in which they stand there, so moving a passage changes it
while a set fingerprint stays the same.  A sequence that occurs again counts as
another one, by its occurrence number.  Here one hash of each numbered sequence
also picks its bin, so a text is hashed once for all bins: each bin keeps its two
smallest hashes in text order and hashes the pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import scratch_path

#: Words of a sequence; bins are told apart by this many leading bits of a hash.
WORDS, BIN_BITS = 3, 6

# A packed number is a hash of 40 bits above a place of 24 bits.
_PLACE_BITS = 24
_PLACES = (1 << _PLACE_BITS) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(place.cast("long"))


def _top(value: Column) -> Column:
    return F.shiftright(value, _PLACE_BITS)


def numbered_sequences(text: Column) -> Column:
    """A packed hash and place for each word sequence with its occurrence number, sorted."""
    words = F.transform(F.split(text, r"\s+"), lambda w: F.xxhash64(w))
    packed = let(words, lambda w: F.transform(w, lambda x, i: _packed(
        F.xxhash64(x, *(F.get(w, i + k) for k in range(1, WORDS))), i.bitwiseAND(F.lit(_PLACES)))))

    def number(found: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: F.coalesce(
            _top(F.get(found, i)) != _top(F.get(found, i - 1)), F.lit(True)))
        return let(starts, lambda s: F.flatten(F.transform(s, lambda begin, run: F.transform(
            F.slice(found, begin + 1, F.coalesce(F.get(s, run + 1), F.size(found)) - begin),
            lambda v, count: F.when(count == 0, v).otherwise(
                _packed(F.xxhash64(_top(v), count), v.bitwiseAND(F.lit(_PLACES))))))))

    def numbered(found: Column) -> Column:
        again = F.filter(found, lambda v, i: _top(v) == _top(F.get(found, i - 1)))
        return F.when(F.size(again) == 0, found).otherwise(F.sort_array(number(found)))

    return let(F.sort_array(packed), numbered)


def signature(text: Column) -> Column:
    """One number for each bin that holds a sequence: the bin, and a hash of its ordered pair."""

    def pairs(found: Column) -> Column:
        def bin_of(value: Column) -> Column:
            return F.shiftrightunsigned(value, 64 - BIN_BITS)

        firsts = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: F.coalesce(
            bin_of(F.get(found, i)) != bin_of(F.get(found, i - 1)), F.lit(True)))

        def pair(a: Column, b: Column) -> Column:
            second = F.when(bin_of(a) == bin_of(b), _top(b))
            in_order = F.coalesce(a.bitwiseAND(F.lit(_PLACES)) < b.bitwiseAND(F.lit(_PLACES)),
                                  F.lit(True))
            hashed = F.when(in_order, F.xxhash64(_top(a), second)).otherwise(
                F.xxhash64(second, _top(a)))
            return F.shiftleft(bin_of(a), 24).bitwiseOR(hashed.bitwiseAND(F.lit(_PLACES)))

        return F.transform(firsts, lambda i: pair(F.get(found, i), F.get(found, i + 1)))

    return let(numbered_sequences(text), pairs)


def as_text(found: Column) -> Column:
    """A signature as hex digits, eight for each bin."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of bins, of those that either signature has, whose pairs are equal."""
    bins = F.array_union(F.transform(a, lambda x: F.shiftright(x, 24)),
                         F.transform(b, lambda x: F.shiftright(x, 24)))
    return F.size(F.array_intersect(a, b)) / F.size(bins)


def next_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``: the next smaller id, and the largest one after the smallest.

    Ids are sorted in ranges; only the ends of the ranges, a row for each, meet in one place.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "id-ranges")
    (documents.select("doc_id", "n_chars").repartitionByRange("doc_id")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    ids = spark.read.schema("doc_id long, n_chars long, part int").parquet(path)
    ends = ids.groupBy("part").agg(F.max("doc_id").alias("largest"))
    before = ends.select("part", F.coalesce(
        F.lag("largest").over(Window.orderBy("part")),
        F.max("largest").over(Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"))
    own = Window.partitionBy("part").orderBy("doc_id")
    return (ids.withColumn("smaller", F.lag("doc_id").over(own))
            .join(F.broadcast(before), "part")
            .select("doc_id", "n_chars", F.coalesce("smaller", "before").alias("next_id")))


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, with their likeness.

    The edited form has the last third of the characters replaced by as many
    from the beginning of the next document, in descending order of ids; the
    document after the last is the first.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, the likeness to the next document's text.

    A null text is empty, and empty texts are alike.  Ids must be unique; rows
    without an id are left out.  Other columns are ignored.
    """
    docs = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = next_documents(docs.withColumn("n_chars", F.length("text").cast("long")))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    givers = docs.join(order.select(F.col("next_id").alias("doc_id"),
                                    F.col("doc_id").alias("taker"), "n_chars"), "doc_id")
    taken = givers.select(F.col("taker").alias("doc_id"), "n_chars",
                          F.substring("text", F.lit(1), third).alias("head"),
                          signature(F.col("text")).alias("next_signature"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), "head")
    both = docs.join(taken, "doc_id").select(
        "doc_id", "n_chars", "next_signature", "text", edited.alias("edited"))
    signed = both.select("doc_id", "n_chars", "next_signature",
                         F.sha2("edited", 256).alias("edited_sha256"),
                         signature(F.col("text")).alias("own"),
                         signature(F.col("edited")).alias("changed"))
    return signed.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own"))
                         .alias("fingerprint"), as_text(F.col("changed"))
                         .alias("edited_fingerprint"),
                         likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                         likeness(F.col("own"), F.col("next_signature")).alias("near_next"))
