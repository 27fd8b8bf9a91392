"""Group documents whose sets of word shingles are nearly equal.

Equal sets are one class from the start, so thousands of copies cost one row.
Each class gets a fast similarity sketch: in every round each shingle is hashed
into one bin of the sketch, the smallest hash of the earliest round stays, and
later rounds give each bin all shingles, so every coordinate is filled however
small the set is.  Classes that agree in a band of coordinates are candidates.

Candidates are compared as stars: every class of a band's bucket with the first
one there, on their full sets.  Confirmed links join components.  After that,
members of a crowded bucket are compared by how they differ from what most of
the crowd has.  Two members of different components can only link if they share
rare differences, so thousands of near copies are looked up by these instead of
each with each, and no link is left out.  The bands follow the wanted
similarity, so that hardly any link has none in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.hash_filter import HashFilter
from clickflow.llm.words import release_held, slices
from clickflow.session import scratch_path, ship_package

#: Coordinates of a sketch, as nearly as whole bands allow.
SIZE = 144
#: At most this share of the pairs that are just similar enough has no band in common.
MISSED = 1 / 85_000

_GOLDEN = 0x9E3779B97F4A7C15
_EMPTY = np.uint64(2 ** 64 - 1)


def banding(percent: int) -> tuple[int, int]:
    """Bands of a sketch and coordinates of each, for links from ``percent`` hundredths on.

    Of the pairs at a similarity of s, (1 - s ** rows) ** bands share no band.
    """
    share = min(max(percent, 1), 99) / 100
    fits = [(ceil(log(MISSED) / log1p(-share ** rows)), rows) for rows in range(1, 21)]
    return min(fits, key=lambda f: abs(f[0] * f[1] - SIZE))


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, distinct shingle hashes of all texts, and where each text's end.

    Words are runs without ASCII white space, A-Z in lower case.  A text of
    fewer than ``width`` words has all of them as its one shingle.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    flat = words.flatten().dictionary_encode()
    known = flat.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in known), np.uint64, len(known))
    which = flat.indices.to_numpy()
    real = np.array([bool(w) for w in known], bool)[which] if known else np.zeros(0, bool)
    doc, word = doc[real], hashes[which[real]]
    count = np.bincount(doc, minlength=len(texts))
    begin = np.cumsum(count) - count
    shingle = np.zeros(len(word), np.uint64)
    for k in range(width):  # a missing word counts as none: short texts get one shingle
        part = np.zeros(len(word), np.uint64)
        left = max(0, len(word) - k)
        part[:left] = np.where(doc[k:] == doc[:left], word[k:], 0)
        shingle = mixed(shingle + part)
    place = np.arange(len(word)) - begin[doc]
    starts = (place == 0) | (place <= count[doc] - width)
    doc, shingle = doc[starts], shingle[starts]
    ends = np.cumsum(np.bincount(doc, minlength=len(texts)))
    sets = []
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        own = np.sort(shingle[a:b])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if b > a else own)
    return (np.concatenate(sets) if sets else shingle,
            np.cumsum([len(s) for s in sets], dtype=np.int64))


def sketches(sets: np.ndarray, ends: np.ndarray, size: int = SIZE) -> np.ndarray:
    """A row of ``size`` coordinates for each set; an empty set's row is left empty."""
    out = np.full(len(ends) * size, _EMPTY)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    for step in range(2 * size):
        if not len(sets):
            break
        drawn = mixed(sets + np.uint64((step + 1) * _GOLDEN % 2 ** 64))
        place = ((drawn >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64) \
            if step < size else step - size
        value = (drawn & np.uint64(2 ** 40 - 1)) | np.uint64(step << 50)
        np.minimum.at(out, owner * size + place, value)
        open_sets = (out.reshape(-1, size) == _EMPTY).any(axis=1)[owner]
        sets, owner = sets[open_sets], owner[open_sets]
    return out.reshape(-1, size)


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """A key for each band of each sketch; equal keys mean equal bands."""
    parts = rows.reshape(len(rows), bands, -1)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        key = mixed(key + parts[:, :, k])
    return key.view(np.int64)


def sketch_documents(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``set_key``, ``n_shingles``, ``bands`` and the short ``sketch`` of each row."""
    n_bands, n_rows = banding(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_held()
        for batch in slices(batches):
            sets, ends = shingle_sets(batch.column("text"), width)
            rows = sketches(sets, ends, n_bands * n_rows)
            sizes = np.diff(ends, prepend=0)
            keys = [xxhash.xxh3_128_digest(sets[a:b]) for a, b in zip(ends - sizes, ends)]
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (len(ends) + 1) * n_bands, n_bands), pa.int32()),
                pa.array(band_keys(rows, n_bands).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(sizes), bands,
                 pa.array([r.tobytes() for r in mixed(rows).astype(np.uint8)], pa.binary())],
                ["doc_id", "set_key", "n_shingles", "bands", "sketch"])

    return documents.mapInArrow(run, "doc_id long, set_key binary, n_shingles long, "
                                     "bands array<long>, sketch binary")


def document_sets(documents: DataFrame, width: int, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and the full set of shingle hashes of all documents in ``wanted``, a stored table.

    A filter of the wanted ids goes to every task, so no text is shuffled.  It may let a few
    other documents through.
    """
    held = documents.sparkSession.sparkContext.broadcast(HashFilter.of(wanted, "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_held()
        for batch in slices(batches):
            ids = pc.fill_null(batch.column("doc_id"), 0).to_numpy()
            batch = batch.filter(pc.and_(pa.array(held.value(ids)),
                                         batch.column("doc_id").is_valid()))
            sets, ends = shingle_sets(batch.column("text"), width)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "items"])

    return documents.mapInArrow(run, "doc_id long, items array<long>")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back: computed once, safe from lost tasks."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node connected with it, for links ``(a, b)``.

    Each pass hooks every node to its smallest neighbour's smallest neighbour
    and keeps the links between different targets, until none is left.
    """
    links = stored(links.select("a", "b"), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        near = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                      .select(F.col("a").alias("node"), F.least("a", "b").alias("up")), "near")
        far = stored(near.join(near.select(F.col("node").alias("up"), F.col("up").alias("top")),
                               "up").select("node", "top"), "far")
        labels = far.withColumnRenamed("top", "label") if labels is None else stored(
            labels.join(far, labels["label"] == far["node"], "left")
            .select(labels["node"], F.coalesce("top", "label").alias("label")), "labels")
        links = stored(
            links.join(far.select(F.col("node").alias("a"), F.col("top").alias("x")), "a")
            .join(far.select(F.col("node").alias("b"), F.col("top").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels


def sketches_agree(percent: int) -> Column:
    """Whether ``a_sketch`` and ``b_sketch`` leave a link possible.

    They rule one out if they agree in fewer coordinates than a linked pair's
    do in all but three of 100,000 cases.
    """
    share = percent / 100
    n_bands, n_rows = banding(percent)
    size = n_bands * n_rows
    least = size * share - 4 * (size * share * (1 - share)) ** 0.5
    return F.expr(f"size(filter(sequence(1, {size}), i -> substring(a_sketch, i, 1) = "
                  f"substring(b_sketch, i, 1))) >= {least}")


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs that sizes and sketches leave possible."""
    for side in ("b", "a"):
        pairs = pairs.join(classes.select(F.col("node").alias(side),
                                          F.col("n_shingles").alias(f"{side}_size"),
                                          F.col("sketch").alias(f"{side}_sketch")), side)
    return (pairs
            .where(100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
            .where(sketches_agree(percent)).select("a", "b"))


def met_in_buckets(classes: DataFrame) -> DataFrame:
    """Each ``node`` with the ``first`` one of every bucket it shares, itself included.

    ``crowded`` tells whether they meet in a bucket of more than two.
    """
    bucket = Window.partitionBy("bucket")
    return (classes.select("node", F.explode("bands").alias("bucket"))
            .select("node", F.min("node").over(bucket).alias("first"),
                    F.count(F.lit(1)).over(bucket).alias("members"))
            .where("members > 1").groupBy("first", "node")
            .agg((F.max("members") > 2).alias("crowded")))


def differences(a: Column | str, b: Column | str) -> Column:
    """What only one of two arrays has."""
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def compared(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each of the ``stars`` with its set's ``size``, the ``diff`` from the first one's set,
    and whether the two are ``linked``.
    """
    own = stored(sets.join(stars.withColumnRenamed("node", "doc_id"), "doc_id")
                 .withColumnRenamed("doc_id", "node"), "star-sets")
    firsts = own.where("node = first").select("first", F.col("items").alias("first_items"))
    linked = (f"node <> first and {100 + percent}L * size(diff) <= "
              f"{100 - percent}L * (size(items) + size(first_items))")
    return (own.join(firsts, "first").withColumn("diff", differences("items", "first_items"))
            .select("first", "node", "crowded", F.size("items").cast("long").alias("size"),
                    "diff", F.expr(linked).alias("linked")))


def split_crowds(stars: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """The members of all crowds that lie in several components, as they differ from the crowd.

    ``diff`` is now the difference from the set of what most members have, so a
    first member that is unlike the others does no harm.  Two sets differ in
    both their ``diff`` but for what these share, so they are linked if the sum
    of their ``far`` is at most 2 * (100 + percent) for each shared item.
    """
    crowd = (stars.where("crowded").join(labels, "node", "left")
             .select("first", "node", "size", "diff", F.coalesce("label", "node").alias("label")))
    several = (crowd.groupBy("first")
               .agg(F.count(F.lit(1)).alias("members"), F.min("label").alias("low"),
                    F.max("label").alias("high"))
               .where("low < high").select("first", "members"))
    crowd = stored(crowd.join(several, "first"), "crowds")
    usual = (crowd.select("first", "members", F.explode("diff").alias("item"))
             .groupBy("first", "members", "item").agg(F.count(F.lit(1)).alias("having"))
             .where("2 * having > members")
             .groupBy("first").agg(F.collect_list("item").alias("usual")))
    return (crowd.join(usual, "first", "left")
            .withColumn("diff", F.when(F.col("usual").isNull(), F.col("diff"))
                        .otherwise(differences("diff", "usual")))
            .select("first", "node", "label", "diff",
                    F.expr(f"{100 + percent}L * size(diff) - {100 - percent}L * size")
                    .alias("far")))


def rare_meetings(shared: DataFrame, unit: int) -> DataFrame:
    """Pairs ``(first, a, b)`` of different components that share one of a member's rarest items.

    A member's ``items`` begin with the rarest.  A link shares at least ``needed`` of
    them, or ``needed_outside`` if the other one lies outside of the middle's component.
    So it can't do without the first ones up to there.
    """
    def rarest(needed: str) -> Column:
        return F.explode(F.expr(f"slice(items, 1, size(items) - int({needed}) + 1)")).alias("item")

    rare = (shared.where("size(items) >= needed_outside")
            .select("first", "node", "label", "far", F.size("items").alias("most"),
                    rarest("needed_outside")))
    others = (shared.where("outside and size(items) >= needed")
              .select("first", F.col("node").alias("other"), F.col("label").alias("other_label"),
                      F.col("far").alias("other_far"), F.size("items").alias("other_most"),
                      rarest("needed")))
    return (rare.join(others, ["first", "item"])
            .where("label <> other_label")
            .where(f"far + other_far <= {unit} * least(most, other_most)")
            .select("first", F.least("node", "other").alias("a"),
                    F.greatest("node", "other").alias("b")).distinct())


def crowd_links(crowd: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the components of each crowd, given by ``split_crowds``.

    Members near enough to the most usual one are linked with it for certain.
    Any other link has a member outside of that one's component, and the two
    share some differences from the crowd.  So many are needed that one of them
    is among the rarest few of either member; only those are looked up.
    """
    unit = 2 * (100 + percent)
    middle = crowd.groupBy("first").agg(F.min(F.struct("far", "node", "label")).alias("middle"))
    crowd = stored(crowd.join(middle, "first").withColumn("sure", F.expr("far + middle.far <= 0"))
                   .withColumn("outside", F.expr("not sure and label <> middle.label")), "far")
    sure = crowd.where("sure and label <> middle.label").select(F.col("middle.node").alias("a"),
                                                                F.col("node").alias("b"))
    nearest = crowd.where("outside").groupBy("first").agg(F.min("far").alias("nearest"))
    having = F.count(F.lit(1)).over(Window.partitionBy("first", "item"))

    def needed(other: str) -> Column:
        return F.greatest(F.lit(1), F.ceil((F.col("far") + F.col(other)) / unit))

    shared = stored(
        crowd.join(nearest, "first")
        .select("first", "node", "label", "far", "outside", F.explode("diff").alias("item"),
                needed("middle.far").alias("needed"), needed("nearest").alias("needed_outside"))
        .withColumn("having", having).where("having > 1")
        .groupBy("first", "node", "label", "far", "outside", "needed", "needed_outside")
        .agg(F.sort_array(F.collect_list(F.struct("having", "item"))).alias("items"))
        .withColumn("items", F.col("items.item")), "shared")
    pairs = rare_meetings(shared, unit)
    for side in ("a", "b"):
        pairs = pairs.join(shared.select("first", F.col("node").alias(side),
                                         F.col("far").alias(f"{side}_far"),
                                         F.col("items").alias(f"{side}_items")), ["first", side])
    both = F.size(F.array_intersect("a_items", "b_items"))
    return sure.union(pairs.where(F.col("a_far") + F.col("b_far") <= unit * both).select("a", "b"))


def group_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` hundredths of their union.  ``component_id`` is the
    smallest id reachable over links, the document's own included, and only the
    document with that id is kept.  A text of fewer words is one shingle.  A null
    or empty text has no shingles and no links.  Ids must be unique, but for
    rows repeated whole, which share their result.  A row without an id takes
    its component from equal texts and is kept if there is none.  Other columns
    are ignored.
    """
    ship_package(documents.sparkSession)
    documents = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    rows = stored(sketch_documents(documents, width, percent), "sketches")
    classes = stored(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "sketch")).alias("first"))
        .select("set_key", F.col("first.doc_id").alias("node"), "first.n_shingles",
                "first.bands", "first.sketch"), "classes")
    met = stored(met_in_buckets(classes), "met")
    alone = met.where("not crowded")
    twos = stored(likely(alone.where("node <> first").select(F.col("first").alias("a"),
                                                             F.col("node").alias("b")),
                         classes, percent).select(F.col("a").alias("first"),
                                                  F.col("b").alias("node")), "twos")
    stars = stored(met.where("crowded")
                   .union(twos.select("first", "node", F.lit(False)))
                   .union(alone.where("node = first").join(twos, "first", "left_semi")), "stars")
    sets = document_sets(documents, width, stars.select(F.col("node").alias("doc_id"))) \
        .dropDuplicates(["doc_id"])
    stars = stored(compared(stars, sets, percent), "compared")
    links = stars.where("linked").select(F.col("first").alias("a"), F.col("node").alias("b"))
    labels = components(links)
    more = stored(crowd_links(split_crowds(stars, labels, percent), percent), "crowd-links")
    if not more.isEmpty():
        labels = components(links.union(more))
    found = stored(classes.select("set_key", "node").join(labels, "node", "left")
                   .select("set_key", F.coalesce("label", "node").alias("component")), "found")
    component = F.coalesce("component", "doc_id")
    return (rows.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept")))
