"""Mix sources to target weights, repeating no source more often than allowed.

The mix has as many words as all documents together.  Each source's share of them
follows its weight, like water that fills vessels evenly, but a source stops at
``most_epochs`` times its own words, and what it leaves over rises in the others.

A source whose target is 2.4 times its words gives every document twice.  The
missing 0.4 come from documents in a seeded random order: those before the
remaining words run out are taken once more, and the one where they do is cut.
So each source meets its target, and a rerun takes the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"


def total_before(rows: DataFrame, group: list[str], order: list[Column], value: str,
                 name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come earlier.

    The rows are stored in balanced ranges of ``group`` and ``order``, so a large
    group is summed up by many tasks.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "ordered-rows")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(n, *group, *order)
     .withColumn("_range", F.spark_partition_id()).write.parquet(path))
    stored = spark.read.parquet(path)
    keys = [*group, "_range"]
    earlier = (Window.partitionBy(*(group or [F.lit(0)])).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (stored.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    within = (Window.partitionBy(*keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (stored.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, same)
            .select(*rows.columns, (F.col("_start") + F.col(name)).alias(name)))


def fill_targets(sources: DataFrame, most_epochs: int) -> DataFrame:
    """Add ``target`` words to sources with a ``weight`` and ``source_size``.

    The level is what a source gets for each unit of weight.  Sources that would
    pass their limit are held there, which raises the level of the others, until no
    further one passes it.  Targets add up to all words, unless only sources at
    their limit have a weight.
    """
    limit = F.col("source_size") * most_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, below = 0.0, None
    while True:
        full = F.lit(False) if below is None else F.col("weight") * F.lit(level) >= limit
        fixed, weight, free = sources.agg(
            F.sum(F.when(full, limit).otherwise(0)),
            F.sum(F.when(~full, F.col("weight")).otherwise(0)).cast("double"),
            F.count(F.when(~full & (F.col("weight") > 0), 1))).first()
        if not free or free == below:
            break
        level, below = (total - fixed) / weight, free
    return sources.withColumn("target", F.least(
        F.col("weight") * F.lit(level), limit).cast("double"))


def mix_documents(documents: DataFrame, weights: DataFrame, most_epochs: int = 3,
                  seed: int = 0) -> DataFrame:
    """How often the mix takes each document, in words.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  ``weights`` holds a row ``(source, weight)`` for each source to take,
    where null is a source like others.  Weights are read with six decimals; a source
    without a row gives nothing.

    Returns ``doc_id``, ``size`` (words of the text, 0 for null), ``source_size``,
    ``target`` (words wanted of the source) and ``taken`` (words that the mix takes of
    the document: whole repetitions and, for at most one document of each source, a
    first part).  Repeated rows are taken each; an empty table gives no rows.
    """
    spark = documents.sparkSession
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0))
    path = scratch_path(spark, "document-sizes")
    documents.select("doc_id", F.col("source").cast("string").alias("source"),
                     words.cast("long").alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)

    given = weights.select(F.col("source").cast("string").alias("_source"),
                           F.col("weight").cast("decimal(18,6)").alias("weight"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    path = scratch_path(spark, "source-sizes")
    (totals.join(given, F.col("source").eqNullSafe(F.col("_source")), "left")
     .select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight"))
     .write.parquet(path))
    targets = (fill_targets(spark.read.parquet(path), most_epochs)
               .select(F.col("source").alias("_source"), "source_size", "target"))

    drawn = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    ordered = total_before(drawn, ["source"], [F.col("draw"), F.col("doc_id")], "size", "before")
    wanted = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0,
                   F.floor(wanted / F.col("source_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(
        F.col("size"), wanted - F.col("whole") * F.col("source_size") - F.col("before")))
    return (ordered.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("whole", whole)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + rest).cast("long").alias("taken")))


def repeat_texts(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The texts of a mix: ``doc_id``, ``copy`` (from 1) and ``text``, a row for each repetition.

    ``mixed`` is the result of :func:`mix_documents` for documents with unique ids.  The
    text of a cut repetition is its first words, joined by spaces.
    """
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    first = F.slice(F.regexp_extract_all(F.col("text"), F.lit(f"({WORD})")), 1, left.cast("int"))
    return (documents.select("doc_id", F.col("text").cast("string").alias("text"))
            .join(mixed.where("taken > 0").select("doc_id", "size", "taken"), "doc_id")
            .withColumn("copy", F.explode(F.sequence(
                F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
            .select("doc_id", "copy", F.when(left >= F.col("size"), F.col("text"))
                    .otherwise(F.array_join(first, " ")).alias("text")))
