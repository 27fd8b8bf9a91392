"""Find license notices among the lines of documents.

Each line is normalised to lower-case words and compared with license templates
by the Dice coefficient of their word pairs.  A template whose count of word
pairs lies too far from the line's can't reach the wanted coefficient and is
left out before any comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual short notices by license.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0",
     "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
]


def normalised(text: Column) -> Column:
    """Lower-case words between single spaces; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def word_pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b)))


def find_notices(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                 least: float = 0.8) -> DataFrame:
    """``doc_id``, ``license`` and ``likeness`` of the best notice of every document.

    ``license`` is null and ``likeness`` 0 if no line reaches ``least``, as in
    null and empty texts.  Of equally good notices the last name wins.
    Repeated rows give a row each; other columns are ignored.  ``notices`` are
    a short list of names and texts of two words or more.
    """
    spark = documents.sparkSession
    pairs = [(name, sorted({f"{a} {b}" for a, b in zip(words, words[1:])})) for name, words in (
        (name, words) for name, words in zip(
            [n for n, _ in notices],
            [r[0] for r in spark.createDataFrame([(i, t) for i, (_, t) in enumerate(notices)],
                                                 "i int, text string")
             .orderBy("i").select(F.split(F.trim(normalised(F.col("text"))), " ")).collect()]
            if notices else []))]
    pairs = [(name, p) for name, p in pairs if p]
    if not pairs:
        return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                F.lit(None).cast("string").alias("license"),
                                F.lit(0.0).alias("likeness"))
    # A pair count n can reach the coefficient with m pairs only if least <= 2 min / (n + m).
    reach = least / (2 - least)
    fewest = min(len(p) for _, p in pairs) * reach
    most = max(len(p) for _, p in pairs) / reach
    templates = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(len(p)).alias("size"),
                                   F.array(*map(F.lit, p)).alias("pairs")) for name, p in pairs])

    def best(line: Column) -> Column:
        size = F.size(line)
        near = F.filter(templates, lambda t: (t["size"] >= size * reach)
                        & (t["size"] <= size / reach))
        return F.array_max(F.transform(near, lambda t: F.struct(
            (2 * F.size(F.array_intersect(line, t["pairs"])) / (size + t["size"])).alias("dice"),
            t["name"].alias("name"))))

    lines = F.transform(F.split(normalised(F.coalesce("text", F.lit(""))), "\n"),
                        lambda x: F.split(F.trim(x), " "))
    # Repeated pairs only make a line longer than its distinct pairs.
    lines = F.filter(lines, lambda words: F.size(words) > fewest)
    found = (documents
             .select(F.col("doc_id").cast("long").alias("doc_id"), lines.alias("lines"))
             .select("doc_id", F.filter(F.transform("lines", word_pairs),
                                        lambda p: F.size(p).between(fewest, most)).alias("lines"))
             .select("doc_id", F.array_max(F.transform("lines", best)).alias("best")))
    good = F.col("best.dice") >= least
    return found.select("doc_id", F.when(good, F.col("best.name")).alias("license"),
                        F.when(good, F.col("best.dice")).otherwise(0.0).alias("likeness"))
