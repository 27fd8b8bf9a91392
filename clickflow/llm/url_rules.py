"""Judge URLs by block and allow rules on hosts and paths.

A URL is expanded into every expression that a rule could be written as: each
suffix of its host with each prefix of its path.  Expressions meet the rules by
an equi-join on a short hash prefix, the full digest confirms the match, and
the longest rule wins.  URLs are judged once per distinct host and path.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of the digest that expressions and rules are joined on.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column, most_labels: int) -> Column:
    """The host and its parent domains of at most ``most_labels`` labels."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                       lambda n: F.array_join(F.slice(labels, -n, n), "."))


def path_prefixes(path: Column, most_parts: int) -> Column:
    """The path itself and its starts that end in ``/``, of at most ``most_parts`` parts."""
    parts = F.split(path, "/")
    starts = F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most_parts))),
                         lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"),
                                            F.when(n > 0, "/").otherwise("")))
    return F.array_distinct(F.concat(starts, F.array(path)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the winning ``rule`` and the ``verdict`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the URL's path is the rule's, or starts with it and
    the rule's ends in ``/``; an empty rule path fits all.  The longest rule
    wins; of equally long ones that with the longer host, then ``block``.  A
    URL that no rule fits gets ``default``.  A null URL, or one without
    ``://``, has an empty host and path, which no rule fits.  Rules with a null
    or an empty host are ignored, repeated pages give a row each, and other
    columns are ignored.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    rules = rules.select("host", "path", "verdict").dropna().where("host <> ''")
    labels, parts = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)),
        F.coalesce(F.max(F.size(F.split("path", "/"))), F.lit(0))).first()
    text = F.concat(F.col("host"), F.col("path"))
    digest = F.sha2(F.concat_ws("\n", "host", "path"), 256)
    rules = rules.select(
        digest.alias("digest"), F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"),
        F.struct(F.length(text).alias("length"), F.length("host").alias("host_length"),
                 (F.col("verdict") == "block").alias("blocks"), text.alias("rule"),
                 F.col("verdict")).alias("found"))
    urls = parsed.select("host", "path").where("host <> ''").distinct()
    expressions = (urls
                   .withColumn("suffix", F.explode(host_suffixes(F.col("host"), labels)))
                   .withColumn("start", F.explode(path_prefixes(F.col("path"), parts)))
                   .withColumn("full", F.sha2(F.concat_ws("\n", "suffix", "start"), 256))
                   .select("host", "path", "full",
                           F.substring("full", 1, PREFIX_DIGITS).alias("prefix")))
    judged = (expressions.join(rules, "prefix").where("full = digest")
              .groupBy("host", "path").agg(F.max("found").alias("found")))
    return (parsed.join(judged, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.lit(default)).alias("verdict")))
