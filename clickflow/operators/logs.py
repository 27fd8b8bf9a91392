"""Raw text to positional columns, and positional strings to typed columns.

* :func:`repack_lines` splits landed tab-separated lines into ``_c0.._cN``
  string columns, values unchanged.
* :func:`quarantine_lines` names the lines that are not well-formed.
* :func:`parse_logs` names and types the positional strings.
* :func:`parse_error_report` counts present values that parsing rejects.

Everything here is one projection (plus a filter) over the input, so it runs
in a single stage with no shuffle and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.parsing import (
    day_to_date,
    field_at,
    parse_count,
    parse_hex_key,
    split_fields,
    strip_carriage_return,
)
from clickflow.spec import DEFAULT_SPEC, FeatureSpec

HEADER_FIRST_FIELD = "label"


def repack_lines(lines: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                 line_col: str = "line", day_col: str = "day") -> DataFrame:
    """One row per non-blank line: positional string fields and the line's day.

    A trailing carriage return is dropped first; a line that is then empty is
    blank and skipped.  Empty fields are NULL, missing trailing fields are
    NULL and fields beyond the spec's width are dropped.  Header lines and
    repeated lines are kept as ordinary rows.
    """
    text = strip_carriage_return(line_col)
    fields = split_fields(F.col("__text"))
    cols = [field_at(fields, i).alias(name) for i, name in enumerate(spec.raw_columns)]
    return (lines.select(text.alias("__text"), F.col(day_col).alias(spec.day_col))
            .where(F.col("__text") != F.lit(""))
            .select(*cols, spec.day_col))


def line_problem(line: str | Column, width: int) -> Column:
    """Why a raw line is not well-formed, or NULL for a good line.

    The first reason that applies wins: ``blank``, ``header`` (first field is
    ``label``), ``short`` (fewer than ``width`` fields), ``long`` (more).
    """
    text = strip_carriage_return(line)
    fields = split_fields(text)
    n = F.size(fields)
    return (F.when(text == F.lit(""), F.lit("blank"))
            .when(F.get(fields, F.lit(0)) == F.lit(HEADER_FIRST_FIELD), F.lit("header"))
            .when(n < width, F.lit("short"))
            .when(n > width, F.lit("long")))


def quarantine_lines(lines: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Malformed lines with their reason, one row per landed line."""
    return (lines.select("source_file", "line_no", "day",
                         line_problem("line", spec.raw_width).alias("reason"), "line")
            .where(F.col("reason").isNotNull()))


def well_formed_lines(lines: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Lines with exactly the spec's width and no header, ready to repack."""
    return lines.where(line_problem("line", spec.raw_width).isNull())


def parse_logs(raw: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed log from the repacked positional strings.

    ``date`` is the base date plus the day number; the label and counts are
    ints when they are ``-?[0-9]+`` (spaces trimmed) within range; keys are
    1 to 16 hex digits read as bigint.  Anything else is NULL.
    """
    raw_cols = spec.raw_columns
    n_dense = len(spec.dense)
    cols = [day_to_date(spec.day_col, spec.base_date).alias(spec.date_col),
            parse_count(raw_cols[0]).alias(spec.label)]
    cols += [parse_count(raw_cols[1 + i]).alias(name) for i, name in enumerate(spec.dense)]
    cols += [parse_hex_key(raw_cols[1 + n_dense + i]).alias(name)
             for i, name in enumerate(spec.sparse)]
    return raw.select(*cols)


def parse_error_report(raw: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                       examples: int = 3) -> DataFrame:
    """Per day and raw column: present values, rejected values and examples.

    A value is present when not NULL (an empty string is present) and bad
    when parsing turns it into NULL.  ``examples`` lists up to three distinct
    bad values, smallest first.  Only (day, column) pairs with a bad value
    are reported.  The report reads the log; it drops nothing.
    """
    n_counts = 1 + len(spec.dense)
    keys = [spec.day_col, "column"]
    checks = []
    for i, c in enumerate(spec.raw_columns):
        parsed = parse_count(c) if i < n_counts else parse_hex_key(c)
        checks.append((c, F.col(c).isNotNull() & parsed.isNull()))
    # Counts: one aggregate per day with two conditional counts per column,
    # so the log is never multiplied by the number of columns.
    aggs = []
    for c, bad in checks:
        aggs += [F.count(c).alias(f"{c}__present"), F.count(F.when(bad, 1)).alias(f"{c}__bad")]
    per_day = raw.groupBy(spec.day_col).agg(*aggs)
    totals = per_day.select(spec.day_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__present").alias("present"),
                 F.col(f"{c}__bad").alias("bad")) for c, _ in checks])).alias("s")) \
        .select(spec.day_col, "s.*")
    # Examples: only the rejected values are turned into rows, deduplicated,
    # and the smallest few kept per (day, column) by a top-k window, which
    # Spark limits per group before the shuffle.
    rejected = F.filter(F.array(*[F.struct(F.lit(c).alias("column"),
                                           F.col(c).alias("value"), bad.alias("bad"))
                                  for c, bad in checks]), lambda x: x["bad"])
    order = Window.partitionBy(*keys).orderBy("value")
    smallest = (raw.select(spec.day_col, F.explode(rejected).alias("s"))
                .select(spec.day_col, "s.column", "s.value").distinct()
                .withColumn("__n", F.row_number().over(order))
                .where(F.col("__n") <= examples)
                .groupBy(*keys)
                .agg(F.array_sort(F.collect_list("value")).alias("examples")))
    return (totals.where(F.col("bad") > 0)
            .join(smallest, keys, "left")
            .select(spec.day_col, "column", F.col("present").cast("bigint"),
                    F.col("bad").cast("bigint"), "examples"))
