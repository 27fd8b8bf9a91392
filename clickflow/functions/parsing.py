"""Column expressions that type the raw string fields of a click log.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and work the same with ANSI mode on or off: a malformed value
becomes NULL instead of failing the job or being half-read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count is an optional minus and ASCII digits; a key is 1 to 16 hex digits.
# ``\z`` anchors at the very end, so a trailing newline never slips through.
COUNT_PATTERN = r"^-?[0-9]+\z"
HEX_KEY_PATTERN = r"^[0-9a-fA-F]{1,16}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: str | Column) -> Column:
    """Field trimmed of ASCII spaces, as int if it is ``-?[0-9]+`` in range."""
    t = F.btrim(_col(c), F.lit(" "))
    return F.when(t.rlike(COUNT_PATTERN), t.try_cast("int"))


def parse_hex_key(c: str | Column) -> Column:
    """1 to 16 hex digits read in base 16, as bigint if within range."""
    s = _col(c)
    return F.when(s.rlike(HEX_KEY_PATTERN), F.conv(s, 16, 10).try_cast("bigint"))


def day_to_date(day: str | Column, base_date: str = "2023-01-01") -> Column:
    """Day label ``DD`` to the date ``base_date + DD`` days."""
    return F.date_add(F.lit(base_date).cast("date"), _col(day).try_cast("int"))


def day_label(day: int | str) -> str:
    """A day number padded to at least two digits: 5 -> ``05``, 100 -> ``100``."""
    return f"{int(day):02d}" if not isinstance(day, str) or day.isdigit() else day


def date_to_day_label(date: str, base_date: str = "2023-01-01") -> str:
    """Inverse of :func:`day_to_date` for one date given as ``YYYY-MM-DD``."""
    import datetime as dt

    delta = dt.date.fromisoformat(str(date)) - dt.date.fromisoformat(base_date)
    return day_label(delta.days)


def strip_carriage_return(line: str | Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF line endings."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_fields(line: str | Column) -> Column:
    """Tab-separated fields of a line, keeping trailing empty fields."""
    return F.split(_col(line), "\t", -1)


def field_at(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line; missing or empty is NULL."""
    return F.nullif(F.get(fields, F.lit(i)), F.lit(""))
