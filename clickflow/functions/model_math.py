"""Column expressions for model inputs and the click loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Index of a categorical value: 0 for a missing value, 1 for an unknown or
# pruned key, and rank + 1 for a kept key (so the most frequent key is 2).
MISSING_INDEX = 0
UNKNOWN_INDEX = 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_index(key: str | Column, kept_index: str | Column) -> Column:
    """Index from a key and its dictionary index (NULL when not kept)."""
    return (F.when(_col(key).isNull(), F.lit(MISSING_INDEX))
            .otherwise(F.coalesce(_col(kept_index), F.lit(UNKNOWN_INDEX)))
            .cast("int"))


def log_count(c: str | Column) -> Column:
    """Model transform of a count: ``ln(x + 3)``, and 0 if NULL or x <= -3.

    The cast to double comes first, so the largest int does not overflow.
    """
    x = _col(c)
    return F.when(x.isNull() | (x <= -3), F.lit(0.0)).otherwise(
        F.log(x.cast("double") + F.lit(3.0)))


def dense_vector(cols) -> Column:
    """Transformed counts packed in order as ``array<float>``."""
    return F.array(*[log_count(c) for c in cols]).cast("array<float>")


def log_loss(logit: str | Column, label: str | Column) -> Column:
    """Binary cross-entropy of a logit, finite for any logit."""
    z = _col(logit).cast("double")
    y = _col(label).cast("double")
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def sigmoid(logit: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(logit).cast("double")))
