"""Column layout of the click log and the shape of the click model.

A click log row is one ad impression: a 0/1 click label, ``dense`` count
features and ``sparse`` hashed categorical tokens.  Every schema and column
list in the package is generated from a :class:`FeatureSpec`, so the same
operators work for other layouts too.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


def _names(prefix: str, start: int, stop: int) -> tuple[str, ...]:
    return tuple(f"{prefix}{i}" for i in range(start, stop))


@dataclass(frozen=True)
class FeatureSpec:
    """Names of the label, count and categorical columns of a log."""

    label: str = "label"
    dense: tuple[str, ...] = field(default_factory=lambda: _names("f", 1, 14))
    sparse: tuple[str, ...] = field(default_factory=lambda: _names("f", 14, 40))
    date_col: str = "date"
    day_col: str = "day"
    base_date: str = "2023-01-01"

    @property
    def raw_width(self) -> int:
        """Number of positional fields in a raw line."""
        return 1 + len(self.dense) + len(self.sparse)

    @property
    def raw_columns(self) -> list[str]:
        return [f"_c{i}" for i in range(self.raw_width)]

    @property
    def index_columns(self) -> list[str]:
        return [f"{c}_idx" for c in self.sparse]

    def raw_schema(self) -> T.StructType:
        """All-string positional schema of the repacked log, plus ``day``."""
        fields = [T.StructField(c, T.StringType()) for c in self.raw_columns]
        fields.append(T.StructField(self.day_col, T.StringType()))
        return T.StructType(fields)

    def typed_schema(self) -> T.StructType:
        fields = [T.StructField(self.date_col, T.DateType()),
                  T.StructField(self.label, T.IntegerType())]
        fields += [T.StructField(c, T.IntegerType()) for c in self.dense]
        fields += [T.StructField(c, T.LongType()) for c in self.sparse]
        return T.StructType(fields)

    def encoded_columns(self) -> list[str]:
        return [self.date_col, self.label, *self.dense, *self.index_columns]


DEFAULT_SPEC = FeatureSpec()

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("key", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("frequency_rank", T.IntegerType()),
    T.StructField("frequency_share_pct", T.DoubleType()),
    T.StructField("frequency_cumsum_share_pct", T.DoubleType()),
])

# Default pruning before encoding: keep at most this many keys per feature,
# and only keys within this cumulative share.
DEFAULT_MAX_RANK = 100_000
DEFAULT_MAX_COVERAGE = 0.95

# Extra embedding rows a model reserves beyond the largest encoded index.
DEFAULT_HEADROOM = 100


@dataclass(frozen=True)
class ModelSpec:
    """Sizes of the click model: dense tower, embeddings and final tower."""

    embedding_dim: int = 64
    dense_in: int = 13
    dense_layers: tuple[int, ...] = (512, 256, 64)
    final_layers: tuple[int, ...] = (512, 512, 256, 1)
    sparse_features: tuple[str, ...] = DEFAULT_SPEC.sparse
    max_rank: int | None = DEFAULT_MAX_RANK
    max_coverage: float | None = DEFAULT_MAX_COVERAGE
    learning_rate: float = 0.01
    train_embeddings: bool = False

    def __post_init__(self):
        if not self.dense_layers or self.dense_layers[-1] != self.embedding_dim:
            raise ValueError(
                f"last dense layer must equal embedding_dim={self.embedding_dim}, "
                f"got {self.dense_layers}")
        if len(self.final_layers) < 2:
            raise ValueError("the final tower needs at least two layers")
        if self.final_layers[-1] != 1:
            raise ValueError("the last final layer must have one output")

    @property
    def n_pairs(self) -> int:
        f = len(self.sparse_features) + 1
        return f * (f - 1) // 2

    @property
    def interaction_width(self) -> int:
        return self.embedding_dim + self.n_pairs

    def layer_shapes(self) -> dict[str, tuple[int, int]]:
        """``{stack.L: (out, in)}`` for every linear layer, in forward order."""
        shapes = {}
        fan_in = self.dense_in
        for i, out in enumerate(self.dense_layers):
            shapes[f"dense.{i}"] = (out, fan_in)
            fan_in = out
        fan_in = self.interaction_width
        for i, out in enumerate(self.final_layers):
            shapes[f"final.{i}"] = (out, fan_in)
            fan_in = out
        return shapes

    def n_parameters(self) -> int:
        return sum(o * i + o for o, i in self.layer_shapes().values())
