"""Scoring with a saved click model as Spark jobs.

A checkpoint is three tables: a one-row spec per model, the layer weights
(one row per output unit of a weight matrix, or one row per bias, with Adam
moments), and the embedding vectors ``(feature, idx, vector)``.

* Layer weights are small and bounded by the spec, so they are checked,
  collected once and broadcast to the Python workers.
* Embedding tables up to ``TABLE_BUDGET_BYTES`` are broadcast as float32
  arrays, and workers gather each row's vectors from its 26 indices, so the
  log is never shuffled.  Larger tables reach the rows through joins: one
  broadcast of the hottest indices and a shuffle join for the cold rest.
  Either way, an index missing from its table fails the job.
* The per-row arithmetic runs in NumPy inside ``mapInArrow`` on batches of
  rows (see :mod:`clickflow.operators.network`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators import network
from clickflow.operators.encode import keyed_lookup
from clickflow.session import ship_package
from clickflow.spec import ModelSpec

# Embedding tables of at most this size are broadcast whole; every Python
# worker holds a copy.
TABLE_BUDGET_BYTES = 1 << 30

# Gradient sums that one task adds up in each level of the sum.
FAN_IN = 16

# Of larger tables, the part broadcast before cold indices are shuffle-joined.
DEFAULT_EMBEDDING_BUDGET_BYTES = 256 * 1024 * 1024

# Rows per NumPy chunk inside a worker, few enough for its arrays to stay in the processor's cache.
CHUNK_ROWS = 1024

# One partial sum: the rows it covers and its float64 gradient sums as bytes.
BLOB_SCHEMA = pa.schema([("rows", pa.int64()), ("grad", pa.binary())])


@dataclass
class Checkpoint:
    """Model sizes, layer weights and Adam state of one saved model."""

    model_id: int
    run_id: str
    step: int
    spec: ModelSpec
    dense: list = field(default_factory=list)   # [(W, b)] per dense layer
    final: list = field(default_factory=list)   # [(W, b)] per final layer
    adam: dict = field(default_factory=dict)    # name -> (m, v) arrays
    tables: Broadcast | None = None             # one array per sparse feature

    def layers(self) -> tuple[list, list]:
        return self.dense, self.final


def spec_from_row(row) -> ModelSpec:
    return ModelSpec(
        embedding_dim=int(row["embedding_dim"]), dense_in=int(row["dense_in"]),
        dense_layers=tuple(int(x) for x in row["dense_layers"]),
        final_layers=tuple(int(x) for x in row["final_layers"]),
        sparse_features=tuple(row["sparse_features"]),
        max_rank=row["max_rank"], max_coverage=row["max_coverage"],
        learning_rate=float(row["learning_rate"]),
        train_embeddings=bool(row["train_embeddings"]))


def select_spec_row(spec_df: DataFrame, model_id: int | None = None):
    """The spec row of ``model_id``, or of the only model when not given."""
    if model_id is not None:
        rows = spec_df.where(F.col("model_id") == F.lit(model_id)).collect()
        if not rows:
            raise ValueError(f"no model {model_id} in the spec table")
        return rows[0]
    rows = spec_df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError("the spec table holds several models; pass model_id")
    return rows[0]


def load_checkpoint(spec_df: DataFrame, weights_df: DataFrame,
                    model_id: int | None = None) -> Checkpoint:
    """Load and shape-check one model's layers (not its embeddings).

    Every tensor must be present with the shape its spec implies, or the
    load fails naming the first bad tensor.
    """
    row = select_spec_row(spec_df, model_id)
    spec = spec_from_row(row)
    mid = int(row["model_id"])
    rows = (weights_df.where(F.col("model_id") == F.lit(mid))
            .select("tensor", "row", "weights", "adam_m", "adam_v").collect())
    by_tensor: dict[str, dict[int, tuple]] = {}
    for r in rows:
        by_tensor.setdefault(r["tensor"], {})[int(r["row"])] = (
            r["weights"], r["adam_m"], r["adam_v"])
    ckpt = Checkpoint(model_id=mid, run_id=row["run_id"], step=int(row["step"]), spec=spec)
    for name, (out_n, in_n) in spec.layer_shapes().items():
        w_rows = by_tensor.get(f"{name}.weight", {})
        b_rows = by_tensor.get(f"{name}.bias", {})
        if sorted(w_rows) != list(range(out_n)) or any(len(v[0]) != in_n
                                                      for v in w_rows.values()):
            raise ValueError(f"tensor {name}.weight does not have shape [{out_n}, {in_n}]")
        if sorted(b_rows) != [0] or len(b_rows[0][0]) != out_n:
            raise ValueError(f"tensor {name}.bias does not have shape [{out_n}]")
        w = np.array([w_rows[i][0] for i in range(out_n)], dtype=np.float64)
        b = np.array(b_rows[0][0], dtype=np.float64)
        moments = []
        for k in (1, 2):
            mw = np.array([w_rows[i][k] for i in range(out_n)], dtype=np.float64)
            mb = np.array(b_rows[0][k], dtype=np.float64)
            if mw.shape != w.shape or mb.shape != b.shape:
                raise ValueError(f"Adam state of {name} does not match its weights")
            moments.append((mw, mb))
        ckpt.adam[name] = tuple(moments)
        (ckpt.dense if name.startswith("dense.") else ckpt.final).append((w, b))
    return ckpt


def embedding_table(vectors: DataFrame, model_id: int | None = None) -> DataFrame:
    """``(feature, key, value, order)`` lookup table of one model's vectors."""
    if model_id is not None:
        vectors = vectors.where(F.col("model_id") == F.lit(model_id))
    return vectors.select("feature", F.col("idx").cast("bigint").alias("key"),
                          F.col("vector").alias("value"),
                          F.col("idx").cast("bigint").alias("order"))


def table_sizes(vectors: DataFrame, model_id: int | None = None) -> dict[str, int]:
    """Rows per embedding table (one small aggregate)."""
    if model_id is not None:
        vectors = vectors.where(F.col("model_id") == F.lit(model_id))
    return {r["feature"]: int(r["n"]) for r in
            vectors.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}


def embedding_arrays(vectors: DataFrame, features: list[str], dim: int) -> list[np.ndarray]:
    """Each feature's table as a float32 array, after checking that it has no gaps.

    The rows travel as Arrow batches; callers check the tables' size first.
    """
    rows = vectors.select("feature", F.col("idx").cast("int"), "vector").toArrow()
    name = rows.column("feature").to_numpy()
    idx = rows.column("idx").to_numpy()
    lengths = pc.list_value_length(rows.column("vector")).to_numpy()
    if (lengths != dim).any():
        raise ValueError(f"an embedding vector does not have length {dim}")
    values = pc.list_flatten(rows.column("vector")).to_numpy().reshape(-1, dim)
    tables = []
    for feature in features:
        own = np.flatnonzero(name == feature)
        if not len(own) or (np.sort(idx[own]) != np.arange(len(own))).any():
            raise ValueError(f"embedding table of {feature} is not gapless from 0")
        table = np.empty((len(own), dim), np.float32)
        table[idx[own]] = values[own]
        tables.append(table)
    return tables


def with_embeddings(rows: DataFrame, vectors: DataFrame, ckpt: Checkpoint,
                    budget_bytes: int = TABLE_BUDGET_BYTES) -> DataFrame:
    """Make the vectors of ``sparse`` available to jobs over ``rows``.

    Tables within the budget are broadcast with the checkpoint and leave the
    rows as they are; larger ones are joined to the rows.
    """
    features, dim = list(ckpt.spec.sparse_features), ckpt.spec.embedding_dim
    sizes = table_sizes(vectors)
    if 4 * dim * sum(sizes.values()) > budget_bytes:
        return attach_embeddings(rows, "sparse", features, embedding_table(vectors), sizes, dim)
    ckpt.tables = rows.sparkSession.sparkContext.broadcast(
        embedding_arrays(vectors, features, dim))
    return rows


def attach_embeddings(rows: DataFrame, sparse_col: str, features: list[str],
                      table: DataFrame, sizes: dict[str, int], dim: int,
                      budget_bytes: int = DEFAULT_EMBEDDING_BUDGET_BYTES,
                      prefix: str = "__e") -> DataFrame:
    """Add ``{prefix}{i}``: the vector of feature i at ``sparse[i]``.

    Fails the job when an index has no vector in its feature's table.
    """
    idx_cols = [F.col(sparse_col)[i].cast("bigint").alias(f"__k{i}")
                for i in range(len(features))]
    out = rows.select("*", *idx_cols)
    lookups = [(f, f"__k{i}", f"{prefix}{i}") for i, f in enumerate(features)]
    budget_rows = max(1, budget_bytes // (4 * dim + 48))
    out = keyed_lookup(out, lookups, table, sizes, budget_rows, key_is_order=True)
    checked = []
    for i, f in enumerate(features):
        vec = F.col(f"{prefix}{i}")
        missing = F.concat(F.lit(f"index out of range for {f}: "),
                           F.col(f"__k{i}").cast("string"))
        checked.append(F.when(vec.isNull(), F.raise_error(missing)).otherwise(vec)
                       .alias(f"{prefix}{i}"))
    keep = [c for c in rows.columns]
    return out.select(*keep, *checked)


def _floats(batch, column: str) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=np.float64).reshape(batch.num_rows, -1)


def _vectors(batch, tables, n_features: int) -> np.ndarray:
    """[rows, features, dim] vectors, gathered from ``tables`` or attached to the rows."""
    if tables is None:
        return np.stack([_floats(batch, f"__e{i}") for i in range(n_features)], axis=1)
    idx = batch.column("sparse").flatten().to_numpy(zero_copy_only=False)
    return network.gather(tables.value, idx.reshape(batch.num_rows, -1))


def _lists(values: np.ndarray) -> pa.Array:
    """An array as nested Arrow lists, one per row."""
    out = pa.array(values.reshape(-1))
    for axis in range(values.ndim - 1, 0, -1):
        n, width = int(np.prod(values.shape[:axis])), values.shape[axis]
        out = pa.ListArray.from_arrays(
            pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32)), out)
    return out


def _chunks(batches, rows: int = CHUNK_ROWS):
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _scorer(layers_bc, tables, n_features: int, passthrough: list[str], output: str):
    """mapInArrow function computing logits, interactions, dense or embedded vectors."""

    def values(chunk):
        dense_layers, final_layers = layers_bc.value
        if output == "embedded":
            return _lists(_vectors(chunk, tables, n_features).astype(np.float32))
        dense = _floats(chunk, "dense")
        if output == "v0":
            return _lists(network.dense_tower(dense, dense_layers))
        emb = _vectors(chunk, tables, n_features)
        if output == "logit":
            return pa.array(network.forward(dense, emb, dense_layers, final_layers))
        return _lists(network.interactions(network.dense_tower(dense, dense_layers), emb)[0])

    def run(batches):
        for chunk in _chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [chunk.column(c) for c in passthrough] + [values(chunk)],
                names=passthrough + [output])

    return run


def broadcast_layers(spark: SparkSession, ckpt: Checkpoint):
    return spark.sparkContext.broadcast(ckpt.layers())


OUTPUT_TYPES = {"logit": "double", "z": "array<double>", "v0": "array<double>",
                "embedded": "array<array<float>>"}


def _model_columns(rows: DataFrame, ckpt: Checkpoint, extra: list[str]) -> DataFrame:
    """The columns that a model job reads, each once."""
    vectors = ["sparse"] if ckpt.tables is not None else [c for c in rows.columns
                                                          if c.startswith("__e")]
    return rows.select(*dict.fromkeys([*extra, "dense", *vectors]))


def apply_model(rows: DataFrame, ckpt: Checkpoint, output: str = "logit",
                passthrough: tuple[str, ...] = ("date", "label")) -> DataFrame:
    """Run the model over rows that :func:`with_embeddings` prepared.

    ``output`` is ``logit`` (double), ``z`` (interaction features), ``v0``
    (dense tower output, which needs no embeddings) or ``embedded`` (the
    vectors of ``sparse``), each next to the passthrough columns.
    """
    spark = rows.sparkSession
    ship_package(spark)
    out_type = T.StructType.fromDDL(f"x {OUTPUT_TYPES[output]}")["x"].dataType
    schema = T.StructType([rows.schema[c] for c in passthrough] + [T.StructField(output, out_type)])
    fn = _scorer(broadcast_layers(spark, ckpt), ckpt.tables, len(ckpt.spec.sparse_features),
                 list(passthrough), output)
    return _model_columns(rows, ckpt, list(passthrough)).mapInArrow(fn, schema)


def _gradient_blobs(layers_bc, tables, n_features: int):
    """mapInArrow function: one row per task with its row count and gradient sums."""

    def run(batches):
        dense_layers, final_layers = layers_bc.value
        total, sums = 0, 0.0
        for chunk in _chunks(batches):
            label = np.asarray(chunk.column("label").to_numpy(zero_copy_only=False), np.float64)
            _, dg, fg, _ = network.gradient_sums(
                _floats(chunk, "dense"), _vectors(chunk, tables, n_features), label,
                dense_layers, final_layers)
            sums = sums + np.concatenate([a.ravel() for w, b in dg + fg for a in (w, b)])
            total += chunk.num_rows
        if total:
            yield pa.RecordBatch.from_pydict({"rows": [total], "grad": [sums.tobytes()]},
                                             schema=BLOB_SCHEMA)

    return run


def _add_blobs(batches):
    """mapInArrow function: add every blob of a partition into one."""
    import pyarrow as pa

    total, sums = 0, None
    for batch in batches:
        for n, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            g = np.frombuffer(blob, dtype=np.float64)
            sums = g.copy() if sums is None else sums + g
            total += n
    if total:
        yield pa.RecordBatch.from_pydict({"rows": [total], "grad": [sums.tobytes()]},
                                         schema=BLOB_SCHEMA)


def _split_blob(shapes: list[tuple[str, int, int]]):
    """mapInArrow function: the final sum as one mean-gradient row per weight row."""

    def run(batches):
        import pyarrow as pa

        total, sums = 0, None
        for batch in batches:
            for n, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                g = np.frombuffer(blob, dtype=np.float64)
                sums = g.copy() if sums is None else sums + g
                total += n
        if not total:
            return
        mean = sums / total
        tensors, rows, values, pos = [], [], [], 0
        for name, out_n, in_n in shapes:
            for r in range(out_n):
                tensors.append(f"{name}.weight")
                rows.append(r)
                values.append(mean[pos:pos + in_n].tolist())
                pos += in_n
            tensors.append(f"{name}.bias")
            rows.append(0)
            values.append(mean[pos:pos + out_n].tolist())
            pos += out_n
        yield pa.RecordBatch.from_pydict(
            {"tensor": tensors, "row": rows, "rows": [total] * len(rows), "grad": values},
            schema=pa.schema([("tensor", pa.string()), ("row", pa.int32()),
                              ("rows", pa.int64()), ("grad", pa.list_(pa.float64()))]))

    return run


def tree_sum(parts: DataFrame, add, tasks: int | None = None) -> DataFrame:
    """Add the partial sums of all tasks with ``add``, in levels, into one partition.

    ``add`` is a mapInArrow function that adds the sums of its partition.  In
    each level a task adds those of up to ``FAN_IN`` others; if the number of
    ``tasks`` behind ``parts`` is not known, the first level spreads their sums over
    the session's shuffle partitions.
    """
    n = tasks or FAN_IN * int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while n > 1:
        n = -(-n // FAN_IN)
        parts = (parts.withColumn("part", F.spark_partition_id() % n).repartition(n, "part")
                 .drop("part").mapInArrow(add, parts.schema))
    return parts


def batch_gradients(rows: DataFrame, ckpt: Checkpoint) -> DataFrame:
    """Mean log-loss gradient of every layer weight row over labelled ``rows``.

    Each task returns one blob of gradient sums; :func:`tree_sum` adds them, and
    the sum is divided by the count once at the end.  The result does not
    depend on partitioning.
    """
    spark = rows.sparkSession
    ship_package(spark)
    labelled = _model_columns(rows.where(F.col("label").isNotNull()), ckpt, ["label"])
    blobs = labelled.mapInArrow(
        _gradient_blobs(broadcast_layers(spark, ckpt), ckpt.tables,
                        len(ckpt.spec.sparse_features)), "rows bigint, grad binary")
    shapes = [(name, o, i) for name, (o, i) in ckpt.spec.layer_shapes().items()]
    return tree_sum(blobs, _add_blobs).mapInArrow(
        _split_blob(shapes), "tensor string, row int, rows bigint, grad array<double>")


def validate_checkpoint(spec_df: DataFrame, weights_df: DataFrame,
                        vectors_df: DataFrame) -> DataFrame:
    """Per model and item: whether every tensor and table has its expected shape.

    Items are every expected tensor name and every tensor present, plus
    ``spec`` and one ``embedding.<feature>`` per sparse feature.  Shapes are
    summarized per tensor with one aggregate; only these summaries and the
    small spec table reach the driver.
    """
    spark = spec_df.sparkSession
    shapes = weights_df.groupBy("model_id", "tensor").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("row").alias("distinct_rows"),
        F.min("row").alias("min_row"), F.max("row").alias("max_row"),
        F.min(F.size("weights")).alias("min_len"), F.max(F.size("weights")).alias("max_len"),
        F.sum(F.when((F.size("adam_m") != F.size("weights"))
                     | (F.size("adam_v") != F.size("weights")), 1).otherwise(0))
        .alias("bad_moments")).collect()
    tables = vectors_df.groupBy("model_id", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("idx").alias("distinct_idx"),
        F.min("idx").alias("lo"), F.max("idx").alias("hi"),
        F.min(F.size("vector")).alias("min_len"),
        F.max(F.size("vector")).alias("max_len")).collect()
    present = {(r["model_id"], r["tensor"]): r for r in shapes}
    by_table = {(r["model_id"], r["feature"]): r for r in tables}
    out = []
    for spec_row_ in spec_df.collect():
        mid = int(spec_row_["model_id"])
        dim = int(spec_row_["embedding_dim"])
        dense = [int(x) for x in spec_row_["dense_layers"]]
        final = [int(x) for x in spec_row_["final_layers"]]
        features = list(spec_row_["sparse_features"])
        n_pairs = (len(features) + 1) * len(features) // 2
        expected = {}
        fan_in = int(spec_row_["dense_in"])
        for i, o in enumerate(dense):
            expected[f"dense.{i}.weight"] = (o, fan_in)
            expected[f"dense.{i}.bias"] = (1, o)
            fan_in = o
        fan_in = dim + n_pairs
        for i, o in enumerate(final):
            expected[f"final.{i}.weight"] = (o, fan_in)
            expected[f"final.{i}.bias"] = (1, o)
            fan_in = o
        names = list(expected) + sorted(t for m, t in present if m == mid and t not in expected)
        for name in names:
            r = present.get((mid, name))
            ok = False
            if r is not None and name in expected:
                out_n, length = expected[name]
                ok = (r["n_rows"] == out_n and r["distinct_rows"] == out_n
                      and r["min_row"] == 0 and r["max_row"] == out_n - 1
                      and r["min_len"] == length and r["max_len"] == length
                      and r["bad_moments"] == 0)
            out.append((mid, name, bool(ok)))
        out.append((mid, "spec", bool(dense and dense[-1] == dim and final and final[-1] == 1)))
        for f in features:
            t = by_table.get((mid, f))
            ok = (t is not None and t["lo"] == 0 and t["hi"] == t["n"] - 1
                  and t["distinct_idx"] == t["n"] and t["min_len"] == dim
                  and t["max_len"] == dim)
            out.append((mid, f"embedding.{f}", bool(ok)))
    return spark.createDataFrame(out, "model_id bigint, item string, ok boolean")
