"""Encoding queries: typed log to category indices and model inputs.

Each function takes a Spark session and the folder holding the tables.  The
dictionary is always materialized (written by feature) before the lookups,
so the 26 lookups read a stored table instead of recomputing the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.model_math import MISSING_INDEX, UNKNOWN_INDEX
from clickflow.operators import dictionary as dicts
from clickflow.operators.encode import bounded_sizes
from clickflow.operators.encode import encode_categoricals as encode_with
from clickflow.operators.encode import lookup_feature_keys as lookup_with
from clickflow.operators.features import embedding_sizes as sizes_of
from clickflow.operators.features import feature_cardinality as cardinality_of
from clickflow.operators.features import featurize
from clickflow.operators.model import select_spec_row
from clickflow.plans.preprocess import (
    build_dictionaries_job,
    encode_job,
    kept_dictionary,
    reencode_date_job,
    write_dictionary,
)
from clickflow.queries.sql_parts import (
    DENSE,
    IDX_LIST,
    KEPT_FRESH_SQL,
    SPARSE,
    encoded_select,
)
from clickflow.session import scratch_path, table_path
from clickflow.sources.sinks import write_partitioned
from clickflow.sources.tables import (
    read_dictionary,
    read_encoded_log,
    read_model_spec,
    read_typed_log,
)
from clickflow.spec import (
    DEFAULT_HEADROOM,
    DEFAULT_MAX_COVERAGE,
    DEFAULT_MAX_RANK,
    DEFAULT_SPEC,
    FeatureSpec,
)


def stored_fresh_kept(spark: SparkSession, tables_dir: str,
                      max_rank: int | None = DEFAULT_MAX_RANK,
                      max_coverage: float | None = DEFAULT_MAX_COVERAGE) -> DataFrame:
    """Build and store the typed log's dictionary; return its kept keys."""
    dst = scratch_path(spark, "dictionary")
    build_dictionaries_job(spark, table_path(tables_dir, "typed_log"), dst)
    return kept_dictionary(read_dictionary(spark, dst), max_rank, max_coverage)


def model_thresholds(spec_row) -> tuple[int | None, float | None]:
    return spec_row["max_rank"], spec_row["max_coverage"]


def stored_saved_kept(spark: SparkSession, tables_dir: str,
                      model_id: int | None = None) -> DataFrame:
    """The saved dictionary, checked and pruned as the model was encoded.

    Exact repeats count once; conflicting rows fail.  The kept keys are
    written to a scratch table so the lookups read them once each.
    """
    spec_row = select_spec_row(read_model_spec(spark, table_path(tables_dir, "model_spec")),
                               model_id)
    max_rank, max_coverage = model_thresholds(spec_row)
    saved = read_dictionary(spark, table_path(tables_dir, "feature_dictionary"))
    trusted = dicts.trusted_dictionary(saved)
    dst = scratch_path(spark, "saved-dictionary")
    write_dictionary(dicts.prune_dictionary(trusted, max_rank, max_coverage), dst)
    return read_dictionary(spark, dst).select("feature", "key", "frequency_rank")


def encode_saved(spark: SparkSession, tables_dir: str, logs: DataFrame | None = None,
                 model_id: int | None = None, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed rows encoded with the model's saved dictionary (lazy)."""
    if logs is None:
        logs = read_typed_log(spark, table_path(tables_dir, "typed_log"), spec)
    spec_row = select_spec_row(read_model_spec(spark, table_path(tables_dir, "model_spec")),
                               model_id)
    kept = stored_saved_kept(spark, tables_dir, model_id)
    sizes = bounded_sizes(kept, spec_row["max_rank"], spec.sparse)
    return encode_with(logs, kept, spec, sizes)


def encode_fresh(spark: SparkSession, tables_dir: str,
                 max_rank: int | None = DEFAULT_MAX_RANK,
                 max_coverage: float | None = DEFAULT_MAX_COVERAGE,
                 spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed rows encoded with a freshly built, stored dictionary (lazy)."""
    kept = stored_fresh_kept(spark, tables_dir, max_rank, max_coverage)
    logs = read_typed_log(spark, table_path(tables_dir, "typed_log"), spec)
    return encode_with(logs, kept, spec,
                       bounded_sizes(kept, max_rank, spec.sparse))


ENCODE_CATEGORICALS_SQL = encoded_select("SELECT * FROM typed_log", KEPT_FRESH_SQL)


def encode_categoricals(spark: SparkSession, tables_dir: str,
                        max_rank: int | None = DEFAULT_MAX_RANK,
                        max_coverage: float | None = DEFAULT_MAX_COVERAGE,
                        date=None) -> DataFrame:
    """Build and store the dictionary, then encode the typed log by date."""
    return encode_job(spark, table_path(tables_dir, "typed_log"),
                      scratch_path(spark, "dictionary"), scratch_path(spark, "encoded"),
                      date=date, max_rank=max_rank, max_coverage=max_coverage)


REENCODE_DATE_SQL = encoded_select(
    "SELECT * FROM typed_log WHERE date = DATE '2023-01-01'", KEPT_FRESH_SQL)


def reencode_date(spark: SparkSession, tables_dir: str, date: str = "2023-01-01",
                  max_rank: int | None = DEFAULT_MAX_RANK,
                  max_coverage: float | None = DEFAULT_MAX_COVERAGE) -> DataFrame:
    """Re-encode one date with the dictionary over all dates."""
    dicts_path = scratch_path(spark, "dictionary")
    logs_path = table_path(tables_dir, "typed_log")
    build_dictionaries_job(spark, logs_path, dicts_path)
    return reencode_date_job(spark, logs_path, dicts_path, scratch_path(spark, "encoded"),
                             date, max_rank, max_coverage)


SAVED_KEPT_SQL = """
    SELECT DISTINCT d.feature, d.key, d.frequency_rank
    FROM feature_dictionary d CROSS JOIN model_spec m
    WHERE d.frequency_rank <= m.max_rank AND d.frequency_cumsum_share_pct <= m.max_coverage"""

ENCODE_WITH_SAVED_DICTIONARY_SQL = encoded_select("SELECT * FROM typed_log", SAVED_KEPT_SQL)


def encode_with_saved_dictionary(spark: SparkSession, tables_dir: str,
                                 model_id: int | None = None) -> DataFrame:
    """Encode with the dictionary saved with the model, after checking it."""
    encoded = encode_saved(spark, tables_dir, model_id=model_id)
    dst = scratch_path(spark, "encoded")
    write_partitioned(encoded, dst, "date", files=None)
    return read_encoded_log(spark, dst)


LOOKUP_FEATURE_KEYS_SQL = f"""
    WITH kept AS ({KEPT_FRESH_SQL})
    SELECT t.date, t.label, t.f14 AS key,
        CAST(CASE WHEN t.f14 IS NULL THEN 0 ELSE coalesce(k.frequency_rank + 1, 1) END
             AS INTEGER) AS idx
    FROM typed_log t
    LEFT JOIN (SELECT key, frequency_rank FROM kept WHERE feature = 'f14') k
        ON t.f14 = k.key"""


def lookup_feature_keys(spark: SparkSession, tables_dir: str, feature: str = "f14",
                        max_rank: int | None = DEFAULT_MAX_RANK,
                        max_coverage: float | None = DEFAULT_MAX_COVERAGE) -> DataFrame:
    """One feature's left lookup against its pruned dictionary."""
    kept = stored_fresh_kept(spark, tables_dir, max_rank, max_coverage)
    logs = read_typed_log(spark, table_path(tables_dir, "typed_log"))
    return lookup_with(logs, kept, feature)


def index_rates(encoded: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Missing, unknown and known counts per date and feature.

    One aggregate per date with three conditional counts per feature (no
    row expansion), then turned into one row per feature.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f, c in zip(spec.sparse, spec.index_columns):
        aggs += [F.count(F.when(F.col(c) == MISSING_INDEX, 1)).alias(f"{f}__m"),
                 F.count(F.when(F.col(c) == UNKNOWN_INDEX, 1)).alias(f"{f}__u"),
                 F.count(F.when(F.col(c) > UNKNOWN_INDEX, 1)).alias(f"{f}__k")]
    per_date = encoded.groupBy(spec.date_col).agg(*aggs)
    packed = per_date.select(
        spec.date_col, "rows",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                     F.col(f"{f}__m").alias("missing"),
                                     F.col(f"{f}__u").alias("unknown"),
                                     F.col(f"{f}__k").alias("known"))
                            for f in spec.sparse])).alias("s"))
    seen = F.col("s.unknown") + F.col("s.known")
    return packed.select(
        spec.date_col, F.col("s.feature").alias("feature"),
        F.col("rows").cast("bigint"), F.col("s.missing").cast("bigint").alias("missing"),
        F.col("s.unknown").cast("bigint").alias("unknown"),
        F.col("s.known").cast("bigint").alias("known"),
        F.when(seen > 0, F.col("s.unknown") / seen).alias("unknown_share"))


UNKNOWN_RATE_BY_DATE_SQL = f"""
    WITH e AS ({ENCODE_WITH_SAVED_DICTIONARY_SQL}),
    u AS (SELECT date, feature, idx FROM (
        UNPIVOT (SELECT date, {IDX_LIST} FROM e) ON {IDX_LIST} INTO NAME feature VALUE idx)),
    c AS (
        SELECT date, replace(feature, '_idx', '') AS feature, count(*) AS rows,
            count(*) FILTER (WHERE idx = 0) AS missing,
            count(*) FILTER (WHERE idx = 1) AS unknown,
            count(*) FILTER (WHERE idx > 1) AS known
        FROM u GROUP BY ALL)
    SELECT date, feature, rows::BIGINT AS rows, missing::BIGINT AS missing,
        unknown::BIGINT AS unknown, known::BIGINT AS known,
        CASE WHEN unknown + known > 0 THEN unknown::DOUBLE / (unknown + known) END
            AS unknown_share
    FROM c"""


def unknown_rate_by_date(spark: SparkSession, tables_dir: str,
                         model_id: int | None = None) -> DataFrame:
    """How well the saved dictionary covers each day: shares per feature and date."""
    return index_rates(encode_saved(spark, tables_dir, model_id=model_id))


def _dense_sql_list() -> str:
    return ", ".join(f"CASE WHEN {c} IS NULL OR {c} <= -3 THEN 0 ELSE ln({c}::DOUBLE + 3) END"
                     for c in DENSE)


FEATURIZE_EXAMPLES_SQL = f"""
    SELECT date, [{_dense_sql_list()}]::FLOAT[] AS dense,
        [{IDX_LIST}]::INTEGER[] AS sparse, label::TINYINT AS label
    FROM ({ENCODE_CATEGORICALS_SQL})"""


def featurize_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs: transformed counts, indices and a one-byte label."""
    return featurize(encode_fresh(spark, tables_dir))


FEATURE_CARDINALITY_SQL = f"""
    WITH m AS (SELECT {", ".join(f"max({c}_idx) AS {c}" for c in SPARSE)}
               FROM ({ENCODE_CATEGORICALS_SQL}))
    SELECT feature, max_idx::INTEGER AS max_idx
    FROM (UNPIVOT m ON {", ".join(SPARSE)} INTO NAME feature VALUE max_idx)"""


def feature_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest encoded index per feature."""
    return cardinality_of(encode_fresh(spark, tables_dir))


EMBEDDING_SIZES_SQL = f"""
    SELECT feature, max_idx, (max_idx + 100)::INTEGER AS size
    FROM ({FEATURE_CARDINALITY_SQL})"""


def embedding_sizes(spark: SparkSession, tables_dir: str,
                    headroom: int = DEFAULT_HEADROOM) -> DataFrame:
    """Embedding rows per feature: largest index plus headroom."""
    return sizes_of(encode_fresh(spark, tables_dir), headroom)
