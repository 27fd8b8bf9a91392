"""Dictionary queries over a folder of tables (``<dir>/<table>.parquet``).

Each function takes a Spark session and the folder holding the tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over views named after the tables; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import dictionary as dicts
from clickflow.plans.preprocess import build_dictionaries_job, merge_dictionary_job
from clickflow.queries.sql_parts import FRESH_DICTIONARY_SQL
from clickflow.session import scratch_path, table_path
from clickflow.sources.tables import read_dictionary, read_typed_log
from clickflow.spec import DEFAULT_MAX_COVERAGE, DEFAULT_MAX_RANK, DEFAULT_SPEC


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_typed_log(spark, table_path(tables_dir, "typed_log"))


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dicts.distinct_rows(read_dictionary(spark, table_path(tables_dir,
                                                                 "feature_dictionary")))


def fresh_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary built from the typed log, as a lazy plan."""
    typed = _typed(spark, tables_dir)
    return dicts.build_dictionaries(typed)


BUILD_DICTIONARIES_SQL = FRESH_DICTIONARY_SQL


def build_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the dictionary of every categorical feature in one job."""
    return build_dictionaries_job(spark, table_path(tables_dir, "typed_log"),
                                  scratch_path(spark, "dictionary"))


REBUILD_FEATURE_DICTIONARY_SQL = f"""
    SELECT * FROM ({FRESH_DICTIONARY_SQL}) WHERE feature = 'f14'"""


def rebuild_feature_dictionary(spark: SparkSession, tables_dir: str,
                               feature: str = "f14") -> DataFrame:
    """Rebuild one feature's dictionary, replacing only that feature's partition."""
    return build_dictionaries_job(spark, table_path(tables_dir, "typed_log"),
                                  scratch_path(spark, "dictionary"), features=[feature])


MERGE_FEATURE_DICTIONARY_SQL = f"""
    SELECT DISTINCT * FROM feature_dictionary WHERE feature NOT IN ('f14')
    UNION ALL
    SELECT * FROM ({FRESH_DICTIONARY_SQL}) WHERE feature IN ('f14')"""


def merge_feature_dictionary(spark: SparkSession, tables_dir: str,
                             features: Sequence[str] = ("f14",)) -> DataFrame:
    """Upsert fresh builds of chosen features into the saved dictionary."""
    return merge_dictionary_job(
        spark, table_path(tables_dir, "feature_dictionary"),
        table_path(tables_dir, "typed_log"), scratch_path(spark, "dictionary"),
        features=list(features))


PRUNE_DICTIONARY_SQL = """
    SELECT DISTINCT * FROM feature_dictionary
    WHERE frequency_rank <= 100000 AND frequency_cumsum_share_pct <= 0.95"""


def prune_dictionary(spark: SparkSession, tables_dir: str,
                     max_rank: int | None = DEFAULT_MAX_RANK,
                     max_coverage: float | None = DEFAULT_MAX_COVERAGE) -> DataFrame:
    """Kept rows of the saved dictionary under rank and coverage bounds."""
    return dicts.prune_dictionary(_saved(spark, tables_dir), max_rank, max_coverage)


VALIDATE_DICTIONARY_SQL = """
    WITH d AS (SELECT DISTINCT * FROM feature_dictionary),
    e AS (
        SELECT feature, key, frequency,
            row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, key) AS r,
            frequency::DOUBLE / sum(frequency) OVER (PARTITION BY feature)::DOUBLE AS s,
            sum(frequency) OVER (PARTITION BY feature ORDER BY frequency DESC, key
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
                / sum(frequency) OVER (PARTITION BY feature)::DOUBLE AS c
        FROM (SELECT DISTINCT feature, key, frequency FROM d)),
    chk AS (
        SELECT d.feature, count(*) AS distinct_rows, count(DISTINCT d.key) AS keys,
            count(*) FILTER (WHERE d.frequency_rank <> e.r) AS rank_bad,
            count(*) FILTER (WHERE NOT (abs(d.frequency_share_pct - e.s) <= 1e-9
                AND abs(d.frequency_cumsum_share_pct - e.c) <= 1e-9)) AS share_bad
        FROM d JOIN e USING (feature, key, frequency) GROUP BY d.feature),
    st AS (SELECT feature, count(*) AS rows FROM feature_dictionary GROUP BY feature),
    cf AS (
        SELECT feature, count(*) AS n FROM (
            SELECT feature, key FROM d GROUP BY feature, key HAVING count(*) > 1)
        GROUP BY feature)
    SELECT st.feature, st.rows::BIGINT AS rows, chk.keys::BIGINT AS keys,
        (st.rows - chk.distinct_rows)::BIGINT AS repeated_rows,
        coalesce(cf.n, 0)::BIGINT AS conflicting_keys,
        (chk.rank_bad = 0 AND chk.distinct_rows = chk.keys) AS rank_ok,
        (chk.share_bad = 0) AS shares_ok,
        (coalesce(cf.n, 0) = 0 AND chk.rank_bad = 0 AND chk.distinct_rows = chk.keys
            AND chk.share_bad = 0) AS valid
    FROM st JOIN chk USING (feature) LEFT JOIN cf USING (feature)"""


def validate_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the saved dictionary: repeats, conflicts, rank gaps, shares."""
    return dicts.validate_dictionary(
        read_dictionary(spark, table_path(tables_dir, "feature_dictionary")))


TOP_KEYS_SQL = f"""
    SELECT * FROM ({FRESH_DICTIONARY_SQL}) WHERE frequency_rank <= 10"""


def top_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each feature's ``k`` most frequent keys over the typed log."""
    return dicts.top_keys(fresh_dictionary(spark, tables_dir), k)


COVERAGE_CURVE_SQL = f"""
    WITH d AS ({FRESH_DICTIONARY_SQL}),
    lv AS (SELECT unnest([0.5, 0.8, 0.9, 0.95, 0.99]::DOUBLE[]) AS level)
    SELECT feature, level,
        CAST(min(CASE WHEN frequency_cumsum_share_pct >= level THEN frequency_rank END)
             AS INTEGER) AS keys_needed,
        CAST(count(CASE WHEN frequency_cumsum_share_pct <= level THEN 1 END)
             AS INTEGER) AS kept_at_level,
        count(*)::BIGINT AS distinct_keys, sum(frequency)::BIGINT AS total
    FROM d CROSS JOIN lv GROUP BY feature, level"""


def coverage_curve(spark: SparkSession, tables_dir: str,
                   levels: Sequence[float] = (0.5, 0.8, 0.9, 0.95, 0.99)) -> DataFrame:
    """Keys needed per feature to reach each coverage level."""
    return dicts.coverage_curve(fresh_dictionary(spark, tables_dir), levels)


PRUNING_SWEEP_SQL = f"""
    WITH d AS ({FRESH_DICTIONARY_SQL}),
    g AS (
        SELECT r::INTEGER AS max_rank, c::DOUBLE AS max_coverage
        FROM (SELECT unnest([1000, 10000, 100000]) AS r)
        CROSS JOIN (SELECT unnest([0.8, 0.9, 0.95, 1.0]::DOUBLE[]) AS c)),
    f AS (SELECT DISTINCT feature FROM d),
    k AS (
        SELECT feature, max_rank, max_coverage, count(*) AS kept,
            max(frequency_cumsum_share_pct) AS covered
        FROM d JOIN g ON d.frequency_rank <= g.max_rank
            AND d.frequency_cumsum_share_pct <= g.max_coverage
        GROUP BY feature, max_rank, max_coverage)
    SELECT f.feature, g.max_rank, g.max_coverage,
        coalesce(k.kept, 0)::INTEGER AS kept,
        coalesce(k.covered, 0.0)::DOUBLE AS covered,
        (coalesce(k.kept, 0) + 101)::BIGINT AS table_rows,
        ((coalesce(k.kept, 0) + 101) * 256)::BIGINT AS table_bytes
    FROM f CROSS JOIN g LEFT JOIN k USING (feature, max_rank, max_coverage)"""


def pruning_sweep(spark: SparkSession, tables_dir: str,
                  max_ranks: Sequence[int] = (1000, 10000, 100000),
                  max_coverages: Sequence[float] = (0.8, 0.9, 0.95, 1.0)) -> DataFrame:
    """Kept keys, covered share and embedding size for a grid of thresholds."""
    return dicts.pruning_sweep(fresh_dictionary(spark, tables_dir), max_ranks, max_coverages)


DICTIONARY_DRIFT_SQL = f"""
    WITH saved AS (SELECT DISTINCT * FROM feature_dictionary),
    fresh AS ({FRESH_DICTIONARY_SQL}),
    s AS (
        SELECT feature, key,
            bool_or(frequency_rank <= 100000 AND frequency_cumsum_share_pct <= 0.95) AS kept
        FROM saved GROUP BY feature, key),
    f AS (SELECT DISTINCT feature, key FROM fresh),
    b AS (
        SELECT coalesce(s.feature, f.feature) AS feature,
            s.key IS NOT NULL AS in_saved, f.key IS NOT NULL AS in_fresh
        FROM s FULL OUTER JOIN f ON s.feature = f.feature AND s.key = f.key),
    ov AS (
        SELECT feature,
            count(*) FILTER (WHERE in_saved) AS saved_keys,
            count(*) FILTER (WHERE in_fresh) AS fresh_keys,
            count(*) FILTER (WHERE in_saved AND in_fresh) AS common_keys,
            count(*) FILTER (WHERE in_fresh AND NOT in_saved) AS new_keys,
            count(*) FILTER (WHERE in_saved AND NOT in_fresh) AS gone_keys
        FROM b GROUP BY feature),
    cv AS (
        SELECT c.feature,
            sum(CASE WHEN s.kept THEN c.frequency ELSE 0 END)::DOUBLE
                / sum(c.frequency)::DOUBLE AS fresh_covered
        FROM fresh c LEFT JOIN s ON c.feature = s.feature AND c.key = s.key
        GROUP BY c.feature)
    SELECT ov.feature, saved_keys::BIGINT AS saved_keys, fresh_keys::BIGINT AS fresh_keys,
        common_keys::BIGINT AS common_keys, new_keys::BIGINT AS new_keys,
        gone_keys::BIGINT AS gone_keys, coalesce(cv.fresh_covered, 0.0) AS fresh_covered
    FROM ov LEFT JOIN cv USING (feature)"""


def dictionary_drift(spark: SparkSession, tables_dir: str,
                     max_rank: int | None = DEFAULT_MAX_RANK,
                     max_coverage: float | None = DEFAULT_MAX_COVERAGE) -> DataFrame:
    """Saved dictionary against a fresh build: key overlap and coverage lost."""
    counts = dicts.value_counts(_typed(spark, tables_dir), DEFAULT_SPEC)
    return dicts.dictionary_drift(_saved(spark, tables_dir), counts, max_rank, max_coverage)


TOP_KEY_RANK_CHANGES_SQL = f"""
    WITH saved AS (
        SELECT DISTINCT feature, key, frequency_rank AS saved_rank FROM feature_dictionary),
    fresh AS (SELECT feature, key, frequency_rank AS fresh_rank FROM ({FRESH_DICTIONARY_SQL})),
    keys AS (
        SELECT feature, key FROM saved WHERE saved_rank <= 100
        UNION SELECT feature, key FROM fresh WHERE fresh_rank <= 100)
    SELECT k.feature, k.key, s.saved_rank::INTEGER AS saved_rank,
        f.fresh_rank::INTEGER AS fresh_rank,
        (s.saved_rank - f.fresh_rank)::INTEGER AS rank_change
    FROM keys k
    LEFT JOIN saved s ON k.feature = s.feature AND k.key = s.key
    LEFT JOIN fresh f ON k.feature = f.feature AND k.key = f.key"""


def top_key_rank_changes(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """Saved and fresh ranks of keys in the top ``top`` of either dictionary."""
    saved = _saved(spark, tables_dir).select("feature", "key", "frequency_rank").distinct()
    return dicts.top_key_rank_changes(saved, fresh_dictionary(spark, tables_dir), top)
