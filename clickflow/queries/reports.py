"""Monitoring queries over the typed log and the training loss log.

Each function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import reports
from clickflow.operators.history import add_past_click_rates
from clickflow.queries.sql_parts import DENSE, DENSE_LIST, SPARSE, SPARSE_LIST
from clickflow.session import table_path
from clickflow.sources.tables import count_rows, preview_rows as preview_of, read_loss_history
from clickflow.sources.tables import read_typed_log


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_typed_log(spark, table_path(tables_dir, "typed_log"))


CLICK_RATE_BY_DATE_SQL = """
    SELECT date, count(*)::BIGINT AS rows, count(label)::BIGINT AS labelled,
        count(*) FILTER (WHERE label = 1)::BIGINT AS clicks,
        CASE WHEN count(label) > 0
             THEN (count(*) FILTER (WHERE label = 1))::DOUBLE / count(label) END AS ctr
    FROM typed_log GROUP BY date"""


def click_rate_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate per date."""
    return reports.click_rate_by_date(_typed(spark, tables_dir))


_LABELLED_KEYS = f"""
    SELECT label, feature, key FROM (
        UNPIVOT (SELECT label, {SPARSE_LIST} FROM typed_log)
        ON {SPARSE_LIST} INTO NAME feature VALUE key)"""

KEY_CLICK_RATES_SQL = f"""
    SELECT feature, key, count(*)::BIGINT AS rows, count(label)::BIGINT AS labelled,
        count(*) FILTER (WHERE label = 1)::BIGINT AS clicks,
        CASE WHEN count(label) > 0
             THEN (count(*) FILTER (WHERE label = 1))::DOUBLE / count(label) END AS ctr
    FROM ({_LABELLED_KEYS}) GROUP BY feature, key HAVING count(*) >= 100"""


def key_click_rates(spark: SparkSession, tables_dir: str, min_rows: int = 100) -> DataFrame:
    """Click-through rate per key with at least ``min_rows`` rows."""
    return reports.key_click_rates(_typed(spark, tables_dir), min_rows)


PAST_CLICK_RATES_SQL = f"""
    WITH past AS (
        SELECT feature, key, date, (sum(count(label)) OVER earlier)::BIGINT AS n,
            (sum(count(*) FILTER (WHERE label = 1)) OVER earlier)::BIGINT AS c
        FROM (UNPIVOT (SELECT date, label, {SPARSE_LIST} FROM typed_log)
              ON {SPARSE_LIST} INTO NAME feature VALUE key)
        GROUP BY feature, key, date
        WINDOW earlier AS (PARTITION BY feature, key ORDER BY date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT t.date, t.label, {", ".join(f"t.{c}" for c in [*DENSE, *SPARSE])},
        [{", ".join(f"coalesce({c}_past.n, 0)" for c in SPARSE)}] AS past_rows,
        [{", ".join(f"coalesce({c}_past.c, 0)" for c in SPARSE)}] AS past_clicks,
        [{", ".join(f"CASE WHEN {c}_past.n > 0 THEN {c}_past.c::DOUBLE / {c}_past.n END"
                    for c in SPARSE)}] AS past_ctr
    FROM typed_log t {" ".join(
        f"LEFT JOIN past {c}_past ON {c}_past.feature = '{c}' AND {c}_past.key = t.{c} "
        f"AND {c}_past.date = t.date" for c in SPARSE)}"""


def past_click_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every impression with the views and clicks that its keys had on earlier dates."""
    return add_past_click_rates(_typed(spark, tables_dir))


_ALL_COLUMNS = ["label", *DENSE, *SPARSE]
NULL_PROFILE_SQL = f"""
    SELECT date, "column", count(*)::BIGINT AS rows,
        count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls,
        (count(*) FILTER (WHERE v IS NULL))::DOUBLE / count(*) AS null_share
    FROM (SELECT date, {", ".join(f"{c}::BIGINT AS {c}" for c in _ALL_COLUMNS)}
          FROM typed_log)
    UNPIVOT INCLUDE NULLS (v FOR "column" IN ({", ".join(_ALL_COLUMNS)}))
    GROUP BY date, "column" """


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per date and column."""
    return reports.null_profile(_typed(spark, tables_dir))


DENSE_FEATURE_PROFILE_SQL = f"""
    SELECT date, "column", count(v)::BIGINT AS present,
        count(*) FILTER (WHERE v < 0)::BIGINT AS negative,
        count(*) FILTER (WHERE v <= -3)::BIGINT AS at_or_below_minus3,
        min(v)::INTEGER AS min_value, max(v)::INTEGER AS max_value,
        avg(CASE WHEN v IS NULL OR v <= -3 THEN 0 ELSE ln(v::DOUBLE + 3) END)
            AS mean_transformed
    FROM (SELECT date, {DENSE_LIST} FROM typed_log)
    UNPIVOT INCLUDE NULLS (v FOR "column" IN ({DENSE_LIST}))
    GROUP BY date, "column" """


def dense_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count columns per date, before and after the model's log transform."""
    return reports.dense_feature_profile(_typed(spark, tables_dir))


ROWS_PER_DATE_SQL = "SELECT NULL::DATE AS date, count(*)::BIGINT AS rows FROM typed_log"


def rows_per_date(spark: SparkSession, tables_dir: str, date=None) -> DataFrame:
    """Rows of the typed log, overall or for one date."""
    return count_rows(_typed(spark, tables_dir), date)


def preview_rows(spark: SparkSession, tables_dir: str, date=None, n: int = 10) -> DataFrame:
    """A few unchanged rows of the typed log for a quick look."""
    return preview_of(_typed(spark, tables_dir), date, n)


_DATED_KEYS = f"""
    SELECT date, feature, key FROM (
        UNPIVOT (SELECT date, {SPARSE_LIST} FROM typed_log)
        ON {SPARSE_LIST} INTO NAME feature VALUE key)"""

DAILY_KEY_COUNTS_SQL = f"""
    SELECT date, feature, key, count(*)::BIGINT AS frequency
    FROM ({_DATED_KEYS}) GROUP BY date, feature, key"""


def daily_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every key per date and feature."""
    return reports.daily_key_counts(_typed(spark, tables_dir))


VOCABULARY_GROWTH_SQL = f"""
    WITH d AS (SELECT DISTINCT feature, date, key FROM ({_DATED_KEYS})),
    dk AS (SELECT feature, date, count(*) AS distinct_keys FROM d GROUP BY feature, date),
    nk AS (
        SELECT feature, first AS date, count(*) AS new_keys
        FROM (SELECT feature, key, min(date) AS first FROM d GROUP BY feature, key)
        GROUP BY feature, first)
    SELECT feature, date, distinct_keys::BIGINT AS distinct_keys,
        coalesce(new_keys, 0)::BIGINT AS new_keys,
        sum(coalesce(new_keys, 0)) OVER (PARTITION BY feature ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_keys
    FROM dk LEFT JOIN nk USING (feature, date)"""


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct, new and cumulative keys per feature and date."""
    return reports.vocabulary_growth(_typed(spark, tables_dir))


DUPLICATE_ROW_REPORT_SQL = """
    SELECT date, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
        (sum(c) - count(*))::BIGINT AS repeated, max(c)::BIGINT AS max_copies
    FROM (SELECT *, count(*) AS c FROM typed_log GROUP BY ALL)
    GROUP BY date"""


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated identical rows per date (reported, not removed)."""
    return reports.duplicate_row_report(_typed(spark, tables_dir))


KEY_FREQUENCY_BY_LABEL_SQL = f"""
    SELECT feature, key, label::INTEGER AS label, count(*)::BIGINT AS frequency
    FROM ({_LABELLED_KEYS}) WHERE label IS NOT NULL GROUP BY feature, key, label"""


def key_frequency_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every key split by click label."""
    return reports.key_frequency_by_label(_typed(spark, tables_dir))


BASE_RATE_LOSS_SQL = """
    WITH d AS (
        SELECT date, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS clicks
        FROM typed_log WHERE label IS NOT NULL GROUP BY date),
    p AS (SELECT sum(clicks)::DOUBLE / sum(rows) AS p FROM d)
    SELECT date, rows::BIGINT AS rows, clicks::DOUBLE / rows AS ctr,
        CASE WHEN p > 0 AND p < 1 THEN
            -((clicks::DOUBLE / rows) * ln(p) + (1 - clicks::DOUBLE / rows) * ln(1 - p)) END
            AS loss
    FROM d CROSS JOIN p"""


def base_rate_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-date log loss of always predicting the overall click rate."""
    return reports.base_rate_loss(_typed(spark, tables_dir))


LOSS_CURVE_SQL = """
    WITH r AS (
        SELECT run_id, step, arg_max(value, logged_at) AS value, max(logged_at) AS logged_at,
            count(*) AS attempts
        FROM loss_history WHERE tag = 'loss/train' GROUP BY run_id, step)
    SELECT run_id, step, value, logged_at, attempts::BIGINT AS attempts,
        avg(value) OVER (PARTITION BY run_id ORDER BY step
                         RANGE BETWEEN 9 PRECEDING AND CURRENT ROW) AS smoothed
    FROM r"""


def loss_curve(spark: SparkSession, tables_dir: str, tag: str = "loss/train") -> DataFrame:
    """Clean loss history: latest value per run and step, with a moving mean."""
    return reports.loss_curve(read_loss_history(spark, table_path(tables_dir, "loss_history")),
                              tag)
