"""Queries against the SQL that states their results, on the smallest and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from clickflow.queries import dictionaries, encoding, logs, model, reports, upkeep
from tests.helpers import assert_same_as_sql, duck

CASES = [
    (logs.repack_raw_logs, logs.REPACK_RAW_LOGS_SQL),
    (logs.sync_partitions, logs.SYNC_PARTITIONS_SQL),
    (logs.backfill_days, logs.BACKFILL_DAYS_SQL),
    (logs.parse_logs, logs.PARSE_LOGS_SQL),
    (logs.reparse_day, logs.REPARSE_DAY_SQL),
    (logs.read_one_day, logs.READ_ONE_DAY_SQL),
    (logs.parse_error_report, logs.PARSE_ERROR_REPORT_SQL),
    (logs.quarantine_bad_lines, logs.QUARANTINE_BAD_LINES_SQL),
    (logs.compact_partitions, logs.COMPACT_PARTITIONS_SQL),
    (logs.late_file_report, logs.LATE_FILE_REPORT_SQL),
    (logs.preprocess_end_to_end, logs.PREPROCESS_END_TO_END_SQL),
    (reports.click_rate_by_date, reports.CLICK_RATE_BY_DATE_SQL),
    (reports.key_click_rates, reports.KEY_CLICK_RATES_SQL),
    (reports.past_click_rates, reports.PAST_CLICK_RATES_SQL),
    (reports.null_profile, reports.NULL_PROFILE_SQL),
    (reports.dense_feature_profile, reports.DENSE_FEATURE_PROFILE_SQL),
    (reports.rows_per_date, reports.ROWS_PER_DATE_SQL),
    (reports.daily_key_counts, reports.DAILY_KEY_COUNTS_SQL),
    (reports.vocabulary_growth, reports.VOCABULARY_GROWTH_SQL),
    (reports.duplicate_row_report, reports.DUPLICATE_ROW_REPORT_SQL),
    (reports.key_frequency_by_label, reports.KEY_FREQUENCY_BY_LABEL_SQL),
    (reports.base_rate_loss, reports.BASE_RATE_LOSS_SQL),
    (reports.loss_curve, reports.LOSS_CURVE_SQL),
    (dictionaries.build_dictionaries, dictionaries.BUILD_DICTIONARIES_SQL),
    (dictionaries.rebuild_feature_dictionary, dictionaries.REBUILD_FEATURE_DICTIONARY_SQL),
    (dictionaries.prune_dictionary, dictionaries.PRUNE_DICTIONARY_SQL),
    (dictionaries.validate_dictionary, dictionaries.VALIDATE_DICTIONARY_SQL),
    (dictionaries.top_keys, dictionaries.TOP_KEYS_SQL),
    (dictionaries.coverage_curve, dictionaries.COVERAGE_CURVE_SQL),
    (dictionaries.pruning_sweep, dictionaries.PRUNING_SWEEP_SQL),
    (dictionaries.dictionary_drift, dictionaries.DICTIONARY_DRIFT_SQL),
    (dictionaries.top_key_rank_changes, dictionaries.TOP_KEY_RANK_CHANGES_SQL),
    (encoding.encode_categoricals, encoding.ENCODE_CATEGORICALS_SQL),
    (encoding.reencode_date, encoding.REENCODE_DATE_SQL),
    (encoding.lookup_feature_keys, encoding.LOOKUP_FEATURE_KEYS_SQL),
    (encoding.featurize_examples, encoding.FEATURIZE_EXAMPLES_SQL),
    (encoding.feature_cardinality, encoding.FEATURE_CARDINALITY_SQL),
    (encoding.embedding_sizes, encoding.EMBEDDING_SIZES_SQL),
    (model.validate_checkpoint, model.VALIDATE_CHECKPOINT_SQL),
    (model.inspect_embeddings, model.INSPECT_EMBEDDINGS_SQL),
    (model.lookup_embeddings, model.LOOKUP_EMBEDDINGS_SQL),
]

# Queries that read the saved dictionary (repeated rows count once; a key
# with two different rows would fail them).
SAVED_CASES = [
    (dictionaries.merge_feature_dictionary, dictionaries.MERGE_FEATURE_DICTIONARY_SQL),
    (encoding.encode_with_saved_dictionary, encoding.ENCODE_WITH_SAVED_DICTIONARY_SQL),
    (encoding.unknown_rate_by_date, encoding.UNKNOWN_RATE_BY_DATE_SQL),
    (upkeep.move_model_to_new_dictionary, upkeep.MOVE_MODEL_TO_NEW_DICTIONARY_SQL),
    (logs.refresh_landed_days, logs.REFRESH_LANDED_DAYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES + SAVED_CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_query_matches_sql(spark, small_tables, query, sql):
    assert_same_as_sql(query(spark, small_tables), duck(small_tables), sql)


@pytest.mark.parametrize("query,sql", CASES + SAVED_CASES,
                         ids=lambda c: getattr(c, "__name__", ""))
def test_query_matches_sql_on_odd_rows(spark, data_dir, query, sql):
    odd = os.path.join(data_dir, "..", "odd") if not os.path.isdir(
        os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    assert_same_as_sql(query(spark, odd), duck(odd), sql)
