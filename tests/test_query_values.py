"""Queries without SQL, and the streams, against values computed apart from them."""

from __future__ import annotations

import numpy as np
import pytest

from clickflow.operators import model, network
from clickflow.operators.logs import parse_logs
from clickflow.queries import model as model_queries
from clickflow.queries import reports, sketches, streams
from clickflow.sources.tables import read_click_log, read_typed_log
from tests.helpers import assert_same_as_sql, duck


def _expected_logits(spark, tables_dir, logs=None):
    """Logits from vectors joined to the rows and one NumPy pass."""
    rows, ckpt = model_queries.model_inputs(spark, tables_dir, logs)
    _, vectors = model_queries.load_saved(spark, tables_dir)
    frame = model.attach_embeddings(
        rows, "sparse", list(ckpt.spec.sparse_features), model.embedding_table(vectors),
        model.table_sizes(vectors), ckpt.spec.embedding_dim).toPandas()
    emb = np.stack([np.stack(frame[f"__e{i}"].to_numpy()) for i in range(26)], axis=1)
    return np.sort(network.forward(np.stack(frame["dense"].to_numpy()).astype(float),
                                   emb.astype(float), ckpt.dense, ckpt.final))


def test_raw_logs_are_parsed_encoded_and_scored(spark, small_tables):
    typed = parse_logs(read_click_log(spark, f"{small_tables}/click_log.parquet"))
    got = model_queries.score_raw_logs(spark, small_tables).toPandas()["logit"].to_numpy()
    assert np.sort(got) == pytest.approx(_expected_logits(spark, small_tables, typed), abs=1e-9)


def test_streamed_scores(spark, small_tables):
    got = streams.stream_score_clicks(spark, small_tables).toPandas()["logit"].to_numpy()
    assert np.sort(got) == pytest.approx(_expected_logits(spark, small_tables), abs=1e-9)


@pytest.mark.parametrize("query,sql", [
    (streams.stream_parse_logs, streams.STREAM_PARSE_LOGS_SQL),
    (streams.stream_encode_logs, streams.STREAM_ENCODE_LOGS_SQL),
    (streams.stream_click_rate_by_day, streams.STREAM_CLICK_RATE_BY_DAY_SQL),
], ids=lambda c: getattr(c, "__name__", ""))
def test_streams_match_sql(spark, small_tables, query, sql):
    assert_same_as_sql(query(spark, small_tables), duck(small_tables), sql)


def test_starting_embeddings_are_standard_normal(spark, small_tables):
    first = model_queries.init_embeddings(spark, small_tables, dim=8).toPandas()
    values = np.stack(first["vector"].to_numpy())
    assert abs(values.mean()) < 0.03 and abs(values.std() - 1) < 0.03
    for _, idx in first.groupby("feature")["idx"]:
        assert sorted(idx) == list(range(len(idx)))
    assert len(np.unique(values)) > 0.99 * values.size


def test_batches_cover_the_log(spark, small_tables):
    got = sketches.map_log_batches(spark, small_tables).toPandas()
    typed = read_typed_log(spark, f"{small_tables}/typed_log.parquet")
    assert got["batch_rows"].sum() == typed.count() and got["batch_rows"].max() <= 10_000
    assert got["clicks"].sum() == typed.where("label = 1").count()


def test_preview_rows_are_rows_of_the_log(spark, small_tables):
    rows = reports.preview_rows(spark, small_tables)
    typed = read_typed_log(spark, f"{small_tables}/typed_log.parquet")
    assert 0 < rows.count() <= 10
    assert rows.select(typed.columns).exceptAll(typed).count() == 0
