"""Test whitening against a reference covariance computed with exact arithmetic."""

import math

import numpy as np
import pytest

from proteotally.llm import queries, whitening
from proteotally.llm.whitening import (
    Whitening,
    fit_whitening,
    compute_covariance_by_polarisation,
)
from tests.llm import brute_force
from tests.llm.support import EMBEDDINGS_SCHEMA, read_table_as_dict, table
from tests.support import assert_has_records, assert_same_table, rows

INVALID_VECTORS = [None, [1.0, None, 1.0], [1.0, math.nan, 1.0], [-math.inf, 1.0, 1.0]]
COORDINATE_EXPRS = ["vec_id", "deviation", "posexplode(whitened)"]


def test_full_table_matches_brute_force(spark, medium_study):
    vectors = read_table_as_dict(medium_study, "embeddings", "vec_id", "embedding")
    actual = queries.embedding_whitening(spark, medium_study)
    assert_has_records(
        actual.drop("identity_error"),
        brute_force.compute_whitening([*vectors.items()], 4),
    )
    assert 0 < actual.first().identity_error < 1e-12


@pytest.mark.parametrize(
    ("offset", "spread"), [(0, 100), (2**50, 3), (0, 2**31), (0, 2**62)]
)
def test_covariance_is_exact_at_any_offset_and_spread(
    spark, monkeypatch, offset, spread
):
    monkeypatch.setattr(whitening, "CHUNK_ENTRIES", 20)
    x = (offset + np.random.default_rng(1).integers(-spread, spread, (50, 5))).astype(
        object
    )
    vectors = spark.createDataFrame([(row,) for row in x.tolist()], "x array<bigint>")
    centred = 50 * x - x.sum(axis=0)
    actual = compute_covariance_by_polarisation(vectors, 50, x.sum(axis=0))
    assert actual.tolist() == (centred.T @ centred / 50**3).tolist()


def test_duplicates_count_once_and_invalid_vectors_are_excluded(spark, tmp_path):
    valid_vectors = (
        np.random.default_rng(2)
        .normal(5, [1, 2, 3], (40, 3))
        .astype(np.float32)
        .tolist()
    )
    vectors = [
        *enumerate(
            INVALID_VECTORS
            + valid_vectors
            + valid_vectors[:1] * 60
            + [[0.0, -0.0, 1e-40]]
        )
    ]
    vectors += [vectors[9], (None, valid_vectors[3])]
    table(spark, EMBEDDINGS_SCHEMA, vectors).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = queries.embedding_whitening(spark, str(tmp_path)).drop("identity_error")
    assert_has_records(actual, brute_force.compute_whitening(vectors, 3))


def test_full_whitening_gives_identity_covariance_and_drops_zero_variance_components(
    spark,
):
    independent = np.random.default_rng(3).integers(-50, 50, (200, 3)).astype(float)
    vectors = np.column_stack(
        [independent, independent[:, 0] + independent[:, 1], np.ones(200)]
    )
    embeddings = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    model = fit_whitening(embeddings)
    whitened = np.array([row.whitened for row in model.whiten(embeddings).collect()])
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(3), atol=1e-12)
    assert sum(model.explained) == pytest.approx(1) and model.identity_error() < 1e-12


def test_reloaded_model_whitens_new_vectors_identically_and_detects_drift(
    spark, tmp_path
):
    batches = np.random.default_rng(4).normal(5, [1, 2, 3], (2, 2_000, 3))
    train_df, new_df, shifted_df, empty_df = (
        table(spark, EMBEDDINGS_SCHEMA, enumerate(batch.tolist()))
        for batch in (*batches, batches[1] + 2, batches[:0])
    )
    fitted = fit_whitening(train_df, components=2)
    fitted.write(spark, str(tmp_path))

    loaded = Whitening.read(spark, str(tmp_path))

    assert_same_table(
        *(
            model.whiten(new_df).selectExpr(*COORDINATE_EXPRS)
            for model in (loaded, fitted)
        )
    )
    assert loaded.explained == fitted.explained and loaded.identity_error(empty_df) == 0
    errors = [
        loaded.identity_error(embeddings)
        for embeddings in (train_df, new_df, shifted_df)
    ]
    assert errors[0] < 1e-12 < errors[1] < 0.15 and errors[2] > 0.5
    with pytest.raises(ValueError, match="needs embeddings"):
        loaded.identity_error()


def test_short_vectors_are_padded_and_large_values_do_not_overflow(spark):
    ragged_df = table(spark, EMBEDDINGS_SCHEMA, enumerate([[], [0.0], [2.0, 0.0]]))
    actual = fit_whitening(ragged_df, steps=1).whiten(ragged_df)
    assert rows(actual) == [(0, [-1.0], 4), (1, [-1.0], 4), (2, [1.0], 4)]
    extreme_df = table(spark, EMBEDDINGS_SCHEMA, enumerate([[-3e38], [3e38]]))
    assert rows(fit_whitening(extreme_df).whiten(extreme_df)) == [
        (0, [-1.0], None),
        (1, [1.0], None),
    ]


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[]], [[1.0, 2.0]] * 3])
def test_zero_variance_table_has_no_components(spark, tmp_path, vectors):
    table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert rows(queries.embedding_whitening(spark, str(tmp_path))) == []
