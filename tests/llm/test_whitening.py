"""Test whitening against dense matrix decompositions."""

import math

import numpy as np
import pytest

from tallyloom.llm import jobs
from tallyloom.llm.whitening import Whitening, fit_whitening, solve_triangular
from tests.support import assert_rows_equal, run_sql, write_table

VECTORS_SCHEMA = "vec_id bigint, vector array<double>"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def test_substitution_solves_the_triangular_system():
    rng = np.random.default_rng(0)
    upper = np.triu(rng.normal(size=(7, 7))) + 4 * np.eye(7)
    rhs = rng.normal(size=(5, 7))
    solution = rhs.T.copy()
    solve_triangular(upper, solution)
    assert solution.T @ upper == pytest.approx(rhs)


def test_recovers_variances_when_covariance_is_ill_conditioned(table):
    rng, n = np.random.default_rng(1), 400
    scores = np.linalg.qr(np.column_stack([np.ones(n), rng.normal(size=(n, 12))]))[0][
        :, 1:
    ]
    singular_values = np.geomspace(1, 1e-11, 12)
    axes = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    matrix = scores * singular_values @ axes
    assert np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[0] != pytest.approx(
        singular_values[-1] ** 2 / n, rel=0.5, abs=0
    )

    vectors_df = table(enumerate(matrix.tolist()), VECTORS_SCHEMA).repartition(5)
    model = fit_whitening(vectors_df)
    assert model.n_passes == 3
    assert model.variances == pytest.approx(singular_values**2 / n, rel=1e-4, abs=0)
    whitened = np.array(
        [
            vector
            for _, vector in sorted(
                vectors_df.select("vec_id", model.apply()).collect()
            )
        ]
    )
    assert np.abs(whitened) == pytest.approx(np.abs(scores) * math.sqrt(n), abs=1e-3)
    assert model.identity_error(vectors_df) < 1e-4


def test_identity_error_detects_drift(table):
    corners = [[1.0, 0.5], [-1.0, 0.5], [1.0, -0.5], [-1.0, -0.5]]
    model = fit_whitening(table(enumerate(corners), VECTORS_SCHEMA))
    assert (model.variances, model.explained) == (
        pytest.approx([1, 0.25]),
        pytest.approx([0.8, 0.2]),
    )
    assert model.identity_error(
        table(enumerate((2 * np.array(corners) + 9).tolist()), VECTORS_SCHEMA)
    ) == pytest.approx(3)


def test_skips_invalid_vectors_and_zero_variance_components(table):
    valid_vectors = [
        [1e9 + a, 7.0, 2.0 * a, float(b)]
        for a, b in [(0, 0), (0, 0), (1, 5), (2, 1), (4, 4)]
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, 0.0, None, 0.0],
        [math.nan] * 4,
        [0.0, math.inf, 0.0, 0.0],
    ]
    vectors_df = table(
        zip([1, 1, None, *range(2, 10)], valid_vectors + invalid_vectors),
        VECTORS_SCHEMA,
    ).selectExpr("*", "0 AS width", "0 origin")
    model = fit_whitening(vectors_df, n_components=3)
    assert model.n_rows == 5
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(np.transpose(valid_vectors), bias=True))[:1:-1]
    )
    whitened = [vector for (vector,) in vectors_df.select(model.apply()).collect()]
    assert whitened[5:] == [None] * 6
    assert np.cov(np.transpose(whitened[:5]), bias=True) == pytest.approx(
        np.eye(2), abs=1e-9
    )


def test_whitens_components_with_equal_variances(table):
    vectors_df = table(
        enumerate(np.vstack([np.eye(5), -np.eye(5)]).tolist()), VECTORS_SCHEMA
    )
    model = fit_whitening(vectors_df)
    assert (
        model.explained == pytest.approx([0.2] * 5)
        and model.identity_error(vectors_df) < 1e-12
    )


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 1.0]], [[0.5, 1.0]] * 3])
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    data_dir = write_table(
        tmp_path, "embeddings", EMBEDDINGS_SCHEMA, enumerate(vectors)
    )
    assert jobs.embedding_whitened_components(spark, data_dir).collect() == []


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "embeddings", EMBEDDINGS_SCHEMA, enumerate([[0.0], [1e9], [3e38]])
    )
    rows = (
        jobs.embedding_whitened_components(spark, data_dir).orderBy("vec_id").collect()
    )
    assert [(row.n, row.deviation, round(row.whitened, 9)) for row in rows] == [
        (2, None, -1),
        (2, None, 1),
    ]


def test_job_matches_dense_svd(spark, rough):
    input_rows = run_sql(
        rough,
        "SELECT vec_id, embedding FROM embeddings WHERE embedding NOT NULL ORDER BY 1",
    )[1]
    x = (
        np.floor(64 * np.array([vector for _, vector in input_rows])).astype(np.int64)
        + 1_000_000
    )
    n, centred = len(x), x - x.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)

    result_pdf = jobs.embedding_whitened_components(spark, rough).toPandas()
    pivots = {
        name: result_pdf.pivot(index="vec_id", columns="component", values=name)
        for name in result_pdf.columns[2:]
    }
    assert list(pivots["n"].index) == [vec_id for vec_id, _ in input_rows] and set(
        result_pdf.n
    ) == {n}
    assert (
        pivots["deviation"].to_numpy().T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert pivots["explained"].to_numpy() == pytest.approx(
        np.tile(singular_values[:32] ** 2 / (singular_values**2).sum(), (n, 1))
    )
    expected = centred @ axes[:32].T / singular_values[:32] * math.sqrt(n)
    whitened = pivots["whitened"].to_numpy()
    assert whitened == pytest.approx(
        expected * np.sign((expected * whitened).sum(axis=0)), abs=1e-8
    )
    assert (
        result_pdf.identity_error.nunique() == 1
        and result_pdf.identity_error[0] < 1e-12
    )


def test_saved_model_transforms_new_vectors(spark, tmp_path):
    corners = [[12.0, 4.0], [8.0, 4.0], [12.0, 2.0], [8.0, 2.0]]
    data_dir = write_table(
        tmp_path, "embeddings", EMBEDDINGS_SCHEMA, enumerate(corners)
    )
    assert_rows_equal(
        jobs.fit_embedding_whitening(spark, data_dir, f"{tmp_path}/model"),
        [(1, 4.0, 0.8), (2, 1.0, 0.2)],
    )
    write_table(
        tmp_path, "later", EMBEDDINGS_SCHEMA, [(7, [16.0, 1.0]), (8, None), (9, [1.0])]
    )
    whitened_df = jobs.whiten_embeddings(
        spark, f"{tmp_path}/model", f"{tmp_path}/later.parquet"
    )
    assert_rows_equal(whitened_df, [(7, [3.0, -2.0]), (8, None), (9, None)])


def test_empty_model_can_be_saved_and_loaded(spark, table, tmp_path):
    fit_whitening(table([], VECTORS_SCHEMA)).save(spark, str(tmp_path))
    loaded_model = Whitening.load(spark, str(tmp_path))
    assert (loaded_model.n_rows, loaded_model.axes.shape) == (0, (0, 0))
