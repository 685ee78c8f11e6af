"""Test sampled Shapley values against exact values computed over every coalition and background row."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from tallyloom.operators.models.sampled_shapley import sampled_shapley_values
from tests.support import write_table

POINTS_SCHEMA = "id bigint, vector array<double>"


def compute_exact_shapley_values(predict, points, background):
    n_features = points.shape[1]
    values = np.zeros(points.shape)
    for in_coalition in map(np.array, product([False, True], repeat=n_features)):
        coalition_value = predict(
            np.where(in_coalition, points[:, None], background)
        ).mean(axis=1)
        size = in_coalition.sum()
        values += np.outer(
            coalition_value,
            np.where(in_coalition, 1 / max(size, 1), -1 / max(n_features - size, 1))
            / math.comb(n_features, size),
        )
    return values


def test_model_agnostic_shapley_values_meet_target_standard_error(table):
    points, background = np.split(np.random.default_rng(0).random((330, 4)), [30])
    model_sql = "SELECT *, array(0d, if(vector[0] * vector[1] > vector[2], 0.9d, 0.1d)) AS probability FROM __THIS__"
    input_dfs = (
        table(enumerate(matrix.tolist()), POINTS_SCHEMA)
        for matrix in (points, background)
    )
    result_pdf = sampled_shapley_values(
        SQLTransformer(statement=model_sql), 1, *input_dfs, "abcd", standard_error=0.015
    ).toPandas()

    def predict(x):
        return np.where(x[..., 0] * x[..., 1] > x[..., 2], 0.9, 0.1)

    values = result_pdf.pivot(
        index="id", columns="feature", values="shapley_value"
    ).to_numpy()
    errors = values - compute_exact_shapley_values(predict, points, background)
    assert (
        result_pdf.standard_error.max() <= 0.015
        and np.sqrt(np.mean(errors**2)) < 0.015
        and np.abs(errors).max() < 0.06
    )
    assert values[:, 3] == pytest.approx(0, abs=1e-9)
    assert values.sum(axis=1) == pytest.approx(
        predict(points) - predict(background).mean()
    )
