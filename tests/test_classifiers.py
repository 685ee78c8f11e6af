"""Tests for classifiers, keyword selection and Shapley values using reference results and holdout accuracy."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from tallyloom.operators.models import selection
from tallyloom.operators.models.forests import fit_forest, prepare_mllib_input
from tallyloom.operators.models.shapley import shapley_matrix
from tallyloom.operators.vectors.mixtures import add_main_component_probability
from tallyloom.plans import drama_success, dramas_sql, leaves
from tallyloom.sources.tables import StagedTable
from tests.support import (
    assert_lasso_optimality,
    assert_rows_equal,
    run_sql,
    write_table,
)


def fit_proximal_gradient(x, signed_labels, params):
    """Fit a linear classifier by accelerated proximal gradient descent, as a slow but simple reference."""
    step_size = 1 / (2 * np.linalg.norm(x, 2) ** 2)
    weights = np.zeros(x.shape[1])
    lookahead = weights
    shrinkage = step_size / params.c * np.append(np.ones(x.shape[1] - 1), 0)
    for i in range(3000):
        margins = signed_labels * (x @ lookahead)
        neg_gradient = (
            1 / (1 + np.exp(margins))
            if params.loss == "logistic"
            else 2 * np.maximum(1 - margins, 0)
        )
        updated = lookahead + step_size * (neg_gradient * signed_labels) @ x
        updated = (
            np.sign(updated) * np.maximum(abs(updated) - shrinkage, 0)
            if params.penalty == "l1"
            else updated / (1 + shrinkage)
        )
        lookahead = updated + i / (i + 3) * (updated - weights)
        weights = updated
    return weights


def test_forest_predictions_match_mllib_and_shapley_values_are_exact(table):
    rng = np.random.default_rng(9)
    x = np.column_stack([rng.integers(0, 6, (300, 3)), np.zeros(300)])
    labels = (x[:, 0] * x[:, 1] + rng.integers(0, 2, 300)).astype(int) % 3
    examples_df = table(
        zip(range(300), x, labels), "id int, vector array<double>, label int"
    )
    train_df = prepare_mllib_input(
        examples_df, ["id"], n_rows=300, n_features=4, n_classes=3
    )
    classifier = RandomForestClassifier(numTrees=6, maxDepth=6, seed=1)
    model = classifier.fit(train_df)
    forest = fit_forest(train_df, classifier, label=2)
    assert forest.predict(x[:20]) == pytest.approx(
        [model.predictProbability(Vectors.dense(row))[2] for row in x[:20]]
    )

    for trees, background in ((forest, x[100:130]), (forest.cut(3, 2), x[:1])):
        for row, values in zip(x[:8], shapley_matrix(trees, x[:8], background)):
            expected = np.zeros(4)
            for permutation in itertools.permutations(range(4)):
                coalitions = [
                    np.isin(range(4), permutation[:size]) for size in range(5)
                ]
                payoffs = [
                    trees.predict(np.where(coalition, row, background)).mean()
                    for coalition in coalitions
                ]
                expected[list(permutation)] += np.diff(payoffs) / math.factorial(4)
            assert values == pytest.approx(expected, abs=1e-12)


def test_selected_keywords_satisfy_lasso_optimality_on_training_split(
    spark, rough, tmp_path
):
    selected = drama_success.drama_lasso_select(spark, rough, str(tmp_path)).toPandas()
    splits = (
        StagedTable(spark, f"{tmp_path}/reduced")
        .read()
        .toPandas()
        .set_index("drama_id")
    )
    indicators = pd.DataFrame(run_sql(rough, dramas_sql.DRAMA_KEYWORD_INDICATORS)[1])
    matrix = pd.crosstab(indicators[0], indicators[1])
    assert set(selected["quadrant"]) == set(splits["quadrant"])
    for (quadrant, alpha), fit in selected.groupby(["quadrant", "alpha"]):
        dramas = splits[splits["quadrant"] == quadrant]
        training = dramas.dropna(subset="fold")
        assert len(training) == math.floor(0.7 * len(dramas))
        assert min(20, len(training) // 2) <= len(fit) <= 80
        weights = (
            fit.set_index("keyword")["weight"]
            .reindex(matrix.columns, fill_value=0)
            .to_numpy()
        )
        x = matrix.reindex(training.index, fill_value=0).to_numpy()
        assert_lasso_optimality(x, training["target"].to_numpy(), weights, alpha)


def test_selects_best_alpha_on_full_regularization_path(table):
    rng = np.random.default_rng(12)
    alphas = np.logspace(-4, 0, 12)
    x = (rng.random((120, 12)) < 0.4) * 1.0
    folds = np.arange(120) % 5
    y = (x @ np.linspace(0, 1, 12) + rng.normal(0, 0.5, 120) > 2.4) * 1.0

    def count_selected_features(mask, alpha):
        centred = x[mask] - x[mask].mean(axis=0)
        weights = np.zeros(12)
        for j in list(range(12)) * 100:
            rho = (
                centred[:, j] @ (y[mask] - centred @ weights)
                + weights[j] * (centred[:, j] ** 2).sum()
            )
            weights[j] = (
                np.sign(rho)
                * max(abs(rho) - alpha * len(centred), 0)
                / (centred[:, j] ** 2).sum()
            )
        return np.count_nonzero(weights)

    feature_counts = {
        alpha: sum(count_selected_features(folds != fold, alpha) for fold in range(5))
        for alpha in alphas
    }
    examples_df = table(
        [(i, 1, folds[i], int(y[i])) for i in range(120)],
        "id int, segment int, fold int, target int",
    )
    indicators_df = table(
        [(i, f"f{j}") for i, j in zip(*x.nonzero())], "id int, feature string"
    )
    for target_count in (4, 12):
        selected_alphas = {
            row.alpha
            for row in selection.lasso_select(
                examples_df, indicators_df, alphas, target_count
            ).collect()
        }
        assert selected_alphas == {
            min(alphas, key=lambda alpha: abs(feature_counts[alpha] - 5 * target_count))
        }


def test_selects_rare_feature_outside_initial_candidates(table, monkeypatch):
    rng = np.random.default_rng(13)
    x = rng.random((200, 10)) < np.linspace(0.6, 0.1, 10)
    rows = [(i, 1, i % 5, int(x[i, 9] or rng.random() < 0.1)) for i in range(200)]
    examples_df = table(rows, "id int, segment int, fold int, target int")
    indicators_df = table(
        [(i, f"f{j}") for i, j in zip(*x.nonzero())], "id int, feature string"
    )
    expected = selection.lasso_select(
        examples_df, indicators_df, [0.1, 0.03, 0.01], wanted=2
    ).collect()
    assert "f9" in [row.feature for row in expected]
    monkeypatch.setattr(selection, "CANDIDATES", 8)
    assert_rows_equal(
        selection.lasso_select(examples_df, indicators_df, [0.1, 0.03, 0.01], wanted=2),
        expected,
    )


@pytest.fixture(scope="module")
def planted_dramas(spark, tmp_path_factory):
    """Write a synthetic single-quadrant table where a drama succeeds if and only if it has the keyword ``hit``."""
    rng = np.random.default_rng(10)
    keyword_lists = [
        [word for word in ("hit", "feud", "era", "secret") if rng.random() < 0.5]
        for _ in range(150)
    ]
    rows = [
        (i, "1", ", ".join(words), 1, 1.0, 9.0 if "hit" in words else 5.0, [])
        for i, words in enumerate(keyword_lists)
    ]
    schema = (
        "drama_id bigint, cast_ids string, keywords string, number_of_episodes int, popularity double, "
        "average_rating double, people array<struct<person_id: bigint, popularity: double>>"
    )
    return write_table(tmp_path_factory.mktemp("planted"), "dramas", schema, rows)


def test_tuned_forest_learns_synthetic_rule_and_shapley_reuses_saved_model(
    spark, planted_dramas, tmp_path, monkeypatch
):
    rows = drama_success.drama_forest_search(
        spark, planted_dramas, str(tmp_path)
    ).collect()
    monkeypatch.setattr(drama_success, "tune_forest", None)
    shapley_df = drama_success.drama_shapley(
        spark, planted_dramas, models_dir=str(tmp_path)
    )
    assert_rows_equal(
        shapley_df.select("drama_id", "probability"),
        [(row.drama_id, row.probability) for row in rows],
    )
    assert len(rows) == 45
    assert all(row.predicted == row.target for row in rows)
    assert {(row.n_trees, row.max_depth, row.holdout_f1) for row in rows} == {
        (25, 5, 1)
    }


def test_predictive_keyword_gets_full_shapley_attribution(spark, planted_dramas):
    rows = drama_success.drama_shapley(spark, planted_dramas).collect()
    assert [row.keyword for row in rows] == ["hit"] * 45
    for row in rows:
        assert row.base_value + row.shapley_value == pytest.approx(
            row.probability, abs=1e-9
        )
        assert (row.shapley_value > 0) == row.has_keyword


def test_mixture_model_separates_outliers_and_keeps_constant_class(table):
    rng = np.random.default_rng(11)
    vectors = [
        *rng.normal([200, 50], [30, 5], (1500, 2)),
        *[[1.0, 0.0]] * 600,
        *[[7.0, 7.0]] * 3,
    ]
    points_df = table(
        [(i, int(i >= 2100), v) for i, v in enumerate(vectors)],
        "id int, label int, vector array<double>",
    )
    result_df = add_main_component_probability(
        points_df, ["id"], 2, tie_entry=0, seed=1
    )
    assert_rows_equal(
        result_df.select("id", "probability"),
        [(i, float(not 1500 <= i < 2100)) for i in range(2103)],
    )


def test_outlier_removal_keeps_at_least_half_of_regions_per_leaf_class(spark, rough):
    regions = leaves.leaf_outlier_removal(spark, rough).toPandas()
    assert regions.groupby("leaf_class")["is_kept"].mean().between(0.5, 0.99).all()
    assert regions["keep_probability"].between(0, 1).all()


def test_leaf_classifiers_beat_chance(spark, rough):
    models = leaves.leaf_model_comparison(spark, rough).orderBy("rank").toPandas()
    assert sorted(models["model"]) == [
        "boosted_trees",
        "decision_tree",
        "knn",
        "logistic",
        "random_forest",
    ]
    assert models["validation_accuracy"].is_monotonic_decreasing
    assert (models["validation_accuracy"] > 1.25 * models["chance"]).all()


def test_leaf_shapley_values_and_base_value_sum_to_prediction(spark, rough):
    values = leaves.leaf_shapley(spark, rough).toPandas()
    regions = values.groupby(["image_id", "region_no"])
    assert set(regions.size()) == {4}
    (base_value,) = set(values["base_value"])
    totals = base_value + regions["shapley_value"].sum()
    assert list(totals) == pytest.approx(list(regions["probability"].max()), abs=1e-9)
