"""One-step-ahead forecasts of many daily series at once, each from its own preceding values."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import estimate_task_count
from tallyloom.operators.batches import flat_map_rows
from tallyloom.operators.models.regression import fit_least_squares, linear_prediction
from tallyloom.operators.timeseries import with_lags


@dataclass(frozen=True)
class LagForecast:
    """Predicts ``value`` from its ``lags`` preceding values. Days before ``cutoff`` train, later ones test."""

    by: Sequence[str]
    day: str
    value: str
    lags: int
    cutoff: date

    @property
    def features(self) -> list[str]:
        return [f"lag_{n}" for n in range(1, self.lags + 1)]

    def examples(self, series: DataFrame) -> DataFrame:
        """The days that have all their lags, marked by ``is_test``."""
        lagged = with_lags(series, self.day, self.value, self.lags, self.by)
        return lagged.withColumn("is_test", F.col(self.day) >= self.cutoff)

    def fit_linear(self, examples: DataFrame) -> DataFrame:
        """``n_train, intercept, coefficients`` of each series with more training days than lags."""
        models = fit_least_squares(
            examples.where(~F.col("is_test")), self.features, self.value, self.by
        )
        return models.where(F.col("n") > self.lags).withColumnRenamed("n", "n_train")

    def predict_linear(self, examples: DataFrame, models: DataFrame) -> DataFrame:
        """The test days with their ``prediction``, which is null for a series without a model."""
        tests = examples.where("is_test").join(models, list(self.by), "left")
        return tests.withColumn("prediction", linear_prediction(self.features))

    def predict_by_forest(
        self, examples: DataFrame, trees: int, depth: int, seed: int
    ) -> DataFrame:
        """A random forest's ``prediction`` for every day of each series with more training days than lags.

        The calendar bounds a series, while their number is open. So each forest grows inside one task and
        the series run side by side, where MLlib would start a chain of cluster jobs per series.
        """

        def forecast(
            days: np.ndarray, is_test: np.ndarray, values: np.ndarray, lags: np.ndarray
        ) -> Iterator[tuple]:
            features = lags.reshape(len(values), -1)
            yield days, is_test, values, _fit_predict_forest(
                features, values, ~is_test, trees, depth, seed
            )

        example = F.struct(
            self.day, "is_test", self.value, F.array(self.features).alias("x")
        )
        days = F.sort_array(F.collect_list(example))
        packed = (
            examples.repartition(estimate_task_count(examples.sparkSession), *self.by)
            .groupBy(*self.by)
            .agg(days.alias("_days"), F.count_if(~F.col("is_test")).alias("_n_train"))
            .where(F.col("_n_train") > self.lags)
            .select(
                *self.by,
                f"_days.{self.day}",
                "_days.is_test",
                f"_days.{self.value}",
                F.flatten("_days.x"),
            )
            .toDF(*self.by, "days", "is_test", "values", "lags")
        )
        columns = (
            f"{self.day} date, is_test boolean, {self.value} double, prediction double"
        )
        return flat_map_rows(packed, self.by, forecast, columns)


def _find_best_splits(
    nodes: np.ndarray, x: np.ndarray, residuals: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per node, the largest drop in squared error that a threshold on ``x`` achieves, and that threshold."""
    by_x = np.argsort(x)
    order = by_x[
        np.argsort(nodes[by_x].astype(np.min_scalar_type(n_nodes)), kind="stable")
    ]
    nodes, x, sizes = nodes[order], x[order], np.bincount(nodes)
    cuts = np.flatnonzero((nodes[1:] == nodes[:-1]) & (x[1:] > x[:-1]))
    n_right = np.cumsum(sizes)[nodes[cuts]] - cuts - 1
    # Each node's residuals add up to 0, so one running sum serves all nodes.
    gains = np.cumsum(residuals[order])[cuts] ** 2 * (
        1 / n_right + 1 / (sizes[nodes[cuts]] - n_right)
    )
    best = np.zeros(n_nodes)
    thresholds = np.full(n_nodes, np.inf)
    np.maximum.at(best, nodes[cuts], gains)
    cuts = cuts[gains == best[nodes[cuts]]]
    thresholds[nodes[cuts]] = np.minimum(
        (x[cuts] + x[cuts + 1]) / 2, np.nextafter(x[cuts + 1], -np.inf)
    )
    return best, thresholds


def _fit_predict_forest(
    x: np.ndarray,
    y: np.ndarray,
    is_training: np.ndarray,
    trees: int,
    depth: int,
    seed: int,
) -> np.ndarray:
    """Mean prediction for all rows of bootstrapped trees that try a third of the features per split.

    The trees grow together, level by level; ``nodes`` holds each row's current node in each tree.
    """
    random, (n_rows, width) = np.random.default_rng(seed), x.shape
    drawn = random.choice(np.flatnonzero(is_training), trees * is_training.sum())
    drawn_for = np.repeat(np.arange(trees), is_training.sum())
    nodes = np.tile(np.arange(trees)[:, None], n_rows)
    for level in range(depth + 1):
        n_nodes, holding = trees << level, nodes[drawn_for, drawn]
        means = np.bincount(holding, y[drawn]) / np.maximum(np.bincount(holding), 1)
        if level < depth:
            cuts = np.array(
                [
                    _find_best_splits(
                        holding, column[drawn], y[drawn] - means[holding], n_nodes
                    )
                    for column in x.T
                ]
            )
            is_tried = 3 * random.random((width, n_nodes)).argsort(axis=0) < width
            feature = np.where(is_tried, cuts[:, 0], -1).argmax(axis=0)[nodes]
            nodes = 2 * nodes + (
                x[np.arange(n_rows), feature] > cuts[feature, 1, nodes]
            )
    return np.clip(
        means[nodes].mean(axis=0), y[is_training].min(), y[is_training].max()
    )
