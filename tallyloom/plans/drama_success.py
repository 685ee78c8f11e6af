"""Keyword-based prediction of drama success, with a separate model for each cost and popularity quadrant."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import run_concurrently, materialize
from tallyloom.operators.aggregates import filter_large_groups
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.models.classification import ForestSetting, Shape, tune_forest
from tallyloom.operators.models.forests import Forest
from tallyloom.operators.models.metrics import binary_f1
from tallyloom.operators.models.selection import lasso_select
from tallyloom.operators.models.shapley import explained
from tallyloom.operators.sampling import stratified_split
from tallyloom.plans.dramas import explode_keywords, build_modelling_table
from tallyloom.sources.tables import JobOutputs, StagedTable, read_table, small_table

MIN_QUADRANT_SIZE = 10
HOLDOUT_FRACTION = Fraction(3, 10)
N_FOLDS = 5
LASSO_ALPHAS = np.logspace(-5, 1, 50)
TARGET_KEYWORD_COUNT = 50
FOREST_GRID = tuple(
    ForestSetting(n_trees, depth, leaf_size=2)
    for n_trees in (25, 50)
    for depth in (5, 15)
)
SEED, BACKGROUND_SEED = 7, 8

PREDICTIONS_SCHEMA = "drama_id bigint, quadrant int, target int, probability double, predicted int, n_trees int, max_depth int"
EXPLANATIONS_SCHEMA = (
    "drama_id bigint, keyword string, quadrant int, has_keyword boolean, "
    "shapley_value double, base_value double, probability double"
)


@dataclass(frozen=True)
class KeywordSelection:
    """Feature selection result.

    Holds the ``dramas`` with their ``fold`` (null for the holdout set), their ``keywords``, and the keywords
    ``selected`` for each quadrant.
    """

    dramas: DataFrame
    keywords: DataFrame
    selected: DataFrame

    def reduced(self) -> DataFrame:
        """Return the dramas with a ``keywords`` array restricted to those selected for their quadrant."""
        selected_keywords = self.keywords.join(self.dramas, "drama_id").join(
            self.selected, ["quadrant", "keyword"]
        )
        keyword_lists = selected_keywords.groupBy("drama_id").agg(
            F.sort_array(F.collect_list("keyword")).alias("keywords")
        )
        return self.dramas.join(keyword_lists, "drama_id", "left").withColumn(
            "keywords", F.coalesce("keywords", F.array())
        )


@dataclass(frozen=True)
class QuadrantModel:
    """A quadrant's tuned random forest, with its keyword features and its training and holdout sets."""

    keywords: list[str]
    forest: Forest
    training: DataFrame
    holdout: DataFrame

    def predictions(self) -> DataFrame:
        """Return the holdout set with its success ``probability``, predicted label and the forest's hyperparameters."""
        hyperparams = {
            "n_trees": F.lit(len(self.forest.roots)),
            "max_depth": F.lit(self.forest.depth),
        }
        scored = self.holdout.withColumns(
            {"probability": self.forest.probability(), **hyperparams}
        )
        return scored.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))

    def explanations(self) -> DataFrame:
        """Return one row per holdout drama and ``keyword``, with its Shapley value."""
        shapley_values = explained(
            self.holdout, self.forest, self.keywords, self.training, BACKGROUND_SEED
        )
        return shapley_values.withColumns(
            {"keyword": F.col("feature"), "has_keyword": F.col("value") > 0}
        )


def _union_and_materialize(
    spark: SparkSession, parts: Iterable[DataFrame], schema: str
) -> DataFrame:
    empty_df = small_table(spark, [], schema)
    return materialize(
        reduce(
            DataFrame.union, (part.select(empty_df.columns) for part in parts), empty_df
        )
    )


def select_keywords(raw_dramas: DataFrame) -> KeywordSelection:
    """Split each large enough quadrant into training and holdout sets, and select keywords on training data only."""
    modelling_table = build_modelling_table(raw_dramas).select(
        "drama_id", "quadrant", "target"
    )
    eligible_dramas = filter_large_groups(
        modelling_table, "quadrant", MIN_QUADRANT_SIZE - 1
    )
    dramas = materialize(
        stratified_split(
            eligible_dramas, ["drama_id"], "quadrant", HOLDOUT_FRACTION, N_FOLDS, SEED
        )
    )
    training = dramas.dropna().toDF("id", "segment", "target", "fold")
    keywords = explode_keywords(raw_dramas)
    selected = lasso_select(
        training, keywords.toDF("id", "feature"), LASSO_ALPHAS, TARGET_KEYWORD_COUNT
    )
    return KeywordSelection(
        dramas,
        keywords,
        materialize(selected.toDF("quadrant", "keyword", "alpha", "weight")),
    )


def _build_quadrant_models(
    spark: SparkSession,
    models_dir: str,
    forest_of: Callable[[StagedTable, DataFrame, int], Forest],
) -> list[QuadrantModel]:
    """Build a model for each quadrant (at most four) that has selected keywords in ``models_dir``."""
    reduced, selected = (
        StagedTable(spark, f"{models_dir}/{name}").read()
        for name in ("reduced", "selected")
    )

    def build_model(quadrant: int, keywords: list[str]) -> QuadrantModel:
        feature_vector = F.array(
            *[
                F.array_contains("keywords", keyword).cast("double")
                for keyword in keywords
            ]
        )
        examples = reduced.where(F.col("quadrant") == quadrant).withColumns(
            {
                "id": F.col("drama_id"),
                "label": F.col("target"),
                "vector": feature_vector,
            }
        )
        training = examples.where(F.col("fold").isNotNull())
        forest = forest_of(
            StagedTable(spark, f"{models_dir}/forest_{quadrant}"),
            training,
            len(keywords),
        )
        return QuadrantModel(
            keywords, forest, training, examples.where(F.col("fold").isNull())
        )

    quadrant_keywords = sorted(
        selected.groupBy("quadrant")
        .agg(F.sort_array(F.collect_list("keyword")))
        .collect()
    )
    return run_concurrently(
        spark, [partial(build_model, *row) for row in quadrant_keywords]
    )


def fit_quadrant_models(
    raw_dramas: DataFrame,
    outputs: JobOutputs,
    grid: Sequence[ForestSetting] = FOREST_GRID,
) -> list[QuadrantModel]:
    """Select keywords and tune a random forest for each quadrant, saving both for ``load_quadrant_models``."""
    selection = select_keywords(raw_dramas)
    classifier = RandomForestClassifier(impurity="entropy", seed=SEED)
    outputs.save_all(reduced=selection.reduced(), selected=selection.selected)

    def tune_and_save(
        forest_table: StagedTable, training: DataFrame, n_keywords: int
    ) -> Forest:
        forest = tune_forest(
            training, Shape(training.count(), n_keywords, 2), classifier, grid, N_FOLDS
        )
        forest_table.replace(forest.as_table(raw_dramas.sparkSession))
        return forest

    return _build_quadrant_models(
        raw_dramas.sparkSession, outputs.folder, tune_and_save
    )


def load_quadrant_models(spark: SparkSession, models_dir: str) -> list[QuadrantModel]:
    """Load the models saved by ``fit_quadrant_models`` without refitting."""
    return _build_quadrant_models(
        spark,
        models_dir,
        lambda forest_table, *_: Forest.from_table(forest_table.read()),
    )


def drama_lasso_select(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select about 50 keywords per quadrant with lasso, and write the split assignments and the reduced dataset."""
    selection = select_keywords(read_table(spark, data_dir, "dramas"))
    split_label = (
        F.when(F.col("fold").isNull(), "holdout").otherwise("training").alias("side")
    )
    JobOutputs(spark, output_dir, "drama_lasso_select").save_all(
        sides=selection.dramas.select("drama_id", "quadrant", split_label, "fold"),
        reduced=selection.reduced(),
    )
    return selection.selected


def drama_forest_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[ForestSetting] = FOREST_GRID,
) -> DataFrame:
    """Tune a random forest per quadrant by cross-validation, save it and evaluate it on the holdout set."""
    models = fit_quadrant_models(
        read_table(spark, data_dir, "dramas"),
        JobOutputs(spark, output_dir, "drama_forests"),
        grid,
    )
    predictions = _union_and_materialize(
        spark, (model.predictions() for model in models), PREDICTIONS_SCHEMA
    )
    scores = predictions.groupBy("quadrant").agg(
        binary_f1(F.col("target"), F.col("predicted")).alias("holdout_f1")
    )
    return join_group_summary(predictions, scores, ["quadrant"])


def drama_shapley(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute keyword Shapley values for each holdout prediction, and write a keyword importance ranking per quadrant.

    Pass the output directory of ``drama_forest_search`` as ``models_dir`` to explain its saved forests instead of
    fitting new ones.
    """
    outputs = JobOutputs(spark, output_dir, "drama_shapley")
    raw_dramas = read_table(spark, data_dir, "dramas")
    models = (
        load_quadrant_models(spark, models_dir)
        if models_dir
        else fit_quadrant_models(raw_dramas, outputs)
    )
    shapley_values = _union_and_materialize(
        spark,
        run_concurrently(spark, [model.explanations for model in models]),
        EXPLANATIONS_SCHEMA,
    )
    importances = shapley_values.groupBy("quadrant", "keyword").agg(
        F.avg(F.abs("shapley_value")).alias("mean_absolute_value")
    )
    ranking = importances.orderBy("quadrant", F.desc("mean_absolute_value"))
    outputs.save("keywords", ranking)
    return shapley_values
