"""Leaf scan jobs: image segmentation, shape feature extraction and species classification."""

import json
from fractions import Fraction

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import materialize, spread
from tallyloom.functions.numbers import round_for_determinism
from tallyloom.operators import images
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.models.boosting import Boosting
from tallyloom.operators.models.classification import (
    Shape,
    boosting_learner,
    cross_validate,
    logistic_learner,
    tree_learner,
)
from tallyloom.operators.models.features import index_labels
from tallyloom.operators.models.forests import fit_forest
from tallyloom.operators.models.metrics import chance_criterion
from tallyloom.operators.models.shapley import explained
from tallyloom.operators.ordering import with_row_number, top_k
from tallyloom.operators.sampling import stratified_split
from tallyloom.operators.vectors.mixtures import add_main_component_probability
from tallyloom.sources.files import read_labelled_files
from tallyloom.sources.tables import JobOutputs, read_table, small_table

# Pixels with a grey level below 40% of white (255) count as dark.
DARK_THRESHOLD = 102
MORPHOLOGY_ITERATIONS = 3
TILE_GRID_SIZE = 9
TILE_MARGIN = Fraction(1, 20)
MIN_TILE_SIDE = 3
BLANK_THRESHOLD = 5
# Template to match: a disc of radius 7 in a 21x21 pixel square.
DISC_TEMPLATE = [
    [int(dy**2 + dx**2 <= 7**2) for dx in range(-10, 11)] for dy in range(-10, 11)
]
MIN_CORRELATION = 0.8
SCAN_EXTENSION = ".jpg"
# The class label is the sixth character of a file name like plantA_17.jpg.
CLASS_POSITION = 6
REGION_KEY = ["image_id", "region_no"]
SHAPE_FEATURES = ["perimeter", "area", "eccentricity", "perimeter_per_area"]
HOLDOUT_FRACTION = Fraction(1, 4)
N_FOLDS = 5
N_NEIGHBORS = 5
FOREST_TREES = 100
# Use MLlib's maximum depth so that trees grow until their leaf nodes are pure.
TREE_DEPTH = 30
BOOSTING = Boosting(rounds=100, depth=6, learning_rate=0.3)
EXPLAINED_CLASS = "B"
SEED, BACKGROUND_SEED = 7, 8


def load_scans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the PPM files under ``source_dir`` into an image table, parsing each class from the file name."""
    files = read_labelled_files(
        spark, source_dir, [".ppm"], rf"\A.{{{CLASS_POSITION - 1}}}(.)"
    )
    return images.decode_ppm_images(
        files.withColumnRenamed("label", "leaf_class"), ["file_name", "leaf_class"]
    )


def _read_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "leaf_images").where(images.is_valid_image())
    )


def image_binarize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Binarize every image with a fixed threshold and Otsu's method, write both masks and count their dark pixels."""
    masks = images.binarize(
        _read_valid_images(spark, data_dir), ["image_id"], DARK_THRESHOLD
    )
    n_dark_fixed, n_dark_otsu = (
        F.size(f"{method}_mask").cast("bigint").alias(f"n_dark_{method}")
        for method in ("fixed", "otsu")
    )
    saved_masks = JobOutputs(spark, output_dir, "image_binarize").save("masks", masks)
    return saved_masks.select(
        "image_id", "n_pixels", n_dark_fixed, "otsu_level", n_dark_otsu
    )


def image_morphology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply dilation, erosion, opening and closing to each image's dark-pixel mask."""
    masks = images.apply_morphology(
        _read_valid_images(spark, data_dir),
        ["image_id"],
        DARK_THRESHOLD,
        MORPHOLOGY_ITERATIONS,
    )
    return masks.select(
        "image_id",
        "operation",
        F.size("marked").cast("bigint").alias("n_marked"),
        "marked",
    )


def image_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every image into a 9x9 grid, count the dark pixels in each cropped tile and flag blank tiles."""
    eligible_images = _read_valid_images(spark, data_dir).where(
        F.least("height", "width") >= TILE_GRID_SIZE * MIN_TILE_SIDE
    )
    tiles = images.count_dark_pixels_per_tile(
        eligible_images, ["image_id"], DARK_THRESHOLD, TILE_GRID_SIZE, TILE_MARGIN
    )
    return tiles.withColumn("is_blank", F.col("ink") < BLANK_THRESHOLD)


def image_template_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate discs in the scans by correlating each dark-pixel mask with the disc template."""
    return images.match_template(
        _read_valid_images(spark, data_dir),
        ["image_id"],
        DARK_THRESHOLD,
        DISC_TEMPLATE,
        MIN_CORRELATION,
    )


def find_template(
    spark: SparkSession, images_path: str, template: str, min_score: str
) -> DataFrame:
    """Search a Parquet table of images for a template, given as a JSON matrix of integers where higher is darker."""
    valid_images = spread(
        spark.read.parquet(images_path).where(images.is_valid_image())
    )
    return images.match_template(
        valid_images,
        ["image_id"],
        DARK_THRESHOLD,
        json.loads(template),
        float(min_score),
    )


def _read_labelled_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    scans = read_table(spark, data_dir, "leaf_images").where(
        F.col("file_name").endswith(SCAN_EXTENSION)
    )
    return scans.withColumn("leaf_class", F.substring("file_name", CLASS_POSITION, 1))


def _extract_regions(scans: DataFrame) -> DataFrame:
    valid_scans = spread(scans.where(images.is_valid_image()))
    regions = images.regions(
        valid_scans, ["image_id", "leaf_class"], DARK_THRESHOLD, MORPHOLOGY_ITERATIONS
    )
    return regions.select(*REGION_KEY, *regions.drop(*REGION_KEY).columns)


def leaf_regions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and measure the regions in the labelled scans. Invalid scans are listed in ``skipped_images``."""
    scans = _read_labelled_scans(spark, data_dir)
    skipped = scans.where(~images.is_valid_image()).select("image_id", "file_name")
    JobOutputs(spark, output_dir, "leaf_regions").save("skipped_images", skipped)
    return _extract_regions(scans)


def _flag_outlier_regions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the regions with ``vector``, ``label`` and ``is_kept`` columns, and the class-to-label mapping."""
    regions = materialize(
        _extract_regions(_read_labelled_scans(spark, data_dir)).withColumn(
            "vector", F.array(*SHAPE_FEATURES)
        )
    )
    classes = index_labels(regions, "leaf_class")
    labelled = materialize(regions.join(classes, "leaf_class"))
    scored = add_main_component_probability(
        labelled, REGION_KEY, classes.count(), SHAPE_FEATURES.index("area"), SEED
    )
    probability = round_for_determinism("probability", decimals=7)
    return (
        scored.withColumns(
            {"keep_probability": probability, "is_kept": probability >= 0.5}
        ),
        classes,
    )


def _build_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Materialize the inlier regions as ``id, vector, label, fold`` rows; holdout rows have a null fold."""
    flagged, classes = _flag_outlier_regions(spark, data_dir)
    inliers = with_row_number(
        flagged.where("is_kept").select(*REGION_KEY, "vector", "label"),
        REGION_KEY,
        "id",
    )
    return (
        materialize(
            stratified_split(inliers, ["id"], "label", HOLDOUT_FRACTION, N_FOLDS, SEED)
        ),
        classes,
    )


def _build_random_forest() -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=FOREST_TREES, maxDepth=TREE_DEPTH, seed=SEED)


def leaf_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate leaves from noise regions within each class using a two-component Gaussian mixture."""
    flagged, _ = _flag_outlier_regions(spark, data_dir)
    return flagged.select(
        *REGION_KEY, "leaf_class", "area", "keep_probability", "is_kept"
    )


def leaf_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank five leaf shape classifiers by cross-validation accuracy, in percent, on the same stratified folds."""
    examples, classes = _build_examples(spark, data_dir)
    learners = {
        "boosted_trees": boosting_learner(BOOSTING),
        "random_forest": tree_learner(_build_random_forest()),
        "decision_tree": tree_learner(
            DecisionTreeClassifier(maxDepth=TREE_DEPTH, seed=SEED)
        ),
        "logistic": logistic_learner,
    }
    mean_accuracies = (
        cross_validate(
            examples.where(F.col("fold").isNotNull()),
            classes.count(),
            learners,
            N_NEIGHBORS,
        )
        .groupBy("model")
        .agg(
            *[
                F.round(100 * F.avg(f"{split}_accuracy"), 10)
                for split in ("train", "test")
            ]
        )
        .toDF("model", "train_accuracy", "validation_accuracy")
    )
    ranked = top_k(
        mean_accuracies, len(learners) + 1, [F.desc("validation_accuracy"), "model"]
    )
    return join_group_summary(ranked, chance_criterion(examples, "label")).select(
        "model",
        "n",
        "train_accuracy",
        "validation_accuracy",
        (100 * F.col("chance")).alias("chance"),
        "rank",
    )


def leaf_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values for a random forest's predicted probability of one class on the holdout set."""
    examples, classes = _build_examples(spark, data_dir)
    training = examples.where(F.col("fold").isNotNull())
    holdout = examples.where(F.col("fold").isNull())
    value_schema = "shapley_value double, base_value double, probability double"
    empty_result = small_table(
        spark, [], f"image_id bigint, region_no int, feature string, {value_schema}"
    )
    if not (n_training := training.count()):
        return empty_result
    # If no scan has the explained class, assign it an unused label so that its probability is 0.
    existing_label = F.max(
        F.when(F.col("leaf_class") == EXPLAINED_CLASS, F.col("label"))
    )
    n_classes, label = classes.agg(
        F.count("*"), F.coalesce(existing_label, F.count("*"))
    ).first()
    prepared_training = Shape(
        n_training, len(SHAPE_FEATURES), max(n_classes, label + 1)
    ).lay_out(training)
    forest = fit_forest(prepared_training, _build_random_forest(), label)
    return explained(holdout, forest, SHAPE_FEATURES, training, BACKGROUND_SEED).select(
        empty_result.columns
    )
