"""Reproducible review samples and recipe splits for model evaluation."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.sampling import (
    is_held_out,
    sample_groups,
    sample_per_group,
    sample_rows,
    stratified_split,
)
from tallyloom.sources.tables import JobOutputs, read_table

SEED = 7
REVIEW_SAMPLE_FRACTION = Fraction(1, 20)
TEXTS_PER_RATING = 100
N_PUBLISHERS = 5
RANDOM_HOLDOUT_FRACTION = 0.3
STRATIFIED_HOLDOUT_FRACTION = Fraction(1, 4)
N_FOLDS = 5


def reviews_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample exactly 5% of the reviews and write them to a staged table."""
    sample = sample_rows(
        read_table(spark, data_dir, "reviews"), REVIEW_SAMPLE_FRACTION, SEED
    )
    return JobOutputs(spark, output_dir, "reviews_sample").save("sample", sample)


def reviews_sample_per_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 reviews with text per rating, to balance rare low ratings against common high ones."""
    reviews_with_text = read_table(spark, data_dir, "reviews").dropna(
        subset=["rating", "review_text"]
    )
    return sample_per_group(reviews_with_text, ["rating"], TEXTS_PER_RATING, SEED)


def publisher_cluster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five publishers and return all their reviews, so each sampled catalog stays complete."""
    recipe_publishers = read_table(spark, data_dir, "recipes").select(
        "recipe_id", "publisher"
    )
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "user_id", "recipe_id", "rating"
    )
    reviewed_recipes = recipe_publishers.join(
        reviews.select("recipe_id").distinct(), "recipe_id"
    )
    sampled_recipes = sample_groups(reviewed_recipes, "publisher", N_PUBLISHERS, SEED)
    return reviews.join(sampled_recipes, "recipe_id").select(
        "publisher", *reviews.columns
    )


def recipe_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled recipes into a random holdout, a stratified holdout and stratified folds."""
    labelled = (
        read_table(spark, data_dir, "recipes").select("recipe_id", "category").dropna()
    )
    return stratified_split(
        labelled, ["recipe_id"], "category", STRATIFIED_HOLDOUT_FRACTION, N_FOLDS, SEED
    ).select(
        "recipe_id",
        "category",
        is_held_out(["recipe_id"], RANDOM_HOLDOUT_FRACTION, SEED + 1).alias(
            "random_holdout"
        ),
        F.col("fold").isNull().alias("stratified_holdout"),
        "fold",
    )
