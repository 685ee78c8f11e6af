"""Tests that samples and splits have exact sizes, are unbiased, and are independent of input partitioning."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tallyloom.operators.sampling import sample_rows
from tallyloom.plans import samples
from tests.support import assert_rows_equal, run_sql


def test_review_sample_has_exact_size_and_is_unbiased(spark, rough):
    _, reviews = run_sql(rough, "FROM reviews")
    sample = samples.reviews_sample(spark, rough).collect()
    assert len(sample) == math.ceil(len(reviews) / 20)
    assert Counter(map(tuple, sample)) <= Counter(reviews)
    for rating, n in Counter(review[3] for review in reviews).items():
        assert sum(row.rating == rating for row in sample) == pytest.approx(
            n / 20, abs=4 * math.sqrt(n / 20)
        )


def test_duplicate_rows_are_sampled_individually(table, many_partitions, monkeypatch):
    monkeypatch.setattr("tallyloom.operators.sampling.COPIES_PER_CHUNK", 700)
    df = table(zip([None] * 3000 + list(range(6000))), "n int")
    sample = sample_rows(df, Fraction(1, 10), seed=3).collect()
    assert len(sample) == 900
    assert 240 < sum(row.n is None for row in sample) < 360
    assert_rows_equal(sample_rows(df.repartition(5), 900, seed=3), sample)


def test_sample_size_is_capped_at_row_count(table):
    assert_rows_equal(
        sample_rows(table([(1,), (1,)], "n int"), 5, seed=1), [(1,), (1,)]
    )
    assert sample_rows(table([], "n int"), Fraction(1, 2), seed=1).isEmpty()


def test_stratified_sample_has_fixed_size_per_rating(spark, rough):
    _, text_reviews = run_sql(
        rough, "FROM reviews WHERE rating IS NOT NULL AND review_text IS NOT NULL"
    )
    sample = samples.reviews_sample_per_rating(spark, rough).collect()
    rating_counts = Counter(review[3] for review in text_reviews)
    assert Counter(row.rating for row in sample) == {
        rating: min(n, 100) for rating, n in rating_counts.items()
    }
    assert Counter(map(tuple, sample)) <= Counter(text_reviews)


def test_cluster_sample_includes_all_reviews_of_sampled_publishers(spark, rough):
    sample_df = samples.publisher_cluster_sample(spark, rough)
    _, reviews = run_sql(
        rough,
        f"SELECT {', '.join(sample_df.columns)} FROM reviews JOIN recipes USING (recipe_id)",
    )
    rows = sample_df.collect()
    sampled_publishers = {row.publisher for row in rows}
    assert len(sampled_publishers - {None}) == 5
    assert_rows_equal(
        rows, [review for review in reviews if review[0] in sampled_publishers]
    )


def test_splits_preserve_class_proportions(spark, rough, many_partitions):
    splits_pdf = samples.recipe_splits(spark, rough).toPandas()
    assert splits_pdf["random_holdout"].mean() == pytest.approx(0.3, abs=0.04)
    assert (
        abs(splits_pdf["random_holdout"].corr(splits_pdf["stratified_holdout"])) < 0.1
    )
    for _, group in splits_pdf.groupby("category"):
        assert (
            group["stratified_holdout"].sum()
            == group["fold"].isna().sum()
            == math.ceil(len(group) / 4)
        )
        fold_sizes = group["fold"].value_counts()
        assert sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
        assert fold_sizes.max() - fold_sizes.min() <= 1
