"""Test that randomized jobs return the same rows regardless of input row order or file layout."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom.plans import dramas, leaves, rentals, samples
from tests.support import assert_rows_equal, get_input_data_dir


@pytest.fixture(scope="module")
def reshuffled(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("reshuffled")
    rng = np.random.default_rng(14)
    for path in Path(get_input_data_dir("sf0.001")).glob("*.parquet"):
        table = pq.read_table(path)
        (data_dir / path.name).mkdir()
        for part, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices), data_dir / path.name / f"{part}.parquet"
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        samples.reviews_sample,
        samples.publisher_cluster_sample,
        samples.recipe_splits,
        rentals.price_forecast_forest,
        dramas.costar_betweenness_approx,
        leaves.leaf_shapley,
    ],
)
def test_results_are_independent_of_input_layout(spark, reshuffled, job):
    assert_rows_equal(
        job(spark, reshuffled),
        job(spark, get_input_data_dir("sf0.001")).collect(),
        tolerance=1e-12,
    )
