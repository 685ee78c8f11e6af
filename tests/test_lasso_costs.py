"""Test peak memory usage when fitting a lasso path over many features."""

import numpy as np
import pyarrow as pa

from tallyloom.operators.models import selection
from tests.costs import measure_peak_memory


def test_lasso_path_keeps_one_gram_matrix_in_memory():
    features = (np.random.default_rng(0).random((2000, 800)) < 0.01).astype(float)
    augmented = np.column_stack([features, features[:, 7], np.ones(2000)])
    i, j = (gram := np.triu(augmented.T @ augmented)).nonzero()
    gram_batch = pa.record_batch({"i": i, "j": j, "total": gram[i, j]})
    feature_names = [f"k{idx}" for idx in range(800)]
    fits, peak_bytes = measure_peak_memory(
        lambda: selection._fit_lasso_path(
            [1, 2], iter([gram_batch]), feature_names, [0.005]
        )
    )
    assert fits["features"].to_pylist() == [["k7"]]
    assert peak_bytes < 1.5 * gram.nbytes
