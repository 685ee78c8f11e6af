"""Tests for serializing the partial sums returned by each pass of an iterative fit."""

import numpy as np

from tallyloom.operators import batches


def test_sparse_histogram_serializes_compactly_and_round_trips():
    histogram = np.zeros((2, 64, 4, 256))
    histogram[..., 100:108] = np.random.default_rng(0).normal(size=(2, 64, 4, 8))
    (serialized,) = batches._sum_and_serialize(iter([histogram, histogram]))
    assert serialized.nbytes < histogram.nbytes / 10
    assert np.array_equal(
        batches._deserialize_sum(serialized.to_pylist()[0]), 2 * histogram
    )
