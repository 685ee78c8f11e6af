"""Test tiled image operations and template matching against per-pixel reference implementations."""

import json
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F
from tallyloom.operators.pictures import TiledMask
from tallyloom.plans import leaves, pictures
from tests.picture_support import (
    load_dark_masks,
    flood_fill_regions,
    reference_morphology,
)
from tests.support import assert_rows_equal, write_table


def make_tiled_mask(spark, mask, tile_size):
    rows, cols = np.indices(mask.shape).reshape(2, -1)
    pixels_df = spark.createDataFrame(
        pa.table({"row": rows, "col": cols, "ink": mask.ravel()})
    )
    return TiledMask.from_pixels(pixels_df, F.col("ink"), tile_size)


@pytest.mark.parametrize("side", [3, 16])
def test_random_mask_regions_merge_across_tile_edges_and_corners(spark, side):
    mask = np.random.default_rng(side).random((33, 48)) < np.linspace(0.1, 0.9, 48)
    assert_rows_equal(
        make_tiled_mask(spark, mask, side).regions(), flood_fill_regions(mask)
    )


@pytest.mark.parametrize("side", [2, 40])
def test_asymmetric_structuring_element_can_span_multiple_tiles(spark, side):
    mask = np.random.default_rng(1).random((45, 50)) < 0.4
    element = [(0, 1), (-5, 0), (2, -3)]
    expected = reference_morphology(
        mask, element, ["dilate", "erode", "erode", "dilate"]
    )
    assert 0.1 < expected.mean() < 0.9
    assert_rows_equal(
        make_tiled_mask(spark, mask, side)
        .morphed(element, ["close", "open"])
        .marked_pixels(),
        np.argwhere(expected),
    )


def test_missing_pixels_default_to_white_and_dark_duplicates_take_precedence(
    spark, tmp_path
):
    pixels = [
        (0, 0, 0),
        (0, 0, 0xFFFFFF),
        (1, 1, 0x656565),
        (2, 2, 0x666666),
        (2, 599, None),
        (None, 700, 0),
    ]
    data_dir = write_table(tmp_path, "pixels", "row int, col int, colour int", pixels)
    result_df = pictures.picture_regions(
        spark, f"{data_dir}/pixels.parquet", "[[0, 0], [0, 1]]", "dilate"
    )
    assert_rows_equal(
        result_df, [(1, True, 4, 0, 0, 1, 2), (2, False, 1796, 0, 0, 2, 599)]
    )


def test_empty_image_has_no_regions_and_unknown_operation_raises(spark):
    empty_mask = make_tiled_mask(spark, np.zeros((0, 0), bool), 8)
    assert empty_mask.morphed([(0, 0)], ["open"]).regions().isEmpty()
    with pytest.raises(ValueError):
        empty_mask.morphed([(0, 0)], ["blur"])


def find_reference_peaks(mask, template, threshold):
    windows = sliding_window_view(mask.astype(float), np.shape(template))
    centered_windows = windows - windows.mean(axis=(2, 3), keepdims=True)
    centered_template = template - np.mean(template)
    norms = np.sqrt(
        (centered_windows**2).sum(axis=(2, 3)) * (centered_template**2).sum()
    )
    scores = (
        np.tensordot(centered_windows, centered_template) / np.maximum(norms, 1e-9)
    ).round(9)
    for row, col in product(*[range(1, size - 1) for size in scores.shape]):
        if (
            threshold
            < scores[row, col]
            >= scores[row - 1 : row + 2, col - 1 : col + 2].max()
        ):
            yield row, col, scores[row, col]


def test_disc_and_custom_templates_match_at_correlation_peaks(spark, rough):
    masks = load_dark_masks(pd.read_parquet(f"{rough}/leaf_images.parquet"))
    edge_template = [[0, 1, 3], [0, 0, 2]]
    edge_matches_df = leaves.find_template(
        spark, f"{rough}/leaf_images.parquet", json.dumps(edge_template), "0.9"
    )
    disc_matches_df = leaves.image_template_search(spark, rough)
    for result_df, template, threshold in [
        (disc_matches_df, leaves.DISC_TEMPLATE, 0.8),
        (edge_matches_df, edge_template, 0.9),
    ]:
        expected = [
            (image_id, *peak)
            for image_id, mask in masks.items()
            for peak in find_reference_peaks(mask, template, threshold)
        ]
        assert expected
        assert_rows_equal(result_df, expected)
