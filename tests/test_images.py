"""Test image jobs against reference implementations on sets of pixel coordinates. Invalid images are synthetic."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pytest

from tallyloom.plans import leaves
from tallyloom.sources.tables import StagedTable
from tests.support import assert_rows_equal, get_input_data_dir, run_sql, write_table

INVALID_IMAGES = [
    (1, 2, [0]),
    (1, 2, [0, None]),
    (1, 1, [-1]),
    (1, 1, [1 << 24]),
    (0, 0, []),
    (None, 1, [0]),
    (1, 1, None),
]


def get_orthogonal_neighbors(row, column):
    return {(row - 1, column), (row + 1, column), (row, column - 1), (row, column + 1)}


def get_diagonal_neighbors(row, column):
    return set(itertools.product((row - 1, row + 1), (column - 1, column + 1)))


class ReferenceImage:
    def __init__(self, key, name, height, width, pixels):
        self.key = key
        self.name = name
        self.height = height
        self.width = width
        self.levels = [
            (2125 * (p >> 16) + 7154 * (p >> 8 & 255) + 721 * (p & 255)) // 10_000
            for p in pixels
        ]
        self.places = {divmod(i, width) for i in range(len(pixels))}
        self.dark = {
            divmod(i, width) for i, level in enumerate(self.levels) if level < 102
        }

    def dilate(self, foreground):
        for _ in range(3):
            foreground = {
                coord
                for coord in self.places
                if coord in foreground or get_orthogonal_neighbors(*coord) & foreground
            }
        return foreground

    def erode(self, foreground):
        for _ in range(3):
            foreground = {
                coord
                for coord in foreground
                if get_orthogonal_neighbors(*coord) & self.places <= foreground
            }
        return foreground

    def regions(self):
        unvisited = self.erode(self.dilate(self.dark))
        while unvisited:
            region, frontier = set(), {min(unvisited)}
            while frontier:
                region = region | frontier
                unvisited = unvisited - frontier
                frontier = {
                    neighbor
                    for coord in frontier
                    for neighbor in get_orthogonal_neighbors(*coord)
                    | get_diagonal_neighbors(*coord)
                } & unvisited
            yield region


@pytest.fixture(scope="module")
def scans(spark, tmp_path_factory):
    rng = np.random.default_rng(12)
    _, valid_rows = run_sql(
        get_input_data_dir("sf0.001"),
        "FROM leaf_images WHERE len(pixels) = height * width LIMIT 2",
    )
    valid_rows += [
        (
            100,
            "plantE_speckled.jpg",
            50,
            61,
            np.where(rng.random(50 * 61) < 0.03, 0, 0xFFFFFF).tolist(),
        ),
        (101, "plantA_black.jpg", 3, 2, [0] * 6),
        (102, "plantB_blank.jpg", 27, 27, [0xFFFFFF] * 729),
        (103, "plantC_tied.png", 1, 3, [0x0A0A0A, 0x141414, 0x1E1E1E]),
    ]
    invalid_rows = [
        (200 + i, "plantD_broken.jpg", *image) for i, image in enumerate(INVALID_IMAGES)
    ]
    schema = (
        "image_id bigint, file_name string, height int, width int, pixels array<int>"
    )
    data_dir = write_table(
        tmp_path_factory.mktemp("scans"),
        "leaf_images",
        schema,
        valid_rows + invalid_rows,
    )
    return data_dir, [ReferenceImage(*row) for row in valid_rows]


def test_fixed_and_otsu_thresholds_match_reference(spark, scans):
    data_dir, images = scans
    expected = []
    for image in images:
        levels = np.array(image.levels)
        best = (0, None, 0)
        for threshold in np.unique(levels)[:-1]:
            dark = levels[levels <= threshold].tolist()
            light = levels[levels > threshold].tolist()
            score = (
                len(dark)
                * len(light)
                * (Fraction(sum(dark), len(dark)) - Fraction(sum(light), len(light)))
                ** 2
            )
            best = (score, threshold, len(dark)) if score > best[0] else best
        expected.append((image.key, len(levels), len(image.dark), *best[1:]))
    assert_rows_equal(leaves.image_binarize(spark, data_dir), expected)


def test_morphology_matches_reference(spark, scans):
    data_dir, images = scans
    expected = []
    for image in images:
        dilated = image.dilate(image.dark)
        eroded = image.erode(image.dark)
        results = {
            "dilation": dilated,
            "erosion": eroded,
            "opening": image.dilate(eroded),
            "closing": image.erode(dilated),
        }
        for operation, foreground in results.items():
            positions = sorted(row * image.width + column for row, column in foreground)
            expected.append((image.key, operation, len(foreground), positions))
    assert_rows_equal(leaves.image_morphology(spark, data_dir), expected)


def test_tiles_match_reference(spark, scans):
    def get_cropped_range(tile_index, axis_length):
        tile_size = axis_length // 9
        return range(
            tile_index * tile_size + math.ceil(tile_size / 20),
            (tile_index + 1) * tile_size - math.ceil(tile_size / 20),
        )

    data_dir, images = scans
    expected = []
    for image, row, column in itertools.product(images, range(9), range(9)):
        if min(image.height, image.width) >= 27:
            n_dark = len(
                image.dark.intersection(
                    itertools.product(
                        get_cropped_range(row, image.height),
                        get_cropped_range(column, image.width),
                    )
                )
            )
            expected.append((image.key, row, column, n_dark, n_dark < 5))
    assert_rows_equal(leaves.image_tiles(spark, data_dir), expected)


def test_region_properties_match_reference(spark, scans, tmp_path):
    perimeter_weights = {
        **dict.fromkeys(itertools.product((2, 3), (0, 1, 2)), 1),
        **dict.fromkeys([(0, 2), (1, 3)], math.sqrt(2)),
        **dict.fromkeys([(1, 1), (1, 2)], (1 + math.sqrt(2)) / 2),
    }
    data_dir, images = scans
    expected = []
    for image in images:
        for region_no, region in enumerate(
            image.regions() if image.name.endswith(".jpg") else [], 1
        ):
            border, coords = {
                coord for coord in region if get_orthogonal_neighbors(*coord) - region
            }, np.array(list(region))
            perimeter = sum(
                perimeter_weights.get(
                    (
                        len(get_orthogonal_neighbors(*p) & border),
                        len(get_diagonal_neighbors(*p) & border),
                    ),
                    0,
                )
                for p in border
            )
            min_eigval, max_eigval = np.linalg.eigvalsh(np.cov(coords.T, ddof=0))
            eccentricity = (
                math.sqrt(1 - min_eigval / max_eigval)
                if max_eigval - min_eigval > 1e-12 * max_eigval
                else 0
            )
            bbox = (*coords.min(axis=0), *coords.max(axis=0))
            shape_features = (perimeter, eccentricity, perimeter / len(region))
            expected.append(
                (
                    image.key,
                    region_no,
                    image.name[5],
                    len(region),
                    *bbox,
                    *shape_features,
                )
            )
    assert_rows_equal(leaves.leaf_regions(spark, data_dir, str(tmp_path)), expected)
    assert StagedTable(spark, f"{tmp_path}/skipped_images").read().count() == len(
        INVALID_IMAGES
    )
