"""Thresholding, morphology, region measurement, tiling and template matching on a DataFrame of decoded images.

Each image is one row of ``height, width, pixels``, with each pixel packed as 65536 R + 256 G + B. Pixels are
processed within the task that reads them, and only the resulting counts and masks are passed downstream.
"""

import math
import re
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio_or_zero, zero_below
from tallyloom.operators.batches import flat_map_rows
from tallyloom.operators.graphs.packed import component_labels

# Red, green and blue weights for greyscale conversion, scaled by 10,000.
LUMINANCE_WEIGHTS = (2125, 7154, 721)
WHITE = 0xFFFFFF
EDGE_NEIGHBORS = ((-1, 0), (0, -1), (0, 1), (1, 0))
CORNER_NEIGHBORS = ((-1, -1), (-1, 1), (1, -1), (1, 1))

_PPM_HEADER_PATTERN = re.compile(
    rb"P6\s+(?:#.*\s+)*(?P<width>\d{1,9})\s+(?P<height>\d{1,9})\s+255\s"
)


def is_valid_image() -> Column:
    """Check that the image has height * width pixels and that all of them are valid colours."""
    height = F.col("height").cast("bigint")
    width = F.col("width")
    in_range = (F.array_min("pixels") >= 0) & (F.array_max("pixels") <= WHITE)
    # When the value is absent, array_contains returns null instead of false if and only if the array has a null.
    has_no_nulls = F.array_contains("pixels", -1).isNotNull()
    has_valid_size = (height > 0) & (width > 0) & (F.size("pixels") == height * width)
    return F.coalesce(has_valid_size & in_range & has_no_nulls, F.lit(False))


def is_dark(pixel_col: str, threshold: int) -> Column:
    """Check whether the grey level of a single pixel is below ``threshold``."""
    channels = [F.shiftright(pixel_col, bits).bitwiseAND(255) for bits in (16, 8, 0)]
    return (
        sum(channel * weight for channel, weight in zip(channels, LUMINANCE_WEIGHTS))
        < threshold * 10_000
    )


def decode_ppm_images(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Decode each file's binary PPM ``content`` into ``height, width, pixels``. Other formats produce nulls."""

    def decode(content: bytes) -> Iterator[tuple]:
        if header := _PPM_HEADER_PATTERN.match(content):
            rgb_bytes = np.frombuffer(content[header.end() :], np.uint8)
            pixels = rgb_bytes[: len(rgb_bytes) // 3 * 3].reshape(-1, 3) @ np.array(
                [65536, 256, 1], np.int32
            )
            yield [int(header["height"])], [int(header["width"])], [pixels]
        else:
            yield [None], [None], [None]

    return flat_map_rows(
        files, keep_cols, decode, "height int, width int, pixels array<int>"
    )


def _to_greyscale(pixels: np.ndarray, width: int) -> np.ndarray:
    red, green, blue = LUMINANCE_WEIGHTS
    return (
        (red * (pixels >> 16) + green * (pixels >> 8 & 255) + blue * (pixels & 255))
        // 10_000
    ).reshape(-1, width)


def _neighbors(grid: np.ndarray, offsets: Sequence[tuple[int, int]]) -> np.ndarray:
    """Return one shifted, zero-padded grid per offset, holding each cell's neighbour in that direction."""
    height, width = grid.shape
    padded = np.zeros((height + 2, width + 2), grid.dtype)
    padded[1:-1, 1:-1] = grid
    return np.array(
        [
            padded[1 + dy : 1 + dy + height, 1 + dx : 1 + dx + width]
            for dy, dx in offsets
        ]
    )


def _dilate(mask: np.ndarray, iterations: int) -> np.ndarray:
    for _ in range(iterations):
        mask = mask | _neighbors(mask, EDGE_NEIGHBORS).any(axis=0)
    return mask


def _erode(mask: np.ndarray, iterations: int) -> np.ndarray:
    return ~_dilate(~mask, iterations)


def _otsu_threshold(grey: np.ndarray) -> int | None:
    """Return the lowest grey level that maximizes between-class variance. Fractions keep ties exact."""
    histogram = np.bincount(grey.ravel())
    cum_counts = np.cumsum(histogram).tolist()
    cum_intensity = np.cumsum(histogram * np.arange(len(histogram))).tolist()

    def between_class_variance(level: int) -> Fraction:
        n_dark = cum_counts[level]
        n_light = grey.size - cum_counts[level]
        return Fraction(
            (cum_intensity[level] * grey.size - cum_intensity[-1] * n_dark) ** 2,
            n_dark * n_light,
        )

    return max(
        np.flatnonzero(histogram[:-1]).tolist(),
        key=between_class_variance,
        default=None,
    )


def binarize(images: DataFrame, keep_cols: Sequence[str], threshold: int) -> DataFrame:
    """Return each image's ``n_pixels``, ``otsu_level`` and dark-pixel indices (``fixed_mask``, ``otsu_mask``)."""

    def compute_masks(pixels: np.ndarray, width: int) -> Iterator[tuple]:
        grey = _to_greyscale(pixels, width)
        otsu_level = _otsu_threshold(grey)
        otsu_mask = [] if otsu_level is None else np.flatnonzero(grey <= otsu_level)
        yield [grey.size], [otsu_level], [np.flatnonzero(grey < threshold)], [otsu_mask]

    schema = (
        "n_pixels bigint, otsu_level int, fixed_mask array<int>, otsu_mask array<int>"
    )
    return flat_map_rows(images, keep_cols, compute_masks, schema)


def apply_morphology(
    images: DataFrame, keep_cols: Sequence[str], threshold: int, iterations: int
) -> DataFrame:
    """Dilate, erode, open and close the dark-pixel mask, returning the ``marked`` indices for each ``operation``."""

    def apply_operations(pixels: np.ndarray, width: int) -> Iterator[tuple]:
        dark_mask = _to_greyscale(pixels, width) < threshold
        dilated = _dilate(dark_mask, iterations)
        eroded = _erode(dark_mask, iterations)
        opened = _dilate(eroded, iterations)
        closed = _erode(dilated, iterations)
        results = {
            "dilation": dilated,
            "erosion": eroded,
            "opening": opened,
            "closing": closed,
        }
        yield list(results), [
            np.flatnonzero(mask).astype(np.int32) for mask in results.values()
        ]

    return flat_map_rows(
        images, keep_cols, apply_operations, "operation string, marked array<int>"
    )


def count_dark_pixels_per_tile(
    images: DataFrame,
    keep_cols: Sequence[str],
    threshold: int,
    grid_size: int,
    margin: Fraction,
) -> DataFrame:
    """Count the dark pixels (``ink``) per ``tile_row, tile_col`` after cropping ``margin`` from each side of a tile."""

    def count_dark_pixels(pixels: np.ndarray, width: int) -> Iterator[tuple]:
        dark_mask = _to_greyscale(pixels, width) < threshold
        tile_height, tile_width = (dim // grid_size for dim in dark_mask.shape)
        top = math.ceil(tile_height * margin)
        left = math.ceil(tile_width * margin)
        tiles = dark_mask[: grid_size * tile_height, : grid_size * tile_width].reshape(
            grid_size, tile_height, grid_size, tile_width
        )
        dark_counts = tiles[
            :, top : tile_height - top, :, left : tile_width - left
        ].sum(axis=(1, 3))
        yield *np.divmod(np.arange(dark_counts.size), grid_size), dark_counts.ravel()

    return flat_map_rows(
        images, keep_cols, count_dark_pixels, "tile_row int, tile_col int, ink bigint"
    )


def _perimeter_contributions(mask: np.ndarray) -> np.ndarray:
    """Return each border pixel's contribution to its region's perimeter, based on the adjacent border pixels."""
    border = mask & ~_neighbors(mask, EDGE_NEIGHBORS).all(axis=0)
    n_edges, n_corners = (
        _neighbors(border, offsets).sum(axis=0)
        for offsets in (EDGE_NEIGHBORS, CORNER_NEIGHBORS)
    )
    is_straight = ((n_edges == 2) | (n_edges == 3)) & (n_corners <= 2)
    is_diagonal = ((n_edges == 0) & (n_corners == 2)) | (
        (n_edges == 1) & (n_corners == 3)
    )
    is_bend = (n_edges == 1) & ((n_corners == 1) | (n_corners == 2))
    return border * (
        is_straight + math.sqrt(2) * is_diagonal + (1 + math.sqrt(2)) / 2 * is_bend
    )


def _label_regions(mask: np.ndarray) -> np.ndarray:
    """Return the zero-based 8-connected component label of each foreground pixel, in row-major order."""
    pixel_ids = np.cumsum(mask).reshape(mask.shape) * mask
    neighbor_ids = _neighbors(pixel_ids, (*EDGE_NEIGHBORS[:2], *CORNER_NEIGHBORS[:2]))[
        :, mask
    ]
    labels = component_labels(
        mask.sum(), np.nonzero(neighbor_ids)[1], neighbor_ids[neighbor_ids > 0] - 1
    )
    return np.unique(labels, return_inverse=True)[1]


def regions(
    images: DataFrame, keep_cols: Sequence[str], threshold: int, closing_iterations: int
) -> DataFrame:
    """Measure each dark region's area, bounding box, perimeter and eccentricity after morphological closing."""

    def measure_regions(pixels: np.ndarray, width: int) -> Iterator[tuple]:
        mask = _erode(
            _dilate(_to_greyscale(pixels, width) < threshold, closing_iterations),
            closing_iterations,
        )
        if not mask.any():
            return
        labels = _label_regions(mask)
        coords = np.array(np.nonzero(mask))
        area = np.bincount(labels)
        sorted_coords = coords[:, labels.argsort()]
        starts = np.cumsum(area) - area
        bbox_min, bbox_max, coord_sums = (
            op.reduceat(sorted_coords, starts, axis=1)
            for op in (np.minimum, np.maximum, np.add)
        )
        dy, dx = (coords - bbox_min[:, labels]) - (
            (coord_sums - bbox_min * area) / area
        )[:, labels]
        perimeter_weights = _perimeter_contributions(mask)[mask]
        sums = [
            np.bincount(labels, weights)
            for weights in (perimeter_weights, dy**2, dx**2, dy * dx)
        ]
        yield np.arange(1, len(area) + 1), area, *bbox_min, *bbox_max, *sums

    bbox_schema = "min_row int, min_col int, max_row int, max_col int"
    schema = f"region_no int, area bigint, {bbox_schema}, perimeter double, _rr double, _cc double, _rc double"
    eigenvalue_gap = F.hypot(F.col("_rr") - F.col("_cc"), 2 * F.col("_rc"))
    eccentricity = F.sqrt(
        ratio_or_zero(2 * eigenvalue_gap, F.col("_rr") + F.col("_cc") + eigenvalue_gap)
    )
    shape_cols = {
        "eccentricity": zero_below(eccentricity, 1e-6),
        "perimeter_per_area": F.col("perimeter") / F.col("area"),
    }
    return (
        flat_map_rows(images, keep_cols, measure_regions, schema)
        .withColumns(shape_cols)
        .drop("_rr", "_cc", "_rc")
    )


def _cross_correlate(mask: np.ndarray, template: np.ndarray) -> np.ndarray:
    """Cross-correlate a mask with an integer template at every valid position. Rounding makes the FFT result exact."""
    spectrum = np.fft.rfft2(mask) * np.fft.rfft2(template, mask.shape).conj()
    out_height, out_width = np.subtract(mask.shape, template.shape) + 1
    return np.rint(np.fft.irfft2(spectrum, mask.shape)[:out_height, :out_width])


def match_template(
    images: DataFrame,
    keep_cols: Sequence[str],
    threshold: int,
    template: Sequence[Sequence[int]],
    min_score: float,
) -> DataFrame:
    """Return the ``top_row, left_col`` of every peak in the correlation between the dark-pixel mask and a template.

    The template must be a non-constant 2D integer array. The ``score`` is the Pearson correlation rounded to nine
    decimals, or 0 for a uniform window. A peak must score above ``min_score``, and all eight neighbouring
    positions must fit inside the image and score no higher.
    """
    template = np.array(template)
    if (
        template.ndim != 2
        or template.dtype.kind not in "biu"
        or template.min() == template.max()
    ):
        raise ValueError(
            "A template is a rectangle of whole numbers that are not all equal"
        )
    template = template.astype(np.int64)
    n = template.size
    template_sum = template.sum()
    scaled_variance = template.size * (template**2).sum() - template.sum() ** 2

    def find_peaks(pixels: np.ndarray, width: int) -> Iterator[tuple]:
        dark_mask = _to_greyscale(pixels, width) < threshold
        n_dark = _cross_correlate(dark_mask, np.ones_like(template))
        covariances = n * _cross_correlate(dark_mask, template) - n_dark * template_sum
        scores = (
            covariances
            / np.sqrt(np.maximum(n_dark * (n - n_dark), 1) * scaled_variance)
        ).round(9)
        is_peak = (scores > min_score) & (
            scores >= _neighbors(scores, EDGE_NEIGHBORS + CORNER_NEIGHBORS).max(axis=0)
        )
        rows, cols = np.add(np.nonzero(is_peak[1:-1, 1:-1]), 1)
        yield rows, cols, scores[rows, cols]

    is_large_enough = (F.col("height") > template.shape[0] + 1) & (
        F.col("width") > template.shape[1] + 1
    )
    return flat_map_rows(
        images.where(is_large_enough),
        keep_cols,
        find_peaks,
        "top_row int, left_col int, score double",
    )
