"""Segmentation of maps, mosaics and other single images stored as one row per pixel."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.images import is_dark
from tallyloom.operators.pictures import TILE_SIDE, StructuringElement, TiledMask
from tallyloom.plans.leaves import DARK_THRESHOLD


def segment_picture(
    pixels: DataFrame,
    element: StructuringElement,
    operations: Sequence[str],
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Threshold ``pixels`` (row, col, colour) into a dark-pixel mask, apply morphology and measure its regions.

    Colours are packed as 65536 R + 256 G + B. Missing pixels and null colours are treated as white.
    """
    dark_mask = TiledMask.from_pixels(
        pixels, is_dark("colour", DARK_THRESHOLD), tile_side
    )
    return dark_mask.morphed(element, operations).regions()


def picture_regions(
    spark: SparkSession, pixels_path: str, element: str, operations: str
) -> DataFrame:
    """Threshold an image stored as Parquet pixels (row, col, colour), apply morphology and measure its regions.

    ``element`` is the structuring element as a JSON list of [row, column] offsets. ``operations`` is a
    comma-separated list of erode, dilate, open and close.
    """
    operation_names = operations.replace(",", " ").split()
    return segment_picture(
        spark.read.parquet(pixels_path), json.loads(element), operation_names
    )
