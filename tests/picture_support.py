"""Reference implementations of thresholding, binary morphology and connected-component labelling."""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd


def load_dark_masks(images: pd.DataFrame) -> dict[int, np.ndarray]:
    """Return the dark-pixel mask of each valid image, keyed by image ID in ascending order."""
    masks = {}
    for image in (
        images.dropna(subset=["height", "width", "pixels"])
        .sort_values("image_id")
        .itertuples()
    ):
        if (
            0 < len(image.pixels) == image.height * image.width
            and ((image.pixels >= 0) & (image.pixels < 2**24)).all()
        ):
            rgb = image.pixels.astype(np.int64).reshape(-1, int(image.width))
            luminance = (
                2125 * (rgb // 65536) + 7154 * (rgb // 256 % 256) + 721 * (rgb % 256)
            )
            masks[image.image_id] = luminance < 1_020_000
    return masks


def reference_morphology(
    mask: np.ndarray, offsets: Sequence[tuple[int, int]], operations: Sequence[str]
) -> np.ndarray:
    padding = np.abs(offsets).max()
    for op in operations:
        padded, sign = np.pad(mask, padding, constant_values=op == "erode"), (
            -1 if op == "erode" else 1
        )
        shifted = [
            np.roll(padded, (sign * dy, sign * dx), (0, 1)) for dy, dx in offsets
        ]
        mask = (np.all if op == "erode" else np.any)(shifted, axis=0)[
            padding:-padding, padding:-padding
        ]
    return mask


def flood_fill_regions(mask: np.ndarray) -> Iterator[tuple]:
    """Yield the label, colour, area and bounding box of each 8-connected region."""
    unvisited = dict(zip(np.ndindex(mask.shape), mask.ravel().tolist()))
    label = 0
    for start in list(unvisited):
        if start in unvisited:
            region = [start]
            colour = unvisited.pop(start)
            label = label + 1
            for row, col in region:
                for neighbour in product(
                    (row - 1, row, row + 1), (col - 1, col, col + 1)
                ):
                    if unvisited.get(neighbour) is colour:
                        del unvisited[neighbour]
                        region.append(neighbour)
            yield label, colour, len(region), *np.min(region, axis=0), *np.max(
                region, axis=0
            )
