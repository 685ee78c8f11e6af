"""Binary morphology and connected-component labelling for an image too large for a single row or task.

The mask is stored as a table of square, bit-packed tiles. Each tile receives a halo from its neighbours that is wide
enough for a batch of operations, so the whole batch needs only one shuffle. Regions are labelled per tile and then
merged across tile boundaries as the connected components of a graph. Results do not depend on the tile size.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table, materialize, estimate_task_count
from tallyloom.operators.batches import flat_map_rows
from tallyloom.operators.graphs.components import connected_components, relabelled
from tallyloom.operators.graphs.packed import component_labels
from tallyloom.operators.ordering import with_row_number

TILE_SIDE = 512
ERODE, DILATE = "erode", "dilate"
# Maps each morphological operation to its sequence of primitive steps.
OPERATIONS = {
    ERODE: [ERODE],
    DILATE: [DILATE],
    "open": [ERODE, DILATE],
    "close": [DILATE, ERODE],
}

_PIXELS_PER_TASK = 1 << 27
_TILE_KEYS = ["tile_row", "tile_col"]

StructuringElement = Sequence[tuple[int, int]]


class _Box(NamedTuple):
    """A pixel rectangle, with ``top`` and ``left`` inclusive and ``bottom`` and ``right`` exclusive."""

    top: int
    left: int
    bottom: int
    right: int

    def shape(self) -> tuple[int, int]:
        return self.bottom - self.top, self.right - self.left

    def overlap(self, other: "_Box") -> "_Box":
        return _Box(*map(max, self[:2], other[:2]), *map(min, self[2:], other[2:]))

    def within(self, outer: "_Box") -> tuple[slice, slice]:
        return np.s_[
            self.top - outer.top : self.bottom - outer.top,
            self.left - outer.left : self.right - outer.left,
        ]

    def unpack(self, bits: bytes) -> np.ndarray:
        return (
            np.unpackbits(
                np.frombuffer(bits, np.uint8), count=math.prod(self.shape())
            ).reshape(self.shape())
            > 0
        )


class TileGrid(NamedTuple):
    """The dimensions of an image and the ``side`` length of its tiles, in pixels."""

    height: int
    width: int
    side: int

    def shape(self) -> tuple[int, int]:
        return math.ceil(self.height / self.side), math.ceil(self.width / self.side)

    def box(
        self, tile_row: int, tile_col: int, before: int = 0, after: int = 0
    ) -> _Box:
        """Return a tile's bounds padded by ``before`` (top, left) and ``after`` (bottom, right), clipped to the image."""
        top = tile_row * self.side - before
        left = tile_col * self.side - before
        size = before + self.side + after
        return _Box(top, left, top + size, left + size).overlap(
            _Box(0, 0, self.height, self.width)
        )

    def tiles_in(self, box: _Box) -> Iterator[tuple[int, int]]:
        spans = (box.top, box.bottom), (box.left, box.right)
        return product(
            *[
                range(start // self.side, math.ceil(stop / self.side))
                for start, stop in spans
            ]
        )


def dilate(mask: np.ndarray, element: StructuringElement) -> np.ndarray:
    """Apply binary dilation: take the union of the mask shifted by each offset in the structuring element."""
    bounds = _Box(0, 0, *mask.shape)
    dilated = np.zeros_like(mask)
    for dy, dx in element:
        shifted = _Box(dy, dx, bounds.bottom + dy, bounds.right + dx)
        if min((overlap := shifted.overlap(bounds)).shape()) > 0:
            dilated[overlap.within(bounds)] |= mask[overlap.within(shifted)]
    return dilated


def erode(mask: np.ndarray, element: StructuringElement) -> np.ndarray:
    """Apply binary erosion: set each pixel for which no offset in the structuring element hits the background."""
    return ~dilate(~mask, [(-dy, -dx) for dy, dx in element])


def _run_starts(lines: np.ndarray) -> np.ndarray:
    return np.diff(lines, prepend=~lines[..., :1])


def _label_regions(window: np.ndarray) -> np.ndarray:
    """Label the 8-connected foreground and background regions.

    Adjacent runs always touch at the start of one of them, so only run starts need to be checked.
    """
    is_start = _run_starts(window)
    upper_runs = []
    lower_runs = []
    run_ids = np.cumsum(is_start).reshape(window.shape) - 1
    for upper_cols, lower_cols in [
        (np.s_[:], np.s_[:]),
        (np.s_[1:], np.s_[:-1]),
        (np.s_[:-1], np.s_[1:]),
    ]:
        upper = np.s_[:-1, upper_cols]
        lower = np.s_[1:, lower_cols]
        is_connected = (window[upper] == window[lower]) & (
            is_start[upper] | is_start[lower]
        )
        upper_runs.append(run_ids[upper][is_connected])
        lower_runs.append(run_ids[lower][is_connected])
    return component_labels(
        run_ids[-1, -1] + 1, np.concatenate(upper_runs), np.concatenate(lower_runs)
    )[run_ids]


def _boundary_runs(
    grid: TileGrid, box: _Box, window: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the global key and local label of each run on the rows and columns shared with neighbouring windows."""
    keys = [np.zeros(0, np.int64)]
    run_labels = [np.zeros(0, np.int64)]
    for is_vertical, (lines, line_labels) in enumerate(
        [(window, labels), (window.T, labels.T)]
    ):
        line_stride, pixel_stride = (1, grid.width) if is_vertical else (grid.width, 1)
        for line in range(0 if box[is_vertical] else grid.side, len(lines), grid.side):
            starts = np.flatnonzero(_run_starts(lines[line]))
            keys.append(
                2
                * (
                    box.top * grid.width
                    + box.left
                    + line * line_stride
                    + starts * pixel_stride
                )
                + is_vertical
            )
            run_labels.append(line_labels[line, starts])
    return np.concatenate(keys), np.concatenate(run_labels)


def _pieces(
    grid: TileGrid, tile: tuple[int, int], box: _Box, window: np.ndarray
) -> tuple:
    """Label and measure the local regions of a tile extended by one row and one column.

    The extra row and column belong to neighbouring tiles, so they are excluded from the measurements.
    """
    _, first_indices, labels = np.unique(
        _label_regions(window), return_index=True, return_inverse=True
    )
    interior = np.s_[: grid.side, : grid.side]
    starts = np.flatnonzero(_run_starts(window[interior]))
    lengths = np.diff(starts, append=window[interior].size)
    run_labels = labels[interior].ravel()[starts]
    rows, cols = np.add(
        np.divmod(starts, window[interior].shape[1]), [[box.top], [box.left]]
    )

    def reduce_by_label(
        ufunc: np.ufunc, values: np.ndarray, initial: int
    ) -> np.ndarray:
        result = np.full(len(first_indices), initial)
        ufunc.at(result, run_labels, values)
        return result

    boundary_keys, boundary_labels = _boundary_runs(grid, box, window, labels)
    offsets = np.append(
        0, np.bincount(boundary_labels, minlength=len(first_indices)).cumsum()
    )
    return (
        (tile[0] * grid.shape()[1] + tile[1]) * (grid.side + 1) ** 2
        + np.arange(len(first_indices)),
        window.ravel()[first_indices],
        reduce_by_label(np.add, lengths, 0),
        *[
            reduce_by_label(np.minimum, values, grid.height * grid.width)
            for values in (rows * grid.width + cols, rows, cols)
        ],
        *[
            reduce_by_label(np.maximum, values, -1)
            for values in (rows, cols + lengths - 1)
        ],
        pa.ListArray.from_arrays(offsets, boundary_keys[np.argsort(boundary_labels)]),
    )


@dataclass(frozen=True)
class TiledMask:
    """A binary image mask, materialized as one ``tile_row, tile_col, bits`` row per tile of its grid."""

    tiles: DataFrame
    grid: TileGrid

    @classmethod
    def from_pixels(
        cls, pixels: DataFrame, is_foreground: Column, side: int = TILE_SIDE
    ) -> "TiledMask":
        """Build a mask spanning from (0, 0) to the largest ``row`` and ``col``. Coordinates must be non-negative.

        A pixel is foreground if any of its rows satisfies ``is_foreground``; missing pixels are background. Each task
        packs its foreground pixels into 64-bit words before the shuffle.
        """
        row = F.col("row").cast("bigint")
        col = F.col("col").cast("bigint")
        pixels = pixels.select(row, col, is_foreground.alias("is_marked")).dropna(
            subset=["row", "col"]
        )
        min_coord, height, width = pixels.agg(
            F.min(F.least(row, col)), F.max(row) + 1, F.max(col) + 1
        ).first()
        if min_coord and min_coord < 0:
            raise ValueError("Rows and columns count from 0")
        grid = TileGrid(height or 0, width or 0, side)
        bit_index = row % side * side + col % side
        word_keys = (
            F.floor(row / side).alias("tile_row"),
            F.floor(col / side).alias("tile_col"),
            F.floor(bit_index / 64),
        )
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        words_df = (
            pixels.where("is_marked")
            .groupBy(*word_keys)
            .agg(F.bit_or(bit))
            .toDF(*_TILE_KEYS, "places", "words")
        )
        n_rows, n_cols = grid.shape()
        empty_tiles = pixels.sparkSession.range(n_rows * n_cols).selectExpr(
            f"id div {n_cols}", f"id % {n_cols}", "0L", "0L"
        )
        by_tile = (
            words_df.union(empty_tiles)
            .groupBy(_TILE_KEYS)
            .agg(F.collect_list(F.struct("places", "words")).alias("marks"))
        )

        def pack_tile(
            tile_row: int, tile_col: int, word_indices: np.ndarray, words: np.ndarray
        ) -> Iterator[tuple]:
            bitmap = np.zeros(math.ceil(side * side / 64), "<i8")
            np.bitwise_or.at(bitmap, word_indices, words)
            tile_height, tile_width = grid.box(tile_row, tile_col).shape()
            mask = np.unpackbits(
                bitmap.view(np.uint8), count=side * side, bitorder="little"
            ).reshape(side, side)
            yield ([np.packbits(mask[:tile_height, :tile_width]).tobytes()],)

        packed = flat_map_rows(
            by_tile.select(*_TILE_KEYS, "marks.places", "marks.words"),
            _TILE_KEYS,
            pack_tile,
            "bits binary",
        )
        return cls(materialize(packed), grid)

    def morphed(
        self, element: StructuringElement, operations: Sequence[str]
    ) -> "TiledMask":
        """Apply the named ``OPERATIONS`` in order, using a structuring element of (row, column) offsets.

        Pixels outside the image are ignored.
        """
        if not element or set(operations) - set(OPERATIONS):
            raise ValueError(
                f"Give an element with an offset, and operations from {', '.join(OPERATIONS)}"
            )
        steps = [step for name in operations for step in OPERATIONS[name]]
        radius = np.abs(element).max()
        mask = self
        steps_per_shuffle = max(self.grid.side // 4 // max(radius, 1), 1)
        for start in range(0, len(steps), steps_per_shuffle):
            mask = mask._after(
                element, steps[start : start + steps_per_shuffle], int(radius)
            )
        return mask

    def marked_pixels(self) -> DataFrame:
        """Return the ``row`` and ``col`` of every foreground pixel."""
        grid = self.grid

        def extract_coordinates(
            tile_row: int, tile_col: int, bits: bytes
        ) -> Iterator[tuple]:
            box = grid.box(tile_row, tile_col)
            yield np.add(np.nonzero(box.unpack(bits)), [[box.top], [box.left]])

        return flat_map_rows(self.tiles, [], extract_coordinates, "row int, col int")

    def regions(self) -> DataFrame:
        """Return the 8-connected foreground and background regions with their ``area`` and inclusive bounding box.

        ``region_no`` numbers the regions from 1 by their first pixel in row-major order.
        """
        grid = self.grid
        min_cols = ("min_row", "min_col")
        max_cols = ("max_row", "max_col")
        metric_fields = ", ".join(
            f"{name} bigint" for name in ("area", "first_pixel", *min_cols, *max_cols)
        )
        schema = (
            f"piece bigint, is_marked boolean, {metric_fields}, contacts array<bigint>"
        )
        local_regions = as_table(
            self._with_halos(0, 1, lambda *args: _pieces(grid, *args), schema).drop(
                *_TILE_KEYS
            )
        )
        by_boundary_key = local_regions.select(
            "piece", F.explode("contacts").alias("contact")
        ).groupBy("contact")
        # Each boundary key is shared by two local regions, or by four at a tile corner.
        adjacency = by_boundary_key.agg(
            F.min("piece").alias("a"), F.collect_list("piece").alias("b")
        )
        components = connected_components(
            adjacency.withColumn("b", F.explode("b")).where("a != b")
        )
        bbox = [
            agg(name).cast("int").alias(name)
            for agg, names in ((F.min, min_cols), (F.max, max_cols))
            for name in names
        ]
        by_region = relabelled(
            local_regions.drop("contacts"), "piece", components
        ).groupBy("piece", "is_marked")
        region_stats = by_region.agg(
            F.min("first_pixel").alias("first_pixel"),
            F.sum("area").alias("area"),
            *bbox,
        )
        numbered = with_row_number(region_stats, ["first_pixel"], "region_no")
        return numbered.select("region_no", "is_marked", "area", *min_cols, *max_cols)

    def _after(
        self, element: StructuringElement, steps: Sequence[str], radius: int
    ) -> "TiledMask":
        """Apply a batch of erosion and dilation steps with a single halo exchange.

        Each step invalidates ``radius`` more pixels along the window edges that lie inside the image, so the batch
        consumes exactly the halo.
        """
        grid, halo = self.grid, radius * len(steps)

        def apply_steps(tile: tuple[int, int], box: _Box, window: np.ndarray) -> tuple:
            for step in steps:
                window = (
                    erode(window, element) if step == ERODE else dilate(window, element)
                )
            return ([np.packbits(window[grid.box(*tile).within(box)]).tobytes()],)

        return TiledMask(
            materialize(self._with_halos(halo, halo, apply_steps, "bits binary")), grid
        )

    def _with_halos(
        self, before: int, after: int, func: Callable[..., tuple], schema: str
    ) -> DataFrame:
        """Exchange halos between tiles and apply ``func`` to each padded tile.

        ``func`` receives the tile's coordinates, padded bounds and pixels, and returns columns matching ``schema``.
        """
        grid = self.grid

        def scatter(tile_row: int, tile_col: int, bits: bytes) -> Iterator[tuple]:
            source_box = grid.box(tile_row, tile_col)
            mask = source_box.unpack(bits)
            targets = list(grid.tiles_in(grid.box(tile_row, tile_col, after, before)))
            overlaps = [
                grid.box(*target, before, after).overlap(source_box)
                for target in targets
            ]
            yield *zip(*targets), overlaps, [
                np.packbits(mask[overlap.within(source_box)]).tobytes()
                for overlap in overlaps
            ]

        def gather(
            tile_row: int, tile_col: int, part_bounds: np.ndarray, bits: np.ndarray
        ) -> Iterator[tuple]:
            box = grid.box(tile_row, tile_col, before, after)
            window = np.empty(box.shape(), bool)
            for part_box, part_bits in zip(map(_Box._make, part_bounds), bits):
                window[part_box.within(box)] = part_box.unpack(part_bits)
            yield func((tile_row, tile_col), box, window)

        parts = flat_map_rows(
            self.tiles,
            [],
            scatter,
            "tile_row bigint, tile_col bigint, part array<bigint>, bits binary",
        )
        n_partitions = estimate_task_count(
            parts.sparkSession, grid.height * grid.width, _PIXELS_PER_TASK
        )
        by_tile = parts.repartition(n_partitions, *_TILE_KEYS).groupBy(_TILE_KEYS)
        windows = by_tile.agg(F.collect_list(F.struct("part", "bits")).alias("all"))
        return flat_map_rows(
            windows.select(*_TILE_KEYS, "all.part", "all.bits"),
            _TILE_KEYS,
            gather,
            schema,
        )
