"""Hilbert curve index of a grid cell as a column expression (based on Hamilton, 2006).

The curve visits the sub-cubes of a cube in Gray code order, each reflected and rotated so that it starts where the
previous one ended. The index is computed by folding over the coordinate bits with a small state transition table.
"""

import json
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIMENSIONS = 6
MAX_INDEX_BITS = 62


def _count_trailing_ones(number: int) -> int:
    return (number ^ (number + 1)).bit_length() - 1


def _build_transition_table(n_dims: int) -> list[int]:
    """Build a lookup table from (orientation, corner) to the sub-cube's (orientation, rank along the curve).

    Each pair is packed into one integer, with its second element in the low ``n_dims`` bits.
    """
    n_corners = 1 << n_dims
    table = [0] * (n_dims * n_corners * n_corners)
    for axis, entry, rank in product(range(n_dims), range(n_corners), range(n_corners)):
        prev_rank = max(rank - 1, 0)
        # Gray codes of the sub-cube and of its entry corner, relative to the current orientation.
        gray_codes = (number ^ number >> 1 for number in (rank, prev_rank & ~1))
        corner, next_entry = (
            entry ^ (code << axis + 1 | code >> n_dims - axis - 1) % n_corners
            for code in gray_codes
        )
        next_axis = (
            axis + 1 + (_count_trailing_ones(prev_rank | 1) if rank else 0)
        ) % n_dims
        table[(axis << n_dims | entry) << n_dims | corner] = (
            next_axis << n_dims | next_entry
        ) << n_dims | rank
    return table


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the zero-based Hilbert index for coordinates of ``bits`` bits each. Consecutive cells share a face."""
    n_dims = len(coordinates)
    if not (1 <= n_dims <= MAX_DIMENSIONS and 1 <= bits <= MAX_INDEX_BITS // n_dims):
        raise ValueError(
            f"The curve takes 1 to {MAX_DIMENSIONS} dimensions with at most {MAX_INDEX_BITS} bits in all."
        )
    table = F.from_json(
        F.lit(json.dumps(_build_transition_table(n_dims))), "array<int>"
    )
    n_corners = 1 << n_dims

    def update_state(state: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(coordinate, level) * (1 << axis)
            for axis, coordinate in enumerate(coordinates)
        )
        transition = table[state["orientation"] + corner]
        rank = transition % n_corners
        return F.struct(
            (state["index"] * n_corners + rank).alias("index"),
            (transition - rank).alias("orientation"),
        )

    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("index"), F.lit(0).alias("orientation")
    )
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial_state, update_state
    )["index"]
