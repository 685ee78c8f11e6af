"""Eigenvector centrality by power iteration: start from all ones, then repeatedly add neighbor values and normalize.

The iterations apply a polynomial of the adjacency matrix to the all-ones vector. For large graphs they run in the
Lanczos basis, where the matrix is small and tridiagonal (Druskin and Knizhnerman, 1989). This is exact with
``n_iterations + 1`` basis vectors, but far fewer give the same result up to rounding error. Each basis vector costs
one matrix-vector product over the whole graph.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import (
    as_table,
    materialize_with_shuffle_cleanup,
    repartition_for_compute,
    estimate_task_count,
)
from tallyloom.operators.batches import flat_map_rows
from tallyloom.operators.graphs.adjacency import BlockAdjacency
from tallyloom.operators.graphs.packed import PackedGraph, pack
from tallyloom.operators.graphs.structure import node_type, split_by_size
from tallyloom.sources.tables import small_table

MAX_TASK_EDGES = 100_000
_EDGES_PER_TASK = 2_000_000
_NEIGHBORS_PER_ROW = 10_000
_ROUNDING_TOLERANCE = 1e-13
# Stop extending the basis once a new vector changes the result by less than this fraction of the tolerance.
_MARGIN = 1e-3
_BASIS_SCHEMA = "vector binary, image binary, products binary"


class _BlockLayout(NamedTuple):
    """The number of blocks and the exclusive upper bound of each graph's node numbers."""

    n_blocks: int
    ends: np.ndarray

    def numbers(self, block: int) -> np.ndarray:
        return np.arange(block, self.ends[-1], self.n_blocks)

    def graphs(self, block: int) -> np.ndarray:
        return self.ends.searchsorted(self.numbers(block), "right")

    def first_vector(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        unit_vector = np.diff(self.ends, prepend=0)[self.graphs(row["to"])] ** -0.5
        return unit_vector, np.zeros(len(unit_vector))

    def next_vector(
        self, alpha: np.ndarray, beta: np.ndarray, row: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next normalized Lanczos vector and the ``-beta * vector`` term to add to its matrix product."""
        graphs = self.graphs(row["to"])
        vector = np.frombuffer(row["vector"])
        image = np.frombuffer(row["image"])
        return (image - alpha[graphs] * vector) / np.where(beta, beta, np.inf)[
            graphs
        ], -beta[graphs] * vector

    def measured(self, block: int, vector: np.ndarray, image: np.ndarray) -> dict:
        graphs = self.graphs(block)
        operands = [(vector, vector), (vector, image), (image, image)]
        dot_products = np.array(
            [
                np.bincount(graphs, left * right, len(self.ends))
                for left, right in operands
            ]
        )
        return {
            "vector": vector.tobytes(),
            "image": image.tobytes(),
            "products": dot_products.tobytes(),
        }


def _tridiagonal_power_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, n_iterations: int
) -> np.ndarray:
    """Run power iteration on each graph's tridiagonal matrix, returning one column of basis coefficients per graph."""
    coeffs = np.zeros(diagonal.shape)
    coeffs[0] = 1
    for _ in range(n_iterations):
        prev_coeffs = coeffs
        coeffs = coeffs * (1 + diagonal)
        coeffs[1:] += off_diagonal * prev_coeffs[:-1]
        coeffs[:-1] += off_diagonal * prev_coeffs[1:]
        coeffs /= np.linalg.norm(coeffs, axis=0)
    return coeffs


def _build_lanczos_basis(
    matrix: BlockAdjacency, layout: _BlockLayout, n_iterations: int, tolerance: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the blocks of the basis vectors, indexed by ``place``, and their coefficients in the result."""
    blocks = zip(range(min(layout.n_blocks, layout.ends[-1])))
    state = small_table(matrix.nodes.sparkSession, blocks, "to int")
    prepare = layout.first_vector
    basis = []
    diagonal = []
    off_diagonal = []
    coeffs = np.zeros((0, len(layout.ends)))
    for basis_index in range(n_iterations + 1):
        state = matrix.multiply_add(state, prepare, layout.measured, _BASIS_SCHEMA)
        basis.append(state.select("to", F.lit(basis_index).alias("place"), "vector"))
        block_products = sorted(state.select("to", "products").collect())
        vector_norm_sq, dot_product, image_norm_sq = sum(
            np.frombuffer(row.products) for row in block_products
        ).reshape(3, -1)
        diagonal.append(dot_product / np.where(vector_norm_sq, vector_norm_sq, 1))
        residual_norm_sq = image_norm_sq - diagonal[-1] * dot_product
        off_diagonal.append(
            np.sqrt(
                np.where(
                    residual_norm_sq > _ROUNDING_TOLERANCE * (1 + image_norm_sq),
                    residual_norm_sq,
                    0,
                )
            )
        )
        prev_coeffs = np.pad(coeffs, [(0, 1), (0, 0)])
        coeffs = _tridiagonal_power_iteration(
            np.array(diagonal), np.array(off_diagonal)[:-1], n_iterations
        )
        has_converged = np.linalg.norm(coeffs - prev_coeffs, axis=0) < max(
            _MARGIN * tolerance, _ROUNDING_TOLERANCE
        )
        if (has_converged | (off_diagonal[-1] == 0)).all():
            break
        prepare = partial(layout.next_vector, diagonal[-1], off_diagonal[-1])
    return reduce(DataFrame.union, basis), coeffs


def distributed_eigenvector_centrality(
    edges: DataFrame, n_iterations: int, tolerance: float = 0.0
) -> DataFrame:
    """Return ``graph, node, eigenvector`` after ``n_iterations``, for graphs of any size.

    Only a few sums per graph are collected to the driver. A ``tolerance`` on the values allows fewer
    matrix-vector products.
    """
    matrix = BlockAdjacency(
        edges,
        estimate_task_count(edges.sparkSession, edges.count(), _EDGES_PER_TASK),
        _NEIGHBORS_PER_ROW,
    )
    end_offsets = np.sort(
        [
            max_number + 1
            for _, max_number in matrix.nodes.groupBy("graph").max("number").collect()
        ]
    )
    if not len(end_offsets):
        return matrix.nodes.select("graph", "node", F.lit(0.0).alias("eigenvector"))
    layout = _BlockLayout(matrix.n_blocks, end_offsets)
    basis, coeffs = _build_lanczos_basis(matrix, layout, n_iterations, tolerance)

    def combine_basis_vectors(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        graphs = layout.graphs(block := key[0].as_py())
        rows = (
            row for batch in batches for row in zip(batch["place"], batch["vector"])
        )
        values = sum(
            coeffs[basis_index.as_py()][graphs] * np.frombuffer(vector.as_buffer())
            for basis_index, vector in rows
        )
        yield pa.record_batch(
            {"number": layout.numbers(block), "value": values.clip(min=0)}
        )

    by_block = basis.repartitionById(layout.n_blocks, "to").groupBy("to")
    value = F.col("value")
    values_by_number = by_block.applyInArrow(
        combine_basis_vectors, "number bigint, value double"
    )
    values = materialize_with_shuffle_cleanup(
        as_table, values_by_number.join(matrix.nodes, "number")
    )
    norms = values.groupBy("graph").agg(F.sqrt(F.sum(value * value)).alias("length"))
    return values.join(F.broadcast(norms), "graph").selectExpr(
        "graph", "node", "value / length AS eigenvector"
    )


def eigenvector_centrality(
    edges: DataFrame, n_iterations: int, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``graph, node, eigenvector`` for many graphs after exactly ``n_iterations``, regardless of graph size.

    Graphs with at most ``max_task_edges`` edges run in a single task; larger ones use the distributed equivalent.
    """

    def compute_locally(a: np.ndarray, b: np.ndarray) -> Iterator[tuple]:
        graph = PackedGraph(a, b)
        values = np.ones(len(graph.nodes))
        for _ in range(n_iterations):
            values += graph.neighbor_sums(values)
            values /= np.linalg.norm(values)
        yield graph.nodes, values

    small_graphs, large_graphs = split_by_size(edges, max_task_edges)
    packed = pack(repartition_for_compute(small_graphs, "graph"))
    centrality = flat_map_rows(
        packed,
        ["graph"],
        compute_locally,
        f"node {node_type(edges)}, eigenvector double",
    )
    return (
        centrality
        if large_graphs is None
        else centrality.unionByName(
            distributed_eigenvector_centrality(large_graphs, n_iterations)
        )
    )
