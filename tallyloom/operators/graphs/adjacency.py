"""A block-partitioned adjacency matrix for large graphs, built once for repeated matrix-vector products.

Nodes are assigned to blocks round-robin, and a vector has one packed row per block. Each edge is stored in the block
of its lower-degree node, which spreads a hub's edges over all blocks. Two blocks exchange messages over *channels*
(identified by ``wire``), with one message position (``lines``) per neighbor that the first block has in the second.
A product sends one number in each direction per position: the neighbor's value, and the sum of the values adjacent
to it. The edges themselves are never reshuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import (
    as_table,
    materialize,
    pinned,
    materialize_with_shuffle_cleanup,
)
from tallyloom.operators.graphs.structure import degrees
from tallyloom.operators.ordering import with_row_number

_ENDPOINT_SCHEMA = "to int, peer int, wire bigint, slots array<int>, lines array<int>"
_MESSAGE_SCHEMA = "to int, wire bigint, values binary"
# A channel's two endpoints have IDs of opposite sign. ID 0 is reserved for a block's own values.
_LOCAL_CHANNEL = 0

PrepareFn = Callable[[dict], tuple[np.ndarray, np.ndarray]]
FinishFn = Callable[[int, np.ndarray, np.ndarray], dict]


def _build_channel_endpoints(
    n_blocks: int, channel_size: int, edges: pa.Table
) -> pa.Table:
    """Build both endpoints of each channel between two blocks, mapping block ``slots`` to message positions (``lines``)."""
    low, high = (edges[name].to_numpy() for name in ("low", "high"))
    order = np.lexsort((low, high))
    block = low[0] % n_blocks
    peer = high[0] % n_blocks
    neighbors, positions = np.unique(high[order] // n_blocks, return_inverse=True)
    slots, endpoints = low[order] // n_blocks, []
    for start in range(0, len(neighbors), channel_size):
        edge_slice = slice(*positions.searchsorted([start, start + channel_size]))
        channel = (start * n_blocks + block) * n_blocks + peer + 1
        peer_slots = neighbors[start : start + channel_size]
        endpoints += [
            (block, peer, channel, slots[edge_slice], positions[edge_slice] - start),
            (peer, block, -channel, peer_slots, np.arange(len(peer_slots))),
        ]
    types = (
        pa.int32(),
        pa.int32(),
        pa.int64(),
        pa.list_(pa.int32()),
        pa.list_(pa.int32()),
    )
    return pa.table(
        list(map(pa.array, zip(*endpoints), types)),
        ["to", "peer", "wire", "slots", "lines"],
    )


def _iter_endpoints(
    ends: pa.Table,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield endpoints in channel order, so that floating-point sums are bitwise reproducible."""
    peers = ends["peer"].to_pylist()
    channels = ends["wire"].to_pylist()
    for i in np.argsort(channels):
        yield peers[i], channels[i], ends["slots"][i].values.to_numpy(), ends["lines"][
            i
        ].values.to_numpy()


def _send_messages(prepare: PrepareFn, ends: pa.Table, rows: pa.Table) -> pa.Table:
    (row,) = rows.to_pylist()
    values, addends = prepare(row)
    messages = [
        (peer, -channel, np.bincount(positions, values[slots]).tobytes())
        for peer, channel, slots, positions in _iter_endpoints(ends)
    ]
    columns = zip(
        (row["to"], _LOCAL_CHANNEL, values.tobytes() + addends.tobytes()), *messages
    )
    return pa.table(
        list(map(pa.array, columns, (pa.int32(), pa.int64(), pa.binary()))),
        ["to", "wire", "values"],
    )


def _receive_messages(finish: FinishFn, ends: pa.Table, parcels: pa.Table) -> pa.Table:
    payloads = dict(zip(parcels["wire"].to_pylist(), parcels["values"]))
    values, sums = (
        np.frombuffer(payloads[_LOCAL_CHANNEL].as_buffer()).reshape(2, -1).copy()
    )
    for _, channel, slots, positions in _iter_endpoints(ends):
        np.add.at(sums, slots, np.frombuffer(payloads[channel].as_buffer())[positions])
    results = finish(parcels["to"][0].as_py(), values, sums)
    return pa.table(
        {"to": parcels["to"][:1], **{name: [value] for name, value in results.items()}}
    )


class BlockAdjacency:
    """The block-partitioned adjacency matrix of materialized ``edges`` (graph, a, b).

    The ``nodes`` are assigned a ``number`` in order of graph and degree. Block ``to`` holds, in ascending order, the
    nodes with ``number % n_blocks == to``.
    """

    def __init__(self, edges: DataFrame, n_blocks: int, channel_size: int):
        numbered_nodes = with_row_number(
            materialize_with_shuffle_cleanup(as_table, degrees(edges)),
            ["graph", "degree", "node"],
            "number",
            start=0,
        )
        self.n_blocks = n_blocks
        self.nodes = as_table(numbered_nodes.drop("degree"))
        for node_col in "ab":
            node_numbers = self.nodes.toDF("graph", node_col, "number").hint(
                "shuffle_hash"
            )
            edges = (
                edges.join(node_numbers, ["graph", node_col])
                .withColumn(node_col, F.col("number"))
                .drop("number")
            )
        oriented_edges = materialize_with_shuffle_cleanup(
            as_table,
            edges.select(
                F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
            ),
        )
        oriented_edges = oriented_edges.withColumn(
            "pair", F.col("low") % n_blocks * n_blocks + F.col("high") % n_blocks
        )
        by_pair = oriented_edges.repartition(n_blocks, "pair").groupBy("pair")
        endpoints = by_pair.applyInArrow(
            lambda pair_edges: _build_channel_endpoints(
                n_blocks, channel_size, pair_edges
            ),
            _ENDPOINT_SCHEMA,
        )
        self._ends = materialize_with_shuffle_cleanup(
            pinned, endpoints.repartitionById(n_blocks, "to")
        )

    def multiply_add(
        self, rows: DataFrame, prepare: PrepareFn, finish: FinishFn, output_schema: str
    ) -> DataFrame:
        """Compute ``A @ x + y``. ``prepare`` builds a block's x and y from its single row, keyed by ``to``.

        ``finish`` takes a block's ID, its x and its part of the result, and returns the ``output_schema`` columns
        to materialize.
        """
        messages = self._deliver(
            rows, partial(_send_messages, prepare), _MESSAGE_SCHEMA
        )
        return materialize_with_shuffle_cleanup(
            materialize,
            self._deliver(
                messages, partial(_receive_messages, finish), f"to int, {output_schema}"
            ),
        )

    def _deliver(self, rows: DataFrame, handler: Callable, schema: str) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references when a plan uses the same materialized table twice.
        endpoints, rows = (side.toDF(*side.columns) for side in (self._ends, rows))
        cogrouped = endpoints.groupBy("to").cogroup(
            rows.repartitionById(self.n_blocks, "to").groupBy("to")
        )
        return cogrouped.applyInArrow(
            lambda block_endpoints, block_rows: handler(block_endpoints, block_rows),
            schema,
        )
