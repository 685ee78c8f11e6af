"""Arrow helpers for running NumPy on Spark partitions, for computations that SQL cannot express."""

import inspect
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.execution import get_num_partitions, estimate_task_count

Batches = Iterator[pa.RecordBatch]

_OUTPUT_BATCH_BYTES = 4 << 20
_DIRECT_SUM_PARTS = 64
_TILES_PER_TASK = 4


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def extended_schema(
    df: DataFrame, keep_cols: Sequence[str], added_schema: str
) -> StructType:
    """Build a nullable schema of ``keep_cols`` followed by the fields of the DDL string ``added_schema``."""
    return StructType(
        [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(added_schema)]
    ).toNullable()


def _to_python_value(value: pa.Scalar) -> object:
    is_list = isinstance(value, pa.ListScalar) and value.is_valid
    return value.values.to_numpy(zero_copy_only=False) if is_list else value.as_py()


def flat_map_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    compute: Callable[..., Iterable[Sequence]],
    added_schema: str,
) -> DataFrame:
    """Apply ``compute`` to each row, where a row holds one unit of work such as an image or a moment matrix.

    The parameter names of ``compute`` select its input columns; lists are passed as NumPy arrays. It must yield tuples
    of equal-length columns matching ``added_schema``. The input row's ``keep_cols`` are copied to each output row.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(added_schema))
    input_cols = list(inspect.signature(compute).parameters)
    output_cols = [*keep_cols, *arrow_schema.names]

    def process_batch(batch: pa.RecordBatch) -> Batches:
        for row_index in range(batch.num_rows):
            for columns in compute(
                *[_to_python_value(batch[name][row_index]) for name in input_cols]
            ):
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                indices = np.full(len(arrays[0]), row_index)
                yield pa.record_batch(
                    [*(batch[name].take(indices) for name in keep_cols), *arrays],
                    output_cols,
                )

    def process_partition(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for result in (result for batch in batches for result in process_batch(batch)):
            buffer.append(result)
            buffer_bytes += result.nbytes
            if buffer_bytes > _OUTPUT_BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.select(*dict.fromkeys([*keep_cols, *input_cols])).mapInArrow(
        process_partition, extended_schema(df, keep_cols, added_schema)
    )


def in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    n_tiles: int,
) -> DataFrame:
    """Cogroup both sides by ``keys`` and apply ``compute`` to each tile. The caller must bound the tile size."""
    n_tasks = estimate_task_count(left.sparkSession, n_tiles, _TILES_PER_TASK)
    # Re-alias the columns to avoid ambiguous references when both sides come from the same source.
    left, right = (
        side.toDF(*side.columns).repartition(n_tasks, *keys).groupBy(*keys)
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(compute, schema)


class BatchAggregator:
    """Sum one fixed-size array per batch, in repeated passes over a materialized DataFrame.

    Each call is one step of an iterative fit: the model is serialized with the task, and only its sufficient
    statistics are returned. They are compressed, since histograms are mostly zeros. With more than
    ``max_direct_partitions`` partitions, the partial sums are combined by tree aggregation.
    """

    def __init__(self, df: DataFrame, max_direct_partitions: int = _DIRECT_SUM_PARTS):
        self._rows = df
        self._parts = get_num_partitions(df)
        self._direct_parts = max_direct_partitions

    def __call__(
        self, compute_stats: Callable[[pa.RecordBatch], np.ndarray]
    ) -> np.ndarray:
        """Return the sum of ``compute_stats`` over all batches. Requires at least one row."""
        schema = "shape array<bigint>, total binary"

        def aggregate_partition(batches: Batches) -> Batches:
            yield from _sum_and_serialize(
                compute_stats(batch) for batch in batches if batch.num_rows
            )

        def merge_partials(batches: Batches) -> Batches:
            yield from _sum_and_serialize(
                _deserialize_sum(row) for batch in batches for row in batch.to_pylist()
            )

        partials = self._rows.mapInArrow(aggregate_partition, schema)
        if self._parts > self._direct_parts:
            for n_partitions in (math.isqrt(self._parts), 1):
                partials = partials.repartition(
                    n_partitions, F.spark_partition_id()
                ).mapInArrow(merge_partials, schema)
        return sum(_deserialize_sum(row) for row in partials.collect())


def _sum_and_serialize(arrays: Iterator[np.ndarray]) -> Batches:
    first = next(arrays, None)
    if first is not None:
        total = np.asarray(sum(arrays, first), float)
        compressed = pa.compress(total.tobytes(), "zstd", asbytes=True)
        yield pa.record_batch({"shape": [list(total.shape)], "total": [compressed]})


def _deserialize_sum(row: dict) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(row["total"], 8 * math.prod(row["shape"]), "zstd")
    ).reshape(row["shape"])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
