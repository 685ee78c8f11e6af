"""Utilities for checkpointing intermediate results and tuning parallelism."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
_BYTES_PER_SCAN_TASK = 128 << 20

_settings_lock = threading.Lock()
_previous_conf_values: dict[tuple[int, str], list[str | None]] = {}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="tallyloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session-wide Spark config for the actions inside the ``with`` block.

    If blocks overlap, even across threads, the last one to exit restores the original value.
    """
    with _settings_lock:
        _previous_conf_values.setdefault((id(spark), name), []).append(
            spark.conf.get(name, None)
        )
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            if (previous_value := _previous_conf_values[id(spark), name].pop()) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/tallyloom/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage and protecting it from executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def pinned(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve the output partitioning so that Spark can skip redundant shuffles.

    Adaptive plans do not report their partitioning, so ``df`` runs with AQE disabled and should have no skewed joins.
    """
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(df)


def as_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to Parquet. Use for results that are large or are joined to large ones.

    This has slightly more overhead, but allows column pruning and gives the optimizer accurate size statistics,
    whereas a checkpoint keeps an estimate that may be far too high or too low. Materializing an aggregate before
    joining it back also enables skew join handling, which Spark does not apply while the aggregate is in the plan.
    """
    path = new_checkpoint_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_shuffle_cleanup(
    materialize_fn: Callable[[DataFrame], DataFrame], df: DataFrame
) -> DataFrame:
    """Apply ``materialize_fn`` to ``df`` and release its shuffle files without waiting for garbage collection."""
    with session_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize_fn(df.select("*"))


def get_num_partitions(materialized_df: DataFrame) -> int:
    """Return the number of partitions of a materialized DataFrame."""
    return materialized_df._jdf.queryExecution().toRdd().getNumPartitions()


def estimate_task_count(
    spark: SparkSession, total_work: int = 0, work_per_task: int = 1
) -> int:
    """Estimate the task count for a compute-bound stage from ``total_work``, with at least one task per core.

    AQE sizes stages by bytes, which gives too little parallelism to stages with heavy computation on small inputs.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_scan_task_count(df: DataFrame) -> int:
    """Estimate the task count for a scan at the default 128 MB per task, with at least one task per core."""
    return min(
        estimate_task_count(
            df.sparkSession, _estimate_size_bytes(df), _BYTES_PER_SCAN_TASK
        ),
        2**31 - 1,
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its input files are too few and too small to use them all."""
    n_cores = estimate_task_count(df.sparkSession)
    is_small = _estimate_size_bytes(df) < n_cores * _BYTES_PER_SCAN_TASK
    return (
        df.repartition(n_cores)
        if is_small and 0 < len(df.inputFiles()) < n_cores
        else df
    )


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by key for a compute-bound stage, using the larger of the core and shuffle partition counts."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        estimate_task_count(df.sparkSession, shuffle_partitions), *keys
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
