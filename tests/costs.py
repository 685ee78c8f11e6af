"""Helpers for measuring memory usage and inspecting shuffles."""

import contextlib
import io
import re
import tracemalloc
from collections.abc import Callable

from pyspark.sql import DataFrame


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]
