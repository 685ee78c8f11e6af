"""Splittable reader for multiline CSV files, with the same parallelism as a plain text scan.

Spark reads each multiline file in a single task because a split cannot tell whether it starts inside a quoted value.
Under RFC 4180, it does if and only if an odd number of quotes precede it. The first pass therefore counts quotes per
split, and the second merges lines into records. Only fragments of records that cross a split boundary are shuffled.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.execution import as_table, session_setting, estimate_task_count
from tallyloom.sources.files import csv_dialect, read_csv

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_RECORDS_SCHEMA = "file bigint, split bigint, text binary, is_first boolean, has_start boolean, has_end boolean"
# The Unicode noncharacter that Spark's from_csv treats as a line separator.
_SENTINEL_CHAR = "\uffff"


def _find_odd_quote_splits(lines: DataFrame) -> dict[int, list[int]]:
    """Map files to the offsets of splits with an odd quote count. Spark already lists more splits to plan the scan."""
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    odd_splits_df = (
        lines.groupBy("file", "split")
        .agg(F.sum(quote_count).alias("quotes"))
        .where("quotes % 2 = 1")
    )
    return dict(
        odd_splits_df.groupBy("file")
        .agg(F.sort_array(F.collect_list("split")))
        .collect()
    )


def _iter_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    """Yield ``((file, split), lines)`` pairs, slicing each batch at split boundaries."""
    for batch in filter(len, batches):
        file_ids = batch["file"].to_numpy()
        splits = batch["split"].to_numpy()
        boundaries = (
            np.flatnonzero(
                (file_ids[1:] != file_ids[:-1]) | (splits[1:] != splits[:-1])
            )
            + 1
        )
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield (int(file_ids[start]), int(splits[start])), batch["line"][start:stop]


def _merge_quoted_lines(
    chunks: Iterable[pa.Array], in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield ``(records, is_complete)`` for one split, skipping blank records. Only the last may be incomplete."""
    pending_lines = pa.array([], pa.binary())
    for lines in chunks:
        ends_in_quotes = (
            np.cumsum(pc.count_substring(lines, '"').to_numpy()) + in_quotes
        ) % 2 == 1
        offsets = np.append(
            0, len(pending_lines) + np.flatnonzero(~ends_in_quotes) + 1
        ).astype(np.int32)
        lines = pa.concat_arrays([pending_lines, lines.cast(pa.binary())])
        pending_lines = lines[int(offsets[-1]) :]
        in_quotes = ends_in_quotes[-1]
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
        records = pc.if_else(
            pc.ends_with(records, "\r"),
            pc.binary_replace_slice(records, -1, 2**31, b""),
            records,
        )
        if len(records := records.filter(pc.greater(pc.binary_length(records), 0))):
            yield records, True
    if len(pending_lines):
        yield pa.array([b"\n".join(pending_lines.to_pylist())]), False


def _assemble_records(
    odd_splits: Mapping[int, list[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (file_id, split), chunks in groupby(
        _iter_lines_by_split(batches), itemgetter(0)
    ):
        starts_in_quotes = bisect_left(odd_splits.get(file_id, []), split) % 2 == 1
        for chunk_index, (records, is_complete) in enumerate(
            _merge_quoted_lines(map(itemgetter(1), chunks), starts_in_quotes)
        ):
            is_first = np.arange(len(records)) + chunk_index == 0
            yield pa.record_batch(
                {
                    "file": np.full(len(records), file_id),
                    "split": np.full(len(records), split),
                    "text": records,
                    "is_first": is_first,
                    "has_start": ~(is_first & starts_in_quotes),
                    "has_end": np.full(len(records), is_complete),
                }
            )


def _is_well_quoted(text: Column, sep: str) -> Column:
    """Check that quote counting is valid for a record or fragment: all line breaks are in properly quoted values."""
    escaped_sep = rf"\x{{{ord(sep):x}}}"
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|[^"{escaped_sep}\r\n]*+)'
    prefix, suffix = (
        F.when(F.col(flag), "").otherwise('"') for flag in ("has_start", "has_end")
    )
    return F.concat(prefix, text, suffix).rlike(
        rf"\A{field_pattern}(?:{escaped_sep}{field_pattern})*+\z"
    ) & ~text.contains(_SENTINEL_CHAR)


def _merge_boundary_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble the ``text`` of non-header records that span splits. Each split has at most two fragments."""
    running_window = Window.partitionBy("file").orderBy("split", "has_start")
    numbered = fragments.withColumn(
        "record", F.count_if("has_start").over(running_window)
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "piece")))["piece"], "\n"
    )
    records = numbered.groupBy("file", "record").agg(
        text.alias("text"), F.bool_or("is_header").alias("is_header")
    )
    return records.where(~F.col("is_header"))


def read_split_csv(
    spark: SparkSession, path: str | list[str], schema: str, sep: str = ","
) -> DataFrame:
    """Read CSV files too large for one task each. Returns the same rows as ``read_csv`` with ``multiline``, unordered.

    The files are read eagerly and materialized in the shared directory. Line breaks within values are preserved.
    Files with malformed quoting, such as an unescaped quote within a value, cannot be split safely and fall back
    to Spark's reader. ``sep`` must be a single character.
    """
    file_id = F.xxhash64("_metadata.file_path")
    parse = partial(F.from_csv, schema=schema, options=csv_dialect(sep))
    lines = spark.read.text(path, lineSep="\n").select(
        file_id, "_metadata.file_block_start", "value"
    )
    lines = lines.toDF("file", "split", "line")
    text = F.col("text").cast("string")
    is_complete = F.col("has_start") & F.col("has_end")

    # Pin the split size: Spark derives it from the core count, which may change between the two passes.
    with session_setting(
        spark,
        _MIN_PARTITIONS_KEY,
        spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(estimate_task_count(spark)),
    ):
        odd_splits = _find_odd_quote_splits(lines)
        binary_lines = lines.withColumn("line", F.col("line").cast("binary"))
        records = as_table(
            binary_lines.mapInArrow(
                partial(_assemble_records, odd_splits), _RECORDS_SCHEMA
            ).select(
                "file",
                "split",
                "has_start",
                (F.col("is_first") & (F.col("split") == 0)).alias("is_header"),
                _is_well_quoted(text, sep).alias("is_regular"),
                F.when(is_complete, parse(text)).alias("row"),
                F.when(~is_complete, text).alias("piece"),
            )
        )

    malformed_files = {
        path_hash for path_hash, splits in odd_splits.items() if len(splits) % 2
    }
    malformed_files |= {
        path_hash
        for (path_hash,) in records.where(~F.col("is_regular"))
        .select("file")
        .distinct()
        .collect()
    }
    records = records.where(~F.col("file").isin(malformed_files))
    parsed_df = records.where(F.isnull("piece") & ~F.col("is_header")).select("row")
    parsed_df = parsed_df.union(
        _merge_boundary_fragments(records.dropna(subset="piece")).select(parse("text"))
    ).select("row.*")
    if not malformed_files:
        return parsed_df
    fallback_df = read_csv(spark, path, schema, sep, multiline=True).where(
        file_id.isin(malformed_files)
    )
    return parsed_df.union(fallback_df.to(parsed_df.schema))
