"""Exact substring deduplication with a partitioned suffix array (based on Lee et al., 2022).

A window is a substring of ``min_bytes`` bytes starting at any offset in a text. Equal windows are adjacent in the
suffix array, and all but the first occurrence are repeats. The array is built in buckets, never on a single machine:

1. Split texts into stretches (runs of consecutive windows), keyed so that equal windows get equal keys. Only the keys
   are shuffled. A key that occurs once cannot belong to a repeat; all other stretches are candidates (``suspects``).
2. Extract the candidates' bytes. Identical stretches are deduplicated to their first occurrence before the shuffle,
   and skewed keys with too many distinct stretches are split by hashing more of their bytes.
3. Sort the suffixes in each bucket of keys with deep-shallow sorting and emit the first occurrence of each window.
4. The candidates that were not emitted are the repeats.

Hashes only determine which suffixes are compared. Equality is always checked on the bytes.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.execution import spread, estimate_task_count
from tallyloom.functions.columns import let
from tallyloom.llm.arrays import (
    to_list_array,
    merge_intervals,
    lengths_to_offsets,
    slice_by_size,
)
from tallyloom.llm.documents import (
    DOC_KEYS,
    DOC_KEY_SCHEMA,
    with_doc_keys,
    select_keyed_texts,
    null_to_empty,
    materialize,
)
from tallyloom.llm.stretches import Stretches, extract_stretches
from tallyloom.llm.suffix_sort import compute_suffix_ranks
from tallyloom.operators.batches import Batches, concatenated_ranges

MIN_REPEAT_BYTES = 100
STRETCHES_PER_BUCKET = 4096

_TEXT_BYTES_PER_CHUNK = 4 << 20
_KEY_CACHE_SIZE = 1 << 19
_BUCKETS_PER_TASK = 32
_RANGES_TYPE = "array<struct<start: int, stop: int>>"
_RANGE_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, stop int"
# Ranges from multiple rows share one global offset space, where each row starts at a multiple of this stride.
_ROW_OFFSET_STRIDE = 1 << 32


def _to_global_ranges(ranges: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Merge each row's ranges and return their starts and stops as global offsets."""
    row_offsets = (
        np.repeat(
            np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy()
        )
        * _ROW_OFFSET_STRIDE
    )
    return merge_intervals(
        *(
            row_offsets + ranges.flatten().field(name).to_numpy()
            for name in ("start", "stop")
        )
    )


def _to_range_columns(
    source_rows: pa.RecordBatch | pa.Table, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Convert ranges of global offsets to the columns of ``_RANGE_SCHEMA``."""
    key_columns = {
        name: source_rows[name].take(starts // _ROW_OFFSET_STRIDE) for name in DOC_KEYS
    }
    bounds = {"start": starts % _ROW_OFFSET_STRIDE, "stop": stops % _ROW_OFFSET_STRIDE}
    return key_columns | {
        name: values.astype(np.int32) for name, values in bounds.items()
    }


def _chunk_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_CHUNK
            )
        )


class _RoutedKeyCache:
    """A fixed-size cache of the keys a task has routed once and twice. An evicted key is simply routed again."""

    def __init__(self):
        # Initialize each slot with a value that maps to a different slot, so an empty slot never matches a key.
        self._once, self._twice = np.tile(np.arange(1, _KEY_CACHE_SIZE + 1), (2, 1))

    def admit(self, keys: np.ndarray) -> np.ndarray:
        """Record distinct ``keys`` and return a mask of those that still need to be routed."""
        slots = keys % _KEY_CACHE_SIZE
        needs_routing = self._twice[slots] != keys
        seen_before = self._once[slots] == keys
        self._once[slots], self._twice[slots[seen_before]] = keys, keys[seen_before]
        return needs_routing


def _emit_stretch_keys(length: int, batches: Batches) -> Batches:
    """Emit stretch ranges with a shuffle key, routing by stretch key only in a task's first two chunks containing it.

    Two occurrences prove that a key is repeated. Its remaining stretches are already known candidates and can go to
    any partition, so a passage that appears on every page causes no more skew than a partial aggregation would.
    """
    key_cache = _RoutedKeyCache()
    for batch in _chunk_batches(batches):
        n_windows = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) - length + 1
        )
        rows = np.arange(len(batch))
        stretch_batches = list(
            extract_stretches(
                batch["text"].to_pylist(), rows, np.zeros_like(rows), n_windows, length
            )
        )
        if not stretch_batches:
            continue
        stretches = Stretches(*map(np.concatenate, zip(*stretch_batches)))
        starts = stretches.row * _ROW_OFFSET_STRIDE + stretches.start
        stops = stretches.row * _ROW_OFFSET_STRIDE + stretches.stop
        keys, first_index, counts = np.unique(
            stretches.key, return_index=True, return_counts=True
        )
        to_route = np.flatnonzero(key_cache.admit(keys))
        ordered = to_route[np.argsort(first_index[to_route])]
        columns = _to_range_columns(
            batch, starts[first_index[ordered]], stops[first_index[ordered]]
        )
        yield pa.record_batch(
            columns | {"route": keys[ordered], "is_suspect": counts[ordered] > 1}
        )

        starts, stops = merge_intervals(
            np.delete(starts, first_index[ordered]),
            np.delete(stops, first_index[ordered]),
        )
        columns = _to_range_columns(batch, starts, stops)
        scatter_keys = (
            columns["doc"].to_numpy() * _ROW_OFFSET_STRIDE + columns["start"]
        ) ^ columns["version"].to_numpy()
        yield pa.record_batch(
            columns | {"route": scatter_keys, "is_suspect": np.ones(len(starts), bool)}
        )


def _collect_ranges_by_document(ranges_df: DataFrame, output_col: str) -> DataFrame:
    return ranges_df.groupBy(*DOC_KEYS).agg(
        F.collect_set(F.struct("start", "stop")).alias(output_col)
    )


def _find_candidate_ranges(texts_df: DataFrame, length: int) -> DataFrame:
    """Return, for each document, the ranges of windows whose key occurs more than once in the corpus."""
    keys_df = spread(texts_df).mapInArrow(
        partial(_emit_stretch_keys, length),
        f"{_RANGE_SCHEMA}, route bigint, is_suspect boolean",
    )
    is_candidate = F.col("is_suspect") | (
        F.count("*").over(Window.partitionBy("route")) > 1
    )
    return _collect_ranges_by_document(
        keys_df.withColumn("is_suspect", is_candidate).where("is_suspect"), "suspects"
    )


def _extract_candidate_stretches(length: int, batches: Batches) -> Batches:
    for batch in _chunk_batches(batches):
        texts, (starts, stops) = batch["text"].to_pylist(), _to_global_ranges(
            batch["suspects"]
        )
        for stretches in extract_stretches(
            texts,
            *np.divmod(starts, _ROW_OFFSET_STRIDE),
            stops % _ROW_OFFSET_STRIDE,
            length,
        ):
            locations = zip(
                stretches.row.tolist(),
                stretches.start.tolist(),
                stretches.stop.tolist(),
            )
            content = pa.array(
                [
                    texts[row][start : stop + length - 1]
                    for row, start, stop in locations
                ],
                pa.binary(),
            )
            key_columns = {name: batch[name].take(stretches.row) for name in DOC_KEYS}
            offset_columns = {
                "start": stretches.start.astype(np.int32),
                "lead": stretches.lead.astype(np.int32),
            }
            yield pa.record_batch(
                key_columns | offset_columns | {"key": stretches.key, "bytes": content}
            )


def _deduplicate_stretches(stretches_df: DataFrame) -> DataFrame:
    earliest_df = stretches_df.groupBy("key", "lead", "bytes").agg(
        F.min(F.struct(*DOC_KEYS, "start")).alias("place")
    )
    return materialize(earliest_df.select("place.*", "lead", "key", "bytes"))


def _split_into_bands(stretches_df: DataFrame, width: int, length: int) -> DataFrame:
    """Split stretches into bands of ``width`` anchor distances, keyed by a hash of the bytes a band's windows share.

    Equal windows are the same distance from their anchor, so they still get equal keys.
    """
    lead = F.col("lead")
    band = F.col("band")
    content = F.col("bytes")
    last_lead = lead - (F.length(content) - length)
    min_lead = F.greatest(last_lead, band)
    max_lead = F.least(lead, band + width - 1)
    bands = F.sequence(last_lead - last_lead % width, lead, F.lit(width))
    return stretches_df.withColumn("band", F.explode(bands)).select(
        *DOC_KEYS,
        (F.col("start") + lead - max_lead).alias("start"),
        F.xxhash64(
            band, F.substring(content, lead - band + 1, length - width + 1)
        ).alias("key"),
        F.substring(content, lead - max_lead + 1, max_lead - min_lead + length).alias(
            "bytes"
        ),
        max_lead.alias("lead"),
    )


def _split_skewed_keys(
    stretches_df: DataFrame, length: int, max_per_key: int
) -> DataFrame:
    """Re-key windows so no key has more than ``max_per_key`` stretches. At width 1, each distinct window has its own key."""
    unskewed_dfs = []
    for width in (length // 6, 1):
        hot_keys_df = materialize(
            stretches_df.groupBy("key")
            .count()
            .where(F.col("count") > max_per_key)
            .select("key")
        )
        if hot_keys_df.isEmpty():
            break
        unskewed_dfs.append(stretches_df.join(hot_keys_df, "key", "left_anti"))
        stretches_df = _deduplicate_stretches(
            _split_into_bands(
                stretches_df.join(hot_keys_df, "key", "left_semi"), width, length
            )
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, stretches_df)


def _find_first_occurrences(
    stretches_df: DataFrame, length: int, stretches_per_bucket: int
) -> DataFrame:
    """Return, for each document, the ranges of candidate windows that are the first occurrence of their bytes."""

    def deduplicate_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([(name, "ascending") for name in (*DOC_KEYS, "start")])
        sizes = pc.binary_length(bucket["bytes"]).to_numpy().astype(np.int64)
        n_windows = sizes - length + 1
        data = np.frombuffer(b"".join(bucket["bytes"].to_pylist()), np.uint8)
        keys = np.repeat(
            np.unique(bucket["key"].to_numpy(), return_inverse=True)[1], n_windows
        )
        ranks = compute_suffix_ranks(
            data,
            concatenated_ranges(lengths_to_offsets(sizes)[:-1], n_windows),
            length,
            keys,
        )

        windows = concatenated_ranges(
            np.arange(len(bucket)) * _ROW_OFFSET_STRIDE + bucket["start"].to_numpy(),
            n_windows,
        )
        earliest = np.full(len(windows), windows[-1])
        np.minimum.at(earliest, ranks, windows)
        originals = windows[earliest[ranks] == windows]
        return pa.table(
            _to_range_columns(bucket, *merge_intervals(originals, originals + 1))
        )

    n_buckets = stretches_df.count() // stretches_per_bucket + 1
    n_tasks = estimate_task_count(
        stretches_df.sparkSession, n_buckets, _BUCKETS_PER_TASK
    )
    bucketed_df = stretches_df.withColumn(
        "bucket", F.pmod(F.xxhash64("key"), n_buckets)
    ).repartition(n_tasks, "bucket")
    return _collect_ranges_by_document(
        bucketed_df.groupBy("bucket").applyInArrow(deduplicate_bucket, _RANGE_SCHEMA),
        "originals",
    )


def _with_repeated_spans(
    docs: DataFrame, length: int, stretches_per_bucket: int
) -> DataFrame:
    """Return each input ``row`` with the maximal byte ``spans`` covered by repeated windows."""
    if length < 8:
        raise ValueError("min_bytes must be at least 8.")

    @F.arrow_udf(_RANGES_TYPE)
    def compute_repeated_spans(candidates: pa.Array, originals: pa.Array) -> pa.Array:
        (starts, stops), (gap_starts, gap_stops) = _to_global_ranges(
            candidates
        ), _to_global_ranges(originals)
        starts, stops = np.sort(np.concatenate([starts, gap_stops])), np.sort(
            np.concatenate([gap_starts, stops])
        )
        starts, stops = merge_intervals(
            starts[starts < stops], stops[starts < stops] + length - 1
        )
        bounds = [
            (values % _ROW_OFFSET_STRIDE).astype(np.int32) for values in (starts, stops)
        ]
        spans_per_row = np.bincount(
            starts // _ROW_OFFSET_STRIDE, minlength=len(candidates)
        )
        return to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "stop"]), spans_per_row
        )

    texts_df = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    candidates_df = materialize(_find_candidate_ranges(texts_df, length))
    stretches_df = texts_df.join(candidates_df, DOC_KEYS).mapInArrow(
        partial(_extract_candidate_stretches, length),
        f"{DOC_KEY_SCHEMA}, start int, lead int, key bigint, bytes binary",
    )
    stretches_df = _split_skewed_keys(
        _deduplicate_stretches(stretches_df), length, stretches_per_bucket
    )
    ranges_df = candidates_df.join(
        _find_first_occurrences(stretches_df, length, stretches_per_bucket),
        DOC_KEYS,
        "left",
    )
    spans_df = materialize(
        ranges_df.select(
            *DOC_KEYS, compute_repeated_spans("suspects", "originals").alias("spans")
        )
    )
    joined_df = with_doc_keys(docs).join(
        spans_df.where(F.size("spans") > 0), DOC_KEYS, "left"
    )
    return joined_df.select(
        "row", F.coalesce("spans", F.array().cast(_RANGES_TYPE)).alias("spans")
    )


def _snap_to_char_boundary(content: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``position`` in the given direction."""

    def is_continuation_byte(offset: Column) -> Column:
        return F.substring(content, offset + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    offsets = [position + direction * step for step in range(4)]
    return F.coalesce(
        *[F.when(~is_continuation_byte(offset), offset) for offset in offsets]
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside ``spans``. ``array_join`` needs strings, but leaves their bytes unchanged."""

    def remove_from_bytes(content: Column) -> Column:
        def slice_bytes(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = _snap_to_char_boundary(content, start, 1)
                stop = _snap_to_char_boundary(content, stop, -1)
            return F.substring(content, start + 1, stop - start).cast("string")

        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.length(content))
        return F.array_join(F.zip_with(starts, stops, slice_bytes), "").cast("binary")

    return let(text.cast("binary"), remove_from_bytes)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    stretches_per_bucket: int = STRETCHES_PER_BUCKET,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` (start, stop) and remaining bytes (``kept``).

    A byte of the UTF-8 text is repeated if it is covered by a substring of ``min_bytes`` bytes that also starts
    earlier, either in a document with a smaller id or in the same document. Matches may overlap but never cross
    document boundaries.

    Null text is treated as empty and null ids sort last. Different texts with the same id are ordered by hash, while
    rows with the same id and text count as one document and get the same result. Other columns are ignored, and empty
    input produces empty output.
    """
    text = null_to_empty("row.text")
    return _with_repeated_spans(
        docs.select("doc_id", "text"), min_bytes, stretches_per_bucket
    ).select(
        "row.doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        "spans",
        _remove_spans(text, F.col("spans"), whole_characters=False).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    stretches_per_bucket: int = STRETCHES_PER_BUCKET,
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, preserving all other columns.

    A character partly covered by a span is removed entirely, so the text stays valid UTF-8. Rows whose text is
    completely removed are dropped. Texts without repeats, including null and empty ones, are unchanged.
    """
    deduplicated_text = _remove_spans(
        F.col("row.text"), F.col("spans"), whole_characters=True
    ).cast("string")
    has_no_repeats = F.size("spans") == 0
    row = F.col("row").withField(
        "text", F.when(has_no_repeats, F.col("row.text")).otherwise(deduplicated_text)
    )
    deduplicated_df = _with_repeated_spans(
        docs, min_bytes, stretches_per_bucket
    ).withColumn("row", row)
    return deduplicated_df.where(has_no_repeats | (F.col("row.text") != "")).select(
        "row.*"
    )
