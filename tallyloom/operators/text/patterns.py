"""Match a table of texts against a table of regular expressions using a trigram index.

Texts are stored in segments of bounded size, each with a posting list per trigram. Each pattern is routed to segments
by a join on its rarest trigrams. Within a segment, the posting lists of all its trigrams are intersected, and the regex
runs only on the remaining candidates. Patterns follow the syntax and semantics of Python's ``re``.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial, reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table, spread, repartition_for_compute
from tallyloom.operators.batches import Batches, flat_map_rows, extended_schema
from tallyloom.operators.text.trigrams import required_trigrams, extract_trigrams

TEXT_BYTES_PER_SEGMENT = 1 << 22
PATTERNS_PER_SEGMENT_SCAN = 50_000

_POSTINGS_CACHE_SIZE = 1 << 15
_PAIRS_PER_BATCH = 1 << 16


def _segments(bytes_per_segment: int, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        segment_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
            // bytes_per_segment
        )
        for row_indices in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(segment_ids)) + 1
        ):
            rows, texts = batch.take(row_indices).columns
            trigrams, positions = extract_trigrams(texts.to_pylist())
            arrays = [rows, texts, *np.unique(trigrams, return_counts=True)]
            columns = [
                pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
            ]
            packed_positions = pa.array([positions.astype(np.int32).tobytes()])
            yield pa.record_batch(
                [*columns, packed_positions],
                ["rows", "texts", "trigrams", "counts", "positions"],
            )


def _search_segment(
    scan: dict[str, pa.Scalar], verify: bool
) -> Iterator[tuple[int, Sequence[int]]]:
    """Yield each pattern's index with the indices of its candidate texts, filtered by the regex if ``verify``."""
    texts = scan["texts"].as_py()
    positions = np.frombuffer(scan["positions"].as_buffer(), np.int32)
    trigrams = scan["trigrams"].values.to_numpy()
    offsets = np.append(0, np.cumsum(scan["counts"].values))

    @lru_cache(_POSTINGS_CACHE_SIZE)
    def get_bitmap(trigram: int) -> int:
        """Return the trigram's posting list as a bitmap with one bit per text."""
        has_trigram = np.zeros(len(texts), bool)
        has_trigram[
            positions[
                slice(*offsets[np.searchsorted(trigrams, [trigram, trigram + 1])])
            ]
        ] = True
        return int.from_bytes(np.packbits(has_trigram))

    for pattern_index, query in enumerate(scan["asked"].as_py()):
        if bitmap := reduce(
            and_, (reduce(or_, map(get_bitmap, clause)) for clause in query["clauses"])
        ):
            candidates = np.flatnonzero(
                np.unpackbits(
                    np.frombuffer(bitmap.to_bytes((len(texts) + 7) // 8), np.uint8)
                )
                > 0
            )
            search = re.compile(query["pattern"]).search
            yield pattern_index, [
                i for i in candidates.tolist() if not verify or search(texts[i])
            ]


def _find_match_pairs(verify: bool, batches: Batches) -> Batches:
    def build_batch(
        scan: dict[str, pa.Scalar], row_indices: list[int], pattern_indices: list[int]
    ) -> pa.RecordBatch:
        columns = {
            "row": (scan["rows"].values, row_indices),
            "pattern": (scan["asked"].values.field("pattern"), pattern_indices),
        }
        return pa.record_batch(
            {
                name: values.take(np.array(indices, int))
                for name, (values, indices) in columns.items()
            }
        )

    for scan in (
        dict(zip(batch.column_names, row))
        for batch in batches
        for row in zip(*batch.columns)
    ):
        row_indices, pattern_indices = [], []
        for pattern_index, matches in _search_segment(scan, verify):
            row_indices += matches
            pattern_indices += [pattern_index] * len(matches)
            if len(row_indices) > _PAIRS_PER_BATCH:
                yield build_batch(scan, row_indices, pattern_indices)
                row_indices, pattern_indices = [], []
        yield build_batch(scan, row_indices, pattern_indices)


def analyse_patterns(patterns: DataFrame) -> DataFrame:
    """Store each distinct non-null value of a one-column table as ``pattern``, with its ``clauses`` or ``error``."""

    def analyse(pattern: str) -> Iterator[tuple]:
        try:
            re.compile(pattern)
            yield [required_trigrams(pattern)], [None]
        except (re.error, OverflowError, RecursionError, ValueError) as error:
            yield [None], [str(error)]

    distinct_patterns = repartition_for_compute(
        patterns.toDF("pattern").dropna(), "pattern"
    ).distinct()
    return as_table(
        flat_map_rows(
            distinct_patterns,
            ["pattern"],
            analyse,
            "clauses array<array<bigint>>, error string",
        )
    )


class TrigramIndex:
    """A trigram index over the non-null values of ``text`` and their ``keep`` columns, built once and reused."""

    def __init__(
        self,
        df: DataFrame,
        text: str,
        keep: Sequence[str],
        bytes_per_segment: int = TEXT_BYTES_PER_SEGMENT,
    ):
        self._texts = spread(
            df.select(F.struct(*keep).alias("row"), F.col(text).alias("text")).dropna(
                subset="text"
            )
        )
        index_fields = "texts array<string>, trigrams array<bigint>, counts array<bigint>, positions binary"
        schema = extended_schema(
            self._texts.select(F.array("row").alias("rows")), ["rows"], index_fields
        )
        segments = self._texts.mapInArrow(partial(_segments, bytes_per_segment), schema)
        self._segments = as_table(
            segments.withColumn("segment", F.monotonically_increasing_id())
        )

    def matches(self, patterns: DataFrame) -> DataFrame:
        """Return each row once per ``pattern`` from ``analyse_patterns`` that matches anywhere in its text."""
        return self._search(patterns, verify=True)

    def candidates(self, patterns: DataFrame) -> DataFrame:
        """Return the row and pattern pairs that ``matches`` would verify, which helps identify expensive patterns."""
        return self._search(patterns, verify=False)

    def _search(self, patterns: DataFrame, verify: bool) -> DataFrame:
        clauses = patterns.select("pattern", F.explode("clauses").alias("clause"))
        clause_trigrams = clauses.withColumn("trigram", F.explode("clause"))
        segment_trigrams = self._segments.select(
            "segment",
            F.inline(F.arrays_zip("trigrams", "counts")).alias("trigram", "n"),
        )
        segment_trigrams = as_table(
            segment_trigrams.join(
                as_table(clause_trigrams.select("trigram").distinct()),
                "trigram",
                "left_semi",
            )
        )
        frequencies = as_table(
            segment_trigrams.groupBy("trigram").agg(F.sum("n").alias("n"))
        )
        costs = (
            clause_trigrams.join(frequencies, "trigram", "left")
            .groupBy("pattern", "clause")
            .agg(F.sum("n").alias("n"))
        )
        rarest_clauses = costs.groupBy("pattern").agg(
            F.min(F.struct("n", "clause"))["clause"].alias("clause")
        )
        probes = as_table(
            rarest_clauses.join(patterns, "pattern").withColumn(
                "trigram", F.explode("clause")
            )
        )

        pattern_bucket = F.pmod(
            F.hash("pattern"), patterns.count() // PATTERNS_PER_SEGMENT_SCAN + 1
        )
        grouped = repartition_for_compute(
            probes.join(segment_trigrams, "trigram"), "segment"
        ).groupBy("segment", pattern_bucket)
        queries = grouped.agg(
            F.collect_set(F.struct("pattern", "clauses")).alias("asked")
        ).select("segment", "asked")
        scans = queries.join(
            repartition_for_compute(self._segments, "segment").hint("merge"), "segment"
        )
        pairs = scans.mapInArrow(
            partial(_find_match_pairs, verify),
            extended_schema(self._texts, ["row"], "pattern string"),
        )
        return pairs.select("row.*", "pattern")
