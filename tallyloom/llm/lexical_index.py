"""Ranked lexical search with BM25 (Robertson and Zaragoza, 2009), using integer arithmetic for exact rankings.

The index is a table of posting lists, split into segments of bounded size by the task that reads the texts. Building it
needs no shuffle, and a term found in every document yields one list per segment rather than a hot key. A search joins
the query terms to the lists and ranks each segment with ``interval_search``, which emits at most ``k`` rows per query.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import new_checkpoint_path, spread, estimate_task_count
from tallyloom.llm.arrays import to_list_array, lengths_to_offsets, slice_by_size
from tallyloom.llm.documents import null_to_empty, materialize
from tallyloom.llm.interval_search import PostingLists
from tallyloom.operators.batches import Batches
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ordering import top_k
from tallyloom.operators.sampling import hash_uniform
from tallyloom.sources.tables import StagedTable

POSTINGS_PER_SEGMENT = 1 << 21
QUERY_TERMS_PER_BATCH = 1 << 17

_TEXT_BYTES_PER_CHUNK = 1 << 21
_POSTINGS_PER_SEARCH = 1 << 21
_TILES_PER_TASK = 2
# Sentinel term whose posting list holds every document in the segment, with document lengths as its counts.
_ALL_DOCUMENTS_TERM = b""
# Maps A-Z to a-z, and non-alphanumeric ASCII characters to 0.
_CASE_FOLD_TABLE = bytes(
    (
        byte
        if byte > 127
        else ord(chr(byte).lower())
        * (chr(byte) in string.ascii_letters + string.digits)
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalization (b, in percent)."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, doc_freq: Column, n_documents: int) -> Column:
        """Return a term's inverse document frequency in thousandths."""
        return F.floor(1000 * F.ln(F.lit(2.0 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_factors(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return length normalization factors in percent (100 at mean length). The products may exceed 64 bits."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def saturation(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, as a fraction of the term's weight in millionths."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * length_factors)


def split_terms(texts: pa.Array) -> pa.Array:
    """Tokenize each UTF-8 text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    encoded = texts.to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *encoded]).translate(_CASE_FOLD_TABLE), np.uint8
    )
    in_term = data != 0
    starts = np.flatnonzero(in_term[1:] & ~in_term[:-1])
    stops = np.flatnonzero(in_term & np.append(~in_term[1:], True))
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(stops - starts).astype(np.int32)),
        pa.py_buffer(data[in_term]),
    ]
    list_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    return to_list_array(
        pa.Array.from_buffers(pa.binary(), len(starts), buffers), np.diff(list_offsets)
    )


class _TermCounts(NamedTuple):
    """Term frequencies for a chunk of documents. Each document has ``n_postings`` entries in ``codes`` and ``counts``."""

    ids: pa.Array
    terms: pa.Array
    lengths: np.ndarray
    n_postings: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def _count_terms(docs: pa.RecordBatch) -> _TermCounts:
    tokens = split_terms(docs["text"])
    lengths = tokens.value_lengths().to_numpy()
    encoded = tokens.flatten().dictionary_encode()
    doc_keys = np.repeat(np.arange(len(docs)) << 32, lengths)
    postings, counts = np.unique(
        doc_keys | encoded.indices.to_numpy(), return_counts=True
    )
    n_postings = np.bincount(postings >> 32, minlength=len(docs))
    has_term = lengths > 0
    per_document = lengths[has_term], n_postings[has_term]
    per_posting = postings.astype(np.int32), counts.astype(np.int32)
    return _TermCounts(
        docs["doc_id"].filter(has_term), encoded.dictionary, *per_document, *per_posting
    )


def _invert_segment(segment_id: int, chunks: list[_TermCounts]) -> pa.RecordBatch:
    """Build the posting lists of one segment, numbering its documents by ascending id with nulls last."""
    ids, terms, lengths, n_postings, codes, counts = zip(*chunks)
    ids = pa.concat_arrays(ids)
    merged = pa.concat_arrays(
        [pa.array([_ALL_DOCUMENTS_TERM]), *terms]
    ).dictionary_encode()
    id_order = pc.sort_indices(ids).to_numpy()
    ordinals = np.argsort(id_order)
    offsets = 1 + lengths_to_offsets([len(chunk_terms) for chunk_terms in terms])
    recoded = [
        merged.indices.to_numpy()[offset + chunk_codes]
        for offset, chunk_codes in zip(offsets, codes)
    ]
    term_ids = np.concatenate([0 * ordinals, *recoded])
    documents = np.append(ordinals, np.repeat(ordinals, np.concatenate(n_postings)))
    order = np.argsort(term_ids << 32 | documents)
    doc_freq = np.bincount(term_ids)
    counts = np.concatenate([*lengths, *counts])[order]
    return pa.record_batch(
        {
            "segment": np.full(len(doc_freq), segment_id),
            "term": merged.dictionary,
            "df": doc_freq,
            "occurrences": np.add.reduceat(
                counts, lengths_to_offsets(doc_freq)[:-1], dtype=np.int64
            ),
            "documents": to_list_array(documents[order].astype(np.int32), doc_freq),
            "counts": to_list_array(counts, doc_freq),
            "doc_ids": to_list_array(
                ids.take(id_order), doc_freq * (np.arange(len(doc_freq)) == 0)
            ),
        }
    )


def _segments(postings_per_segment: int, batches: Batches) -> Batches:
    def iter_segment_chunks() -> Iterator[list[_TermCounts]]:
        chunks, n_postings = [], 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for row_slice in slice_by_size(
                sizes, min(_TEXT_BYTES_PER_CHUNK, postings_per_segment)
            ):
                chunks.append(_count_terms(batch[row_slice]))
                if (
                    n_postings := n_postings + len(chunks[-1].codes)
                ) >= postings_per_segment:
                    yield chunks
                    chunks, n_postings = [], 0
        if n_postings:
            yield chunks

    for segment_id, chunks in enumerate(
        iter_segment_chunks(), TaskContext.get().partitionId() << 32
    ):
        yield _invert_segment(segment_id, chunks)


def _build_posting_lists(docs: DataFrame, postings_per_segment: int) -> DataFrame:
    texts = spread(
        docs.select("doc_id", null_to_empty("text").cast("binary").alias("text"))
    )
    posting_fields = (
        f"documents array<int>, counts array<int>, doc_ids array<{texts.dtypes[0][1]}>"
    )
    schema = (
        f"segment bigint, term binary, df bigint, occurrences bigint, {posting_fields}"
    )
    return texts.mapInArrow(partial(_segments, postings_per_segment), schema)


def _flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()


def _rank_segment(
    tile: pa.Table, k: int, scoring: Bm25, n_documents: int, n_terms: int
) -> pa.Table:
    """Return the top ``k`` documents per query in ``tile``, one segment's posting lists joined to a query batch."""
    is_sentinel = pc.equal(tile["term"], _ALL_DOCUMENTS_TERM)
    all_docs = tile.filter(is_sentinel)
    tile = tile.filter(pc.invert(is_sentinel)).sort_by([("df", "descending")])
    doc_ids, (query_ids, min_scores) = (
        _flatten_lists(all_docs["doc_ids"]),
        _flatten_lists(tile["askers"]).flatten(),
    )
    hits = [
        pa.table(
            {"query_id": query_ids[:0], "doc_id": doc_ids[:0], "score": min_scores[:0]}
        )
    ]
    if not len(tile):
        return hits[0]

    doc_freq = tile["df"].to_numpy()
    documents = _flatten_lists(tile["documents"]).to_numpy()
    factors = scoring.length_factors(
        _flatten_lists(all_docs["counts"]).to_numpy(), n_documents, n_terms
    )
    tf_scores = scoring.saturation(
        _flatten_lists(tile["counts"]).to_numpy().astype(np.int64), factors[documents]
    )
    postings = PostingLists(
        doc_freq,
        documents,
        tf_scores * np.repeat(tile["weight"].to_numpy(), doc_freq),
        len(doc_ids),
    )

    queries = query_ids.dictionary_encode(null_encoding="encode")
    query_order = np.argsort(queries.indices.to_numpy(), kind="stable")
    query_lengths = np.bincount(queries.indices)
    term_ids = pc.list_parent_indices(tile["askers"].combine_chunks()).to_numpy()[
        query_order
    ]
    offsets = lengths_to_offsets(query_lengths)
    min_scores = min_scores.to_numpy()[query_order[offsets[:-1]]]
    for chunk in slice_by_size(
        np.add.reduceat(doc_freq[term_ids], offsets[:-1]), _POSTINGS_PER_SEARCH
    ):
        results = postings.search(
            query_lengths[chunk],
            term_ids[offsets[chunk.start] : offsets[chunk.stop]],
            min_scores[chunk],
            k,
        )
        hit_indices = np.nonzero(results.documents < len(doc_ids))
        ids = queries.dictionary[chunk].take(hit_indices[0]), doc_ids.take(
            results.documents[hit_indices]
        )
        hits.append(pa.table([*ids, results.scores[hit_indices]], hits[0].column_names))
    return pa.concat_tables(hits)


class LexicalIndex:
    """A reusable inverted index, backed by the posting lists that ``build`` writes to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.lists = StagedTable(spark, folder).read()
        sentinel_rows = self.lists.where(F.col("term") == F.lit(_ALL_DOCUMENTS_TERM))
        totals = sentinel_rows.agg(
            F.count("*"), F.zeroifnull(F.sum("df")), F.zeroifnull(F.sum("occurrences"))
        )
        self.n_segments, self.n_documents, self.n_terms = totals.first()

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        postings_per_segment: int = POSTINGS_PER_SEGMENT,
    ) -> "LexicalIndex":
        """Index the full ``text`` of ``docs`` by ``doc_id``, writing to the shared checkpoint directory by default.

        Rows are not deduplicated: each is counted and returned as a separate document. Texts that are null or have no
        terms are excluded from both the index and its statistics. Other columns are ignored, and ``docs`` may be empty.
        """
        folder = folder or new_checkpoint_path(docs.sparkSession, "lexical_index")
        posting_lists = _build_posting_lists(docs, postings_per_segment)
        StagedTable(docs.sparkSession, folder, posting_lists.schema).replace(
            posting_lists
        )
        return cls(docs.sparkSession, folder)

    def extended(
        self, docs: DataFrame, postings_per_segment: int = POSTINGS_PER_SEGMENT
    ) -> "LexicalIndex":
        """Atomically append ``docs`` as new segments and return the updated index.

        Posting lists store counts rather than scores, so existing lists are unchanged and search results match a single
        ``build`` over all documents. Rows are handled as in ``build``, except that any whose ``doc_id`` (including null)
        is already indexed are skipped, so the append is idempotent. This instance still searches the earlier snapshot.
        """
        table = StagedTable(docs.sparkSession, self.folder)
        sentinel_rows = table.read().where(F.col("term") == F.lit(_ALL_DOCUMENTS_TERM))
        indexed_ids = sentinel_rows.select(F.explode("doc_ids").alias("known_id"))
        docs = docs.select(
            F.col("doc_id").cast(indexed_ids.schema["known_id"].dataType), "text"
        )
        new_docs = docs.join(
            indexed_ids, F.col("doc_id").eqNullSafe(F.col("known_id")), "left_anti"
        )
        (next_segment_id,) = sentinel_rows.agg(
            F.zeroifnull(F.max("segment") + 1)
        ).first()
        table.append(
            _build_posting_lists(new_docs, postings_per_segment).withColumn(
                "segment", F.col("segment") + next_segment_id
            )
        )
        return LexicalIndex(docs.sparkSession, self.folder)

    def search(
        self,
        queries: DataFrame,
        k: int,
        scoring: Bm25 = Bm25(),
        terms_per_batch: int = QUERY_TERMS_PER_BATCH,
    ) -> DataFrame:
        """Return the top ``k`` documents for each of ``queries`` (query_id, text) as (query_id, rank, doc_id, score).

        Terms are deduplicated per query, and only positive scores are returned. Ties are broken by ascending ``doc_id``,
        nulls last. All rows with the same ``query_id``, including null, form one query. A query whose text is null or
        has no indexed terms returns no rows. Other columns are ignored.

        If there are many segments, a pilot sample is searched first. Each query's k-th score in that sample is a lower
        bound that prunes most of the work in the remaining segments without changing the results.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        tokens = F.arrow_udf(split_terms, "array<binary>")(
            null_to_empty("text").cast("binary")
        )
        terms = materialize(
            queries.select("query_id", F.explode(tokens).alias("term")).distinct()
        )
        weight = scoring.weight(F.sum("df"), self.n_documents).alias("weight")
        weights = materialize(
            self.lists.join(terms, "term", "left_semi")
            .groupBy("term")
            .agg(weight)
            .where("weight > 0")
        )
        n_batches = terms.count() // terms_per_batch + 1
        terms = terms.join(weights, "term").withColumn(
            "batch", F.pmod(F.xxhash64("query_id"), n_batches)
        )
        rank_hits = partial(
            top_k,
            k=k,
            order=[F.desc("score"), F.asc_nulls_last("doc_id")],
            by=["query_id"],
        )
        search_segments = partial(
            self._best_of_segments, n_batches=n_batches, k=k, scoring=scoring
        )

        n_pilot_segments = estimate_task_count(
            queries.sparkSession, math.isqrt(self.n_segments)
        )
        pilot_fraction = (
            n_pilot_segments / self.n_segments
            if self.n_segments > 2 * n_pilot_segments
            else 1
        )
        hits = search_segments(terms.withColumn("floor", F.lit(1)), 0, pilot_fraction)
        if pilot_fraction < 1:
            pilot_hits = materialize(rank_hits(hits))
            min_scores = pilot_hits.where(F.col("rank") == k).select(
                "query_id", F.col("score").alias("floor")
            )
            remaining_hits = search_segments(
                join_group_summary(terms, min_scores, ["query_id"]).fillna(
                    {"floor": 1}
                ),
                pilot_fraction,
                1,
            )
            hits = remaining_hits.union(pilot_hits.drop("rank"))
        return rank_hits(hits).select("query_id", "rank", "doc_id", "score")

    def _best_of_segments(
        self,
        terms: DataFrame,
        hash_start: float,
        hash_end: float,
        n_batches: int,
        k: int,
        scoring: Bm25,
    ) -> DataFrame:
        """Search segments whose hash is in [hash_start, hash_end), routing each query only to those with its terms."""
        corpus_stats = self.n_documents, self.n_terms
        query_list = F.collect_list(
            F.struct("query_id", F.col("floor").cast("bigint"))
        ).alias("askers")
        lookups = terms.groupBy("batch", "term", "weight").agg(query_list)
        sentinel_rows = terms.select(
            "batch", F.lit(_ALL_DOCUMENTS_TERM).alias("term")
        ).distinct()
        lookups = materialize(
            lookups.unionByName(sentinel_rows, allowMissingColumns=True)
        )
        segment_hash = hash_uniform(["segment"], 0)
        n_tasks = estimate_task_count(
            terms.sparkSession,
            n_batches * self.n_segments * (hash_end - hash_start),
            _TILES_PER_TASK,
        )
        doc_id_type = self.lists.schema["doc_ids"].dataType.elementType.simpleString()
        return (
            self.lists.where((segment_hash >= hash_start) & (segment_hash < hash_end))
            .join(lookups, "term")
            .repartition(n_tasks, "batch", "segment")
            .groupBy("batch", "segment")
            .applyInArrow(
                lambda tile: _rank_segment(tile, k, scoring, *corpus_stats),
                f"query_id {dict(terms.dtypes)['query_id']}, doc_id {doc_id_type}, score bigint",
            )
        )
