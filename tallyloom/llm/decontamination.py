"""Benchmark decontamination by greedy string tiling, which also detects test items whose passages were reordered.

A seed is the hash of ``min_match`` consecutive tokens. A single pass over the corpus keeps only the excerpts whose
seeds pass a Bloom filter of the benchmark's seeds, so no text is shuffled. A join on the seeds produces the candidate
(document, item) pairs that could reach the required coverage, and only those are tiled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import spread
from tallyloom.llm.arrays import to_list_array, lengths_to_offsets, slice_by_size
from tallyloom.llm.documents import (
    DOC_KEYS,
    with_doc_keys,
    select_keyed_texts,
    null_to_max_long,
    null_to_empty,
    materialize,
)
from tallyloom.llm.tiling import RollingHash, Tile, greedy_string_tiling
from tallyloom.operators.batches import Batches, extended_schema

MIN_MATCH = 4
MIN_COVERAGE = 0.5
# Half of a short item may be just a common phrase, so require this many covered tokens, or the whole item if shorter.
MIN_COVERED_TOKENS = 8
# Shorter items would cause false positives in clean documents, even when matched in full.
MIN_ITEM_TOKENS = 3
# 16 MB. A larger benchmark sends more false positives from the filter to the join, but does not change the result.
MAX_FILTER_BITS = 1 << 27

_FILTER_BITS_PER_SEED = 128
_PROBE_SHIFTS = (0, 32)
_COMMON_SEED_THRESHOLD = 16
_TEXT_BYTES_PER_CHUNK = 1 << 18
_EXCERPT_SCHEMA = "tokens array<bigint>, positions array<bigint>, seeds array<bigint>"
# Code points for kana and CJK unified ideographs, which are written without spaces between words.
_CJK_RANGE = slice(0x3040, 0xA000)
# Letters and digits of all other scripts have character class 1.
_SEPARATOR, _OWN_TOKEN = 0, 2


def _build_character_classes() -> np.ndarray:
    char_classes = np.strings.isalnum(
        np.arange(0x110000, dtype=np.uint32).view("U1")
    ).astype(np.uint8)
    char_classes[_CJK_RANGE] *= _OWN_TOKEN
    return char_classes


def _tokenize(
    texts: list[str], char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased alphanumeric tokens in all texts, and the token count of each text."""
    lowered = [text.lower() + " " for text in texts]
    code_points = np.frombuffer("".join([" ", *lowered]).encode("utf-32-le"), np.uint32)
    classes = char_classes.take(code_points)
    is_boundary = (classes[1:] != classes[:-1]) | (classes[1:] == _OWN_TOKEN)
    starts, stops = (
        np.flatnonzero(is_boundary & (side != _SEPARATOR)) + 1
        for side in (classes[1:], classes[:-1])
    )
    token_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) for text in lowered]), "right"
    )
    return RollingHash(code_points)(starts, stops), np.diff(token_offsets)


def _excerpt_batches(
    keep: list[str],
    lengths: list[int],
    seed_filter: np.ndarray | None,
    batches: Batches,
) -> Batches:
    char_classes = _build_character_classes()

    def compute_seeds(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start indices, hashes and covered token indices of the seeds of ``length`` tokens."""
        end_row_ids = row_ids[length - 1 :]
        starts = np.flatnonzero(end_row_ids == row_ids[: len(end_row_ids)])
        if seed_filter is None:
            starts = starts[
                np.minimum(n_tokens, max(lengths))[row_ids[starts]] == length
            ]
        seeds = RollingHash(tokens)(starts, starts + length).view(np.int64)
        for shift in _PROBE_SHIFTS if seed_filter is not None else ():
            bits = seeds >> shift & (64 * len(seed_filter) - 1)
            is_set = seed_filter[bits >> 6] >> (bits & 63) & 1 == 1
            starts, seeds = starts[is_set], seeds[is_set]
        return starts, seeds, np.ravel(starts[:, None] + np.arange(length))

    for batch in batches:
        for chunk_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_CHUNK
        ):
            chunk = batch[chunk_slice]
            tokens, n_tokens = _tokenize(chunk["text"].to_pylist(), char_classes)
            row_ids = np.repeat(np.arange(len(chunk)), n_tokens)
            starts, seeds, covered = map(
                np.concatenate, zip(*map(compute_seeds, lengths))
            )
            covered = np.unique(covered)
            n_covered, n_seeds = (
                np.bincount(row_ids[indices], minlength=len(chunk))
                for indices in (covered, starts)
            )
            columns = {
                "tokens": to_list_array(tokens[covered].view(np.int64), n_covered),
                "positions": to_list_array(
                    covered - lengths_to_offsets(n_tokens)[row_ids[covered]], n_covered
                ),
                "seeds": to_list_array(seeds[starts.argsort(kind="stable")], n_seeds),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in keep} | columns
            ).filter(n_seeds > 0)


def _extract_excerpts(
    texts: DataFrame, lengths: list[int], seed_filter: np.ndarray | None = None
) -> DataFrame:
    """Replace ``text`` with the ``seeds`` that pass the filter, the ``tokens`` they cover and their ``positions``.

    With a filter, seeds are generated for all ``lengths``. Without one, only the longest length that fits the text is
    used. Texts with no seeds are dropped, and the result is deduplicated and materialized.
    """
    keep = [name for name in texts.columns if name != "text"]
    schema = extended_schema(texts, keep, _EXCERPT_SCHEMA)
    return materialize(
        texts.mapInArrow(
            partial(_excerpt_batches, keep, lengths, seed_filter), schema
        ).dropDuplicates(keep)
    )


def _required_token_count(n_tokens: Column, min_coverage: float) -> Column:
    return F.greatest(
        F.ceil(n_tokens * min_coverage - 1e-9),
        F.least(n_tokens, F.lit(MIN_COVERED_TOKENS)),
    )


def _build_seed_filter(items: DataFrame, max_bits: int) -> np.ndarray:
    """Build a Bloom filter of the items' seeds as 64-bit words. Its size is a power of two, capped at ``max_bits``."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    n_bits = 1 << max(
        min(2 * _FILTER_BITS_PER_SEED * seeds.count(), max_bits).bit_length() - 1, 6
    )
    probes = F.array(
        *[F.shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in _PROBE_SHIFTS]
    )
    nonzero_words = (
        seeds.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index with one row per seed and item.

    ``reach`` is the maximum number of tokens the seed can cover, and ``needed`` is the number that the item's matched
    seeds must cover in total.

    A phrase shared by many items would pair each of them with every document that contains it. Unless such common seeds
    alone could cover enough of an item, they are excluded and assumed to match, which causes no false negatives.
    """
    seeds = items.select(
        "item",
        F.size("tokens").alias("n_tokens"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    seed_flags = seeds.groupBy("seed").agg(
        (F.count("*") > _COMMON_SEED_THRESHOLD).alias("is_common")
    )
    seeds = seeds.join(materialize(seed_flags.where("is_common")), "seed", "left")
    common_positions = F.when(
        F.col("is_common"), F.sequence("start", F.col("start") + min_match - 1)
    )
    n_required = _required_token_count(F.first("n_tokens"), min_coverage)
    item_thresholds = seeds.groupBy("item").agg(
        n_required.alias("wanted"),
        (
            n_required
            - F.size(F.array_distinct(F.flatten(F.collect_list(common_positions))))
        ).alias("rest"),
    )
    joined = seeds.join(item_thresholds, "item").where(
        F.col("is_common").isNull() | (F.col("rest") <= 0)
    )
    threshold = F.when(F.col("rest") > 0, F.col("rest")).otherwise(F.col("wanted"))
    return materialize(
        joined.groupBy("item", "seed", threshold.alias("needed")).agg(
            (F.count("*") * min_match).alias("reach")
        )
    )


def _find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    filter_bits: int,
    remains: bool = False,
) -> DataFrame:
    """Return the (document, item) pairs that meet the coverage threshold, with ``item_id``, ``coverage`` and ``tiles``.

    If ``remains`` is set, other texts with the same non-null id as a contaminated document also match if they contain
    just a passage of that item.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )

    @F.arrow_udf("array<struct<item_start: int, doc_start: int, length: int>>")
    def compute_tiles(
        item_tokens: pa.Array, doc_tokens: pa.Array, positions: pa.Array
    ) -> pa.Array:
        pairs = (
            [field.values.to_numpy() for field in pair]
            for pair in zip(item_tokens, doc_tokens, positions)
        )
        tiles = [
            greedy_string_tiling(*pair, min(min_match, len(pair[0]))) for pair in pairs
        ]
        return pa.array(
            tiles, pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
        )

    item_texts = benchmark.select(
        F.xxhash64("item_id", "text").alias("item"),
        "item_id",
        null_to_empty("text").alias("text"),
    )
    items = _extract_excerpts(
        item_texts, [*range(MIN_ITEM_TOKENS, min_match), min_match]
    )
    short_lengths = (
        items.select(F.size("tokens").alias("length"))
        .where(F.col("length") < min_match)
        .distinct()
        .collect()
    )
    lengths = [*(row.length for row in short_lengths), min_match]
    excerpts = _extract_excerpts(
        spread(select_keyed_texts(docs)),
        lengths,
        _build_seed_filter(items, filter_bits),
    )
    candidate_pairs = (
        excerpts.select(*DOC_KEYS, F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(_build_seed_index(items, min_match, min_coverage), "seed")
        .groupBy(*DOC_KEYS, "item", "needed")
        .agg(F.sum("reach").alias("reach"))
        .where(F.col("reach") >= F.col("needed"))
    )
    n_covered = F.aggregate("tiles.length", F.lit(0), lambda acc, length: acc + length)
    n_tokens = F.col("n_tokens")

    def filter_by_coverage(candidates: DataFrame, threshold: float) -> DataFrame:
        joined = candidates.join(
            items.select("item", "item_id", F.col("tokens").alias("item_tokens")),
            "item",
        )
        tiles = compute_tiles("item_tokens", "tokens", "positions").alias("tiles")
        tiled = materialize(
            joined.select(
                *DOC_KEYS,
                "item",
                "item_id",
                F.size("item_tokens").alias("n_tokens"),
                tiles
            )
        )
        return tiled.withColumn("coverage", n_covered / n_tokens).where(
            n_covered >= _required_token_count(n_tokens, threshold)
        )

    matches = filter_by_coverage(candidate_pairs.join(excerpts, DOC_KEYS), min_coverage)
    if not remains:
        return matches
    null_id_key = (
        F.when(F.col("doc") == null_to_max_long(F.lit(None)), F.col("version"))
        .otherwise(0)
        .alias("apart")
    )
    matched_keys = matches.select("doc", null_id_key, "item").distinct()
    return filter_by_coverage(
        matched_keys.join(excerpts.select("*", null_id_key), ["doc", "apart"]),
        threshold=0,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Return the ``doc_id`` of each row in ``docs`` and whether it is ``contaminated`` by the benchmark (item_id, text).

    A document is contaminated if tiles of at least ``min_match`` tokens, in any order, cover ``min_coverage`` of an
    item's tokens. Case and punctuation are ignored. ``n_items`` counts the matching items; ``item_id``, ``coverage``
    and ``tiles`` describe the one with the highest coverage, with ties broken by lowest id. A clean document has a null
    item, coverage 0 and null tiles.

    At least ``MIN_COVERED_TOKENS`` must be covered, so shorter items only match in full, if necessary as a single tile
    shorter than ``min_match``. Null texts and items with fewer than ``MIN_ITEM_TOKENS`` tokens never match. Duplicate
    items count once, duplicate documents each produce a row, and ids may be null. Other columns are ignored, and either
    input may be empty.
    """
    best_match = F.min_by(
        F.struct("item_id", "coverage", "tiles"),
        F.struct(-F.col("coverage"), "item_id", "tiles"),
    )
    matches = _find_contaminated_pairs(
        docs, benchmark, min_match, min_coverage, max_filter_bits
    )
    doc_summaries = materialize(
        matches.groupBy(*DOC_KEYS).agg(
            F.count("*").alias("n_items"), best_match.alias("best")
        )
    )
    joined = (
        with_doc_keys(docs)
        .select(*DOC_KEYS, "row.doc_id")
        .join(doc_summaries, DOC_KEYS, "left")
    )
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull("best.coverage").alias("coverage"),
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``find_contamination`` classifies as clean, with all columns unchanged.

    If passages have been removed from the documents, pass their earlier texts under the same ids as ``originals``. A
    row is then also dropped if its original was contaminated by an item and the row still contains at least
    ``MIN_COVERED_TOKENS`` of that item's tokens.
    """
    texts = docs.select("doc_id", "text")
    if originals is not None:
        texts = texts.union(originals.select(texts.columns))
    matches = _find_contaminated_pairs(
        texts,
        benchmark,
        min_match,
        min_coverage,
        MAX_FILTER_BITS,
        remains=originals is not None,
    )
    return (
        with_doc_keys(docs)
        .join(materialize(matches.select(*DOC_KEYS)), DOC_KEYS, "left_anti")
        .select("row.*")
    )
