"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Fingerprints are deduplicated before the search, then sharded by subsets of their bits so that any two within the
maximum Hamming distance share a shard (Manku et al., 2007). Executors build each shard's trees, which are then joined
to the fingerprints that probe them. Each search emits a spanning forest of its matches rather than all pairs.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import spread, repartition_for_compute, estimate_task_count
from tallyloom.functions.columns import ColumnLike
from tallyloom.llm.arrays import to_list_array
from tallyloom.llm.bk_trees import Forest
from tallyloom.llm.components import connected_components, union_pairs
from tallyloom.llm.documents import DOC_KEYS, with_doc_keys, null_to_empty, materialize
from tallyloom.operators.batches import Batches
from tallyloom.operators.ordering import top_k

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
NODES_PER_FOREST = 8192
# Each node takes 32 bytes, so this caps a broadcast at 8 MB.
MAX_BROADCAST_NODES = 1 << 18

_TARGET_NODES_PER_TREE = 256
_MAX_MASKS = 128
_PROBES_PER_CHUNK = 256
_SEARCHES_PER_TASK = 32
_HASHES_PER_CHUNK = 1 << 15
_FOREST_SCHEMA = "shard bigint, piece bigint, " + ", ".join(
    f"{name} array<bigint>" for name in Forest._fields
)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def simhash(text: ColumnLike, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle is counted. A text
    with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return fingerprint_udf(null_to_empty(text).cast("binary"))


def build_routing_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` are equal under at least one mask.

    The bits are split into blocks, and each mask omits ``max_distance`` of them. More blocks mean more masks but
    smaller trees, so the block count grows with the corpus size. This does not affect which matches are found.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    n_blocks = max_distance + 1
    while (
        n_fingerprints
        > _TARGET_NODES_PER_TREE * 2 ** (64 * (1 - max_distance / n_blocks))
        and math.comb(n_blocks + 1, max_distance) <= _MAX_MASKS
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_forest(nodes: pa.Table) -> pa.Table:
    forest = Forest.grow(nodes["key"].to_numpy(), nodes["fingerprint"].to_numpy())
    arrays = {
        name: to_list_array(values, [len(values)])
        for name, values in forest._asdict().items()
    }
    return pa.table(
        {"shard": nodes["shard"][:1], "piece": nodes["piece"][:1], **arrays}
    )


def _build_shard_forests(
    fingerprints: DataFrame, masks: list[int], n_nodes: int, nodes_per_forest: int
) -> DataFrame:
    """Build one forest row per shard. Shards skewed by many near-duplicates are salted into normal-sized pieces."""
    keys = F.array(
        *[
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        ]
    )
    n_shards = 2 * n_nodes // nodes_per_forest + 1
    nodes = fingerprints.withColumn("key", F.explode(keys)).withColumn(
        "shard", F.pmod("key", n_shards)
    )
    salt_counts = nodes.groupBy("shard").agg(
        F.ceil(F.count("*") / nodes_per_forest).alias("n_pieces")
    )
    nodes = nodes.join(
        materialize(salt_counts.where(F.col("n_pieces") > 1)), "shard", "left"
    )
    salt = F.pmod(F.xxhash64("fingerprint", "key"), F.coalesce("n_pieces", F.lit(1)))
    salted_df = repartition_for_compute(
        nodes.select("shard", salt.alias("piece"), "key", "fingerprint"),
        "shard",
        "piece",
    )
    return materialize(
        salted_df.groupBy("shard", "piece").applyInArrow(_build_forest, _FOREST_SCHEMA)
    )


def _search_forests(max_distance: int, batches: Batches) -> Batches:
    """Search each forest with its probes and yield a minimal set of edges connecting the matches."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        forest = Forest(*(row[name].values.to_numpy() for name in Forest._fields))
        keys = row["probe_keys"].values.to_numpy()
        probes = row["probes"].values.to_numpy()
        vertices, vertex_ids = np.unique(
            np.concatenate([probes, forest.fingerprints]), return_inverse=True
        )
        roots = np.arange(len(vertices))
        for start in range(0, len(probes), _PROBES_PER_CHUNK):
            chunk = slice(start, start + _PROBES_PER_CHUNK)
            for probe_indices, node_indices in forest.search(
                keys[chunk], probes[chunk], max_distance
            ):
                union_pairs(
                    roots,
                    vertex_ids[start + probe_indices],
                    vertex_ids[len(probes) + node_indices],
                )
        is_non_root = vertices[roots] != vertices
        yield pa.record_batch(
            {"a": vertices[roots][is_non_root], "b": vertices[is_non_root]}
        )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    nodes_per_forest: int = NODES_PER_FOREST,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges (a, b) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.

    The forests are broadcast if their total node count is at most ``max_broadcast_nodes``. Otherwise, the join
    shuffles each forest only to the probes of its own shard.
    """
    n_fingerprints = fingerprints.count()
    masks = build_routing_masks(n_fingerprints, max_distance)
    n_nodes = n_fingerprints * len(masks)
    forests = _build_shard_forests(fingerprints, masks, n_nodes, nodes_per_forest)
    probes = forests.selectExpr(
        "shard", "piece AS own_piece", "keys AS probe_keys", "fingerprints AS probes"
    )
    probes = probes.withColumn("piece", F.explode(F.sequence(F.lit(0), "own_piece")))
    n_tasks = estimate_task_count(
        forests.sparkSession, probes.count(), _SEARCHES_PER_TASK
    )
    searches = probes.repartition(n_tasks, "shard", "piece").join(
        F.broadcast(forests) if n_nodes <= max_broadcast_nodes else forests,
        ["shard", "piece"],
    )
    return searches.mapInArrow(
        partial(_search_forests, max_distance), "a bigint, b bigint"
    ).distinct()


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``fingerprint`` and cluster label (``leader``), and each cluster's ``first`` document."""
    df = spread(with_doc_keys(docs.select("doc_id", "text")))
    df = materialize(
        df.select(
            *DOC_KEYS,
            "row.doc_id",
            simhash("row.text", shingle_words).alias("fingerprint"),
        )
    )
    edges = find_hamming_edges(
        materialize(df.select("fingerprint").distinct()), max_distance
    )
    components = materialize(connected_components(edges)).withColumnRenamed(
        "node", "fingerprint"
    )
    df = df.join(components, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "fingerprint")
    )
    return df, materialize(
        df.groupBy("leader").agg(F.min(F.struct(*DOC_KEYS, "doc_id")).alias("first"))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and blank texts have fingerprint 0
    and are matched like any other. Duplicate rows each produce an output row. ``component_id`` is null only if every
    ID in the group is null. Other columns are ignored, and empty input returns an empty result.
    """
    clustered_df, canonical_docs = _cluster_documents(docs, shingle_words, max_distance)
    return clustered_df.join(canonical_docs, "leader").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the text, then by the
    remaining columns.
    """
    _, canonical_docs = _cluster_documents(docs, shingle_words, max_distance)
    candidates = with_doc_keys(docs).join(
        canonical_docs.select("first.*"), DOC_KEYS, "left_semi"
    )
    return top_k(
        candidates, 1, [F.to_json(F.col("row").dropFields("text"))], by=DOC_KEYS
    ).select("row.*")
