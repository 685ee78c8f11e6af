"""Test SimHash, BK-trees and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash

from tallyloom.llm.bk_trees import Forest
from tallyloom.llm.components import connected_components
from tallyloom.llm.jobs import document_near_duplicates
from tallyloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
    build_routing_masks,
)
from tests.llm.support import DOCS_SCHEMA, get_physical_plan, generate_text
from tests.support import assert_rows_equal, write_table


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) & (2**64 - 1)).bit_count()


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[left] | component_by_node[right], merged
            )
    return set(component_by_node.values())


def compute_expected_groups(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 4
    ]
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in find_connected_components(fingerprints, edges)
        for doc_id in group
    ]


def generate_clustered_fingerprints(count):
    """Generate fingerprints from random walks that flip a few bits per step, plus one dense cluster."""
    rng, fingerprints = random.Random(0), [0]
    while len(fingerprints) < count:
        origin = rng.choice(
            [
                rng.getrandbits(64),
                fingerprints[-1],
                fingerprints[-1],
                2**63 + 5,
                2**63 + 5,
            ]
        )
        fingerprints.append(
            origin ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 4, 9, 63])
def test_forest_radius_search_matches_brute_force_per_key(radius):
    fingerprints = generate_clustered_fingerprints(400)
    forest = Forest.grow(fingerprints[::2] % 3, fingerprints[::2])
    levels = forest.search(fingerprints % 4, fingerprints, radius)
    matches = [
        pair
        for probes, nodes in levels
        for pair in zip(fingerprints[probes], forest.fingerprints[nodes])
    ]
    candidate_pairs = [
        (probe, node)
        for probe in fingerprints.tolist()
        for node in fingerprints[::2].tolist()
        if probe % 4 == node % 3
    ]
    assert sorted(matches) == [
        pair for pair in candidate_pairs if distance(*pair) <= radius
    ]


@pytest.mark.parametrize("n_fingerprints", [10, 10**8, 10**11])
def test_four_bit_flips_leave_at_least_one_routing_key_unchanged(n_fingerprints):
    rng = random.Random(1)
    masks = build_routing_masks(n_fingerprints, 4)
    flips = [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(3000)]
    assert all(any(mask & flipped == 0 for mask in masks) for flipped in flips)
    assert n_fingerprints / 2 ** min(distance(mask, 0) for mask in masks) < 1000


@pytest.mark.parametrize(
    "nodes_per_forest, broadcast_nodes", [(8192, 10**6), (40, 10**6), (40, 0)]
)
def test_hamming_edges_yield_same_components_as_all_pairs(
    table, configure, nodes_per_forest, broadcast_nodes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    fingerprints = generate_clustered_fingerprints(900).tolist()
    edges_df = find_hamming_edges(
        table(zip(fingerprints), "fingerprint bigint"),
        4,
        nodes_per_forest,
        broadcast_nodes,
    )
    assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == (broadcast_nodes > 0)
    all_pairs = [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 4]
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(fingerprints, all_pairs)


def test_connected_components_on_path_star_and_random_graphs(table, many_partitions):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(600)] + [
        (-1, -node) for node in range(2, 600)
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    components_pdf = connected_components(
        table(rng.sample(edges, len(edges)), "a bigint, b bigint").repartition(8)
    ).toPandas()
    assert set(
        components_pdf.groupby("leader").node.agg(frozenset)
    ) == find_connected_components({node for edge in edges for node in edge}, edges)


def test_fingerprints_and_groups_match_brute_force_for_edge_case_texts(spark, tmp_path):
    rng = random.Random(3)
    base_words = generate_text(rng, 900).split()
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É",
        "é",
        "a b",
        "a\x0bb",
        "a\xa0b",
        "a b c d e",
    ]
    texts += ["x " * 70_000, generate_text(rng, 70_000)]
    texts += [
        " ".join([*base_words[:position], "changed", *base_words[position + 1 :]])
        for position in range(0, 900, 30)
    ]
    rows = [(-i, text) for i, text in enumerate(texts)]
    assert_rows_equal(
        document_near_duplicates(
            spark, write_table(tmp_path, "documents", DOCS_SCHEMA, rows)
        ),
        compute_expected_groups(rows),
    )


def test_job_matches_brute_force_with_many_duplicate_documents(spark, rough):
    rows = (
        pd.read_parquet(f"{rough}/documents.parquet")[["doc_id", "text"]]
        .fillna("")
        .values.tolist()
    )
    assert_rows_equal(
        document_near_duplicates(spark, rough), compute_expected_groups(rows)
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(table):
    retained_rows = [
        (1, "first text", "a"),
        (1, "other words", "b"),
        (None, "no id at all", "c"),
        (5, None, "d"),
    ]
    duplicate_rows = [
        (1, "first text", "a"),
        (1, "first text", "z"),
        (None, "First text", "e"),
        (6, "", "f"),
    ]
    docs_df = table(
        retained_rows + duplicate_rows, f"{DOCS_SCHEMA}, fingerprint string"
    )
    assert_rows_equal(drop_near_duplicates(docs_df), retained_rows)
    expected = [(1, 1)] * 4 + [(None, 1), (None, None), (5, 5), (6, 5)]
    assert_rows_equal(find_near_duplicate_groups(docs_df).drop("fingerprint"), expected)


def test_empty_table_has_no_groups(table):
    assert find_near_duplicate_groups(table([], DOCS_SCHEMA)).isEmpty()
