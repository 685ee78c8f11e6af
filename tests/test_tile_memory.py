"""Tests for per-task memory usage in tiled similarity search over sparse vectors."""

import numpy as np
import pyarrow as pa

from tallyloom.operators.vectors import similarity
from tests.costs import measure_peak_memory


def test_top_k_in_sparse_tile_has_bounded_peak_memory():
    rng = np.random.default_rng(0)
    ids = np.arange(6000)
    features = rng.integers(12, size=len(ids))
    weights = rng.random(len(ids)) + 1
    entries = pa.table(
        {"id": ids, "feature": features, "weight": weights, "is_listed": ids >= 0}
    )
    neighbors, peak_bytes = measure_peak_memory(
        lambda: similarity._top_k_in_tile(entries, entries, 1, skip_self=False)
    )
    max_weight_ids = np.array(
        [np.argmax(weights * (features == feature)) for feature in range(12)]
    )
    assert np.array_equal(neighbors["id"], ids) and np.array_equal(
        neighbors["neighbor_id"], max_weight_ids[features]
    )
    assert peak_bytes < 20 << 20


def test_common_feature_entries_count_towards_tile_size(table, monkeypatch):
    tile_sizes = []
    original_in_tiles = similarity.in_tiles

    def in_tiles_spy(queries, items, keys, **kwargs):
        tile_sizes.extend(
            row["count"] for row in items.groupBy(*keys).count().collect()
        )
        return original_in_tiles(queries, items, keys, **kwargs)

    monkeypatch.setattr(similarity, "in_tiles", in_tiles_spy)
    monkeypatch.setattr(similarity, "ITEM_ENTRIES_PER_TILE", 1000)
    schema = "id bigint, feature bigint, weight double"
    rare_df = table([(i, 100 + i // 2, 0.2) for i in range(200)], schema)
    common_df = table(
        [(i, feature, 0.2) for i in range(200) for feature in range(24)], schema
    )
    neighbors = (
        similarity._TiledProduct(rare_df.union(common_df), rare_df, [])
        .best(1, True, unlisted=common_df)
        .collect()
    )
    assert sorted((row.id, row.neighbor_id, row.rounded) for row in neighbors) == [
        (i, i ^ 1, 1) for i in range(200)
    ]
    assert sum(tile_sizes) == 5000 and max(tile_sizes) < 1500
