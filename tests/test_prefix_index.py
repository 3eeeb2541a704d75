"""Test the hub prefix index for correctness, scored pair count, shuffle volume and per-task memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from dinelens.functions import sparse, tile_scan
from dinelens.operators import search
from dinelens.operators.prefix_index import PrefixIndex
from tests.helpers import assert_rows_equal, collect_tuples


def make_hub_weights(num_rows, hubs_per_row, hubs_per_cluster, num_clusters=1, seed=0):
    """Generate a matrix where each row has integer weights on ``hubs_per_row`` of its cluster's hubs."""
    rng = np.random.default_rng(seed)
    weights = np.zeros((num_rows, num_clusters * hubs_per_cluster))
    for i, row in enumerate(weights):
        row[
            rng.choice(hubs_per_cluster, hubs_per_row, replace=False) * num_clusters
            + i % num_clusters
        ] = rng.choice([-3, -2, -1, 1, 2, 3], hubs_per_row)
    return weights


def build_and_verify_index(spark, weights, squared_norms, min_overlap, depth, floor):
    """Build and return a prefix index, asserting that every row's search results match a dense matrix product."""
    nonzero_indices = [np.flatnonzero(row) for row in weights]
    vectors = spark.createDataFrame(
        pa.table(
            {
                "id": range(len(weights)),
                "features": [indices + 1 for indices in nonzero_indices],
                "weights": [
                    row[indices] for row, indices in zip(weights, nonzero_indices)
                ],
                "squares": squared_norms,
            }
        )
    )
    index = PrefixIndex(vectors, min_overlap)
    actual = index.search(
        vectors.selectExpr("*", f"{depth} as depth", f"{floor}d as floor")
    )

    overlaps = np.sign(weights**2) @ np.sign(weights**2).T
    scores = (
        weights @ weights.T / np.sqrt(np.outer(squared_norms, squared_norms))
    ).round(12)
    scores[overlaps < min_overlap] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :depth].tolist()
    expected = [
        (a, b, int(overlaps[a, b]), scores[a, b].item())
        for a, row in enumerate(top_k)
        for b in row
    ]
    assert_rows_equal(
        collect_tuples(actual), [row for row in expected if row[3] >= floor]
    )
    return index


@pytest.mark.parametrize(
    "min_overlap, everywhere, towns", [(1, 0, 5), (3, 0, 5), (2, 8, 50)]
)
def test_pair_sharing_many_hubs_is_scored_once(
    spark, costs, monkeypatch, min_overlap, everywhere, towns
):
    monkeypatch.setattr(search, "TILE", 4)
    weights = np.hstack(
        [
            make_hub_weights(150, everywhere, everywhere),
            make_hub_weights(150, 5, 12, towns, seed=1),
        ]
    )
    index = build_and_verify_index(
        spark, weights, (weights**2).sum(axis=1), min_overlap, depth=150, floor=-2
    )
    assert index.core == (everywhere or 1)
    overlaps = np.sign(weights**2) @ np.sign(weights**2).T
    assert (overlaps >= min_overlap).sum() <= costs.scored.value <= (overlaps > 0).sum()


def test_co_occurring_hubs_cost_no_more_than_one_hub(spark, costs, monkeypatch):
    monkeypatch.setattr(search, "TILE", 256)
    weights = make_hub_weights(3000, 13, 20)
    build_and_verify_index(
        spark, weights, (weights**2).sum(axis=1), 2, depth=10, floor=1e-12
    )
    assert costs.scored.value <= 3000**2
    assert costs.shipped.value <= 4 * 3000


@pytest.mark.parametrize("agreeing", [0.5, 0.998])
def test_residual_norm_and_sign_bounds_prune_most_pairs(
    spark, costs, monkeypatch, agreeing
):
    monkeypatch.setattr(search, "TILE", 16)
    rng = np.random.default_rng(2)
    weights = rng.integers(1, 30, (2000, 2)) * np.where(
        rng.random((2000, 2)) < agreeing, 1.0, -1.0
    )
    build_and_verify_index(
        spark,
        weights,
        (weights**2).sum(axis=1) + rng.integers(1, 5000, 2000),
        1,
        depth=5,
        floor=1e-12,
    )
    assert costs.scored.value < 0.15 * 2000**2


@pytest.mark.parametrize("share", [None, 0.3, 0.001])
def test_sparse_tile_product_matches_dense_product(monkeypatch, share):
    monkeypatch.setattr(sparse, "_MEETINGS_AT_ONCE", 100)
    rng = np.random.default_rng(3)
    left, right = (
        rng.normal(size=(n, 900)) * (rng.random((n, 900)) < np.geomspace(1, 0.003, 900))
        for n in (70, 90)
    )
    left[5] = 0
    tiles = sparse.build_indicator_tiles(
        *(pa.array([np.flatnonzero(row) for row in matrix]) for matrix in (left, right))
    )
    weighted_tiles = (
        tile._replace(values=matrix[matrix != 0])
        for tile, matrix in zip(tiles, (left, right))
    )
    mask = share and rng.random((70, 90)) < share
    assert sparse.inner_products(*weighted_tiles, mask) == pytest.approx(
        left @ right.T * (mask if share else 1)
    )


@pytest.mark.parametrize("hubs", [500, 50_000])
def test_peak_task_memory_is_bounded_regardless_of_hub_count(hubs):
    rng = np.random.default_rng(4)

    def make_vectors(num_rows, **columns):
        features = np.arange(60) * (hubs // 60) + rng.integers(
            0, hubs // 60, (num_rows, 60)
        )
        entries = {
            "features": list(features),
            "weights": list(rng.normal(size=(num_rows, 60))),
        }
        return pa.table(
            entries
            | {
                name: np.broadcast_to(value, num_rows)
                for name, value in columns.items()
            }
        )

    ids = np.arange(search.get_max_candidates_per_task())
    limits = {
        "first_tile": 0,
        "last_tile": search.SPAN,
        "reach": 9.0,
        "depth": 51,
        "floor": 1e-12,
    }
    queries = make_vectors(search.CHUNK, id=ids[: search.CHUNK], squares=60.0, **limits)
    candidates = make_vectors(
        len(ids), other_id=ids, squares=60.0, tile=ids // search.TILE, length=9.0
    )
    tracemalloc.start()
    actual = tile_scan.scan_span(queries, candidates, 1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(actual) == 51 * search.CHUNK
    assert peak_bytes + 2 * (queries.nbytes + candidates.nbytes) < 100 << 20
