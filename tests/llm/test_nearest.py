from functools import reduce
from operator import add, mul

import numpy as np
import pytest

from dinelens.llm import nearest
from dinelens.llm.nearest import ProductBounds, find_nearest_neighbors, quantize
from dinelens.operators import blocks
from tests.helpers import collect_tuples
from tests.llm.embeddings import (
    make_clustered_embeddings,
    embeddings,
    is_valid_vector,
    make_edge_case_embeddings,
)
from tests.llm.texts import get_executed_plan
from tests.test_skew import session_with_config


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(nearest, "TILE_QUERIES", 7)
    monkeypatch.setattr(nearest, "TILE_CANDIDATES", 16)


@pytest.fixture
def recomputed(spark, monkeypatch):
    """Return an accumulator that counts the pairs whose exact score is recomputed."""
    original_recompute = nearest._recompute
    pair_count = spark.sparkContext.accumulator(0)

    def recompute_spy(queries, tile, rows, columns, k):
        pair_count.add(len(rows))
        return original_recompute(queries, tile, rows, columns, k)

    monkeypatch.setattr(nearest, "_recompute", recompute_spy)
    return pair_count


def brute_force_nearest(queries, candidates, k):
    def filter_valid(rows):
        return [
            (key, vector)
            for key, vector, _ in rows
            if key is not None and is_valid_vector(vector) and any(vector)
        ]

    neighbors = []
    for query_id, query_vector in filter_valid(queries):
        eligible = [
            (key, vector)
            for key, vector in filter_valid(candidates)
            if key != query_id and len(vector) == len(query_vector)
        ]
        ranked = sorted(
            (-reduce(add, map(mul, query_vector, vector)), key)
            for key, vector in eligible
        )
        neighbors += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked[:k], start=1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("length", [1, 64, 990, 3000])
def test_bounds_contain_exact_dot_products_and_are_tight(length):
    rng = np.random.default_rng(length)
    left, right = (
        rng.normal(size=(2, 50, length)) * 10.0 ** rng.integers(-30, 30, (2, 50, 1))
    ).astype(np.float32)
    quantized_left = quantize(left)
    quantized_right = quantize(right)
    bounds = ProductBounds(quantized_right)
    lower = bounds.lower(quantized_left)
    upper = bounds.upper(quantized_left)
    products = left.astype(float) @ right.astype(float).T
    assert quantized_left.codes.dtype == np.int8
    assert ((lower <= products) & (products <= upper)).all()
    assert (
        upper - lower < 0.06 * np.outer(quantized_left.norms, quantized_right.norms)
    ).all()


@pytest.mark.parametrize("k", [1, 5, 1000])
def test_neighbors_across_blocks_and_tiles_match_brute_force(spark, small_blocks, k):
    rows = make_clustered_embeddings(400, spread=0.02)
    neighbors_df = find_nearest_neighbors(
        embeddings(spark, rows[::4]), embeddings(spark, rows), k
    )
    assert sorted(collect_tuples(neighbors_df)) == brute_force_nearest(
        rows[::4], rows, k
    )


@pytest.mark.parametrize("trend", [1, 0, -1])
def test_heaps_persist_across_batches_for_ascending_tied_and_descending_scores(
    spark, small_blocks, trend
):
    small_batch_spark = session_with_config(
        spark, execution_arrow_maxRecordsPerBatch=11
    )
    rows = [
        (i, [2000.0 + trend * (i // 3), *[1.0] * (39 + i % 2)], 0) for i in range(900)
    ]
    neighbors_df = find_nearest_neighbors(
        embeddings(small_batch_spark, rows[::45]),
        embeddings(small_batch_spark, rows),
        5,
    )
    assert sorted(collect_tuples(neighbors_df)) == brute_force_nearest(
        rows[::45], rows, 5
    )


def test_few_pairs_are_recomputed(spark, recomputed):
    rows = make_clustered_embeddings(
        1000 * spark.sparkContext.defaultParallelism, length=32, spread=3
    )
    neighbors_df = find_nearest_neighbors(
        embeddings(spark, rows[:50]), embeddings(spark, rows), 10
    )
    assert neighbors_df.count() == 500 and 500 <= recomputed.value < 0.03 * 50 * len(
        rows
    )
    assert "Join" not in get_executed_plan(neighbors_df)


@pytest.mark.parametrize("noise", [0, 1e-6, 1e-3])
def test_duplicate_heavy_input_avoids_pairwise_recomputation(spark, recomputed, noise):
    num_tasks = spark.sparkContext.defaultParallelism
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900 * num_tasks, 16))
    vectors[::3] = 3 * vectors[0] + noise * vectors[::3]
    rows = [
        (i, vector, 0) for i, vector in enumerate(vectors.astype(np.float32).tolist())
    ]
    neighbors_df = find_nearest_neighbors(
        embeddings(spark, rows[:30]), embeddings(spark, rows), 5
    )
    assert sorted(collect_tuples(neighbors_df)) == brute_force_nearest(
        rows[:30], rows, 5
    )
    assert recomputed.value < 30 * 15 * num_tasks


def test_preserves_ranks_when_scores_differ_only_by_summation_order(spark):
    rng = np.random.default_rng(5)
    components = (rng.normal(size=24) * 10.0 ** rng.integers(-9, 9, 24)).astype(
        np.float32
    )
    rows = [(i, rng.permutation(components).tolist(), 0) for i in range(1, 1500)]
    queries = [(0, [1.0] * 24, 0), (-1, [-3.0] * 24, 0)]
    neighbors_df = find_nearest_neighbors(
        embeddings(spark, queries), embeddings(spark, rows), 3
    )
    assert sorted(collect_tuples(neighbors_df)) == brute_force_nearest(queries, rows, 3)


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark, small_blocks):
    rows = [
        *make_edge_case_embeddings(),
        (-(2**63), [2.0**127] * 3, 0),
        (2**63 - 1, [2.0**127] * 3, 0),
        (None, [1.0] * 3, 0),
    ]
    df = embeddings(
        spark,
        [*rows, *rows, (0, [9.0] * 3, 0)],
        "score",
        "rank",
        "vector",
        "query_id",
        "_cell",
    )
    assert sorted(
        collect_tuples(find_nearest_neighbors(df, df))
    ) == brute_force_nearest(rows, rows, 20)


def test_empty_or_single_row_input_returns_no_neighbors(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, make_clustered_embeddings(1))
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert collect_tuples(find_nearest_neighbors(queries_df, candidates_df)) == []
