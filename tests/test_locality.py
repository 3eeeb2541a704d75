"""Check that block-partitioned neighbor search matches brute force without shuffling co-ratings."""

import random
from collections import Counter

import pytest

from dinelens.operators import locality, neighbors
from dinelens.operators.neighbors import NeighborSearch
from dinelens.operators.ratings import USERS
from tests import brute_force
from tests.helpers import RATINGS_SCHEMA, assert_rows_equal, make_df, collect_tuples
from tests.shuffles import run_with_shuffle_metrics


def test_co_ratings_are_not_shuffled(large_spark, monkeypatch):
    rows = brute_force.make_clustered_ratings()
    matrix = make_df(large_spark, rows, RATINGS_SCHEMA)
    actual, shuffles = run_with_shuffle_metrics(
        lambda: NeighborSearch(matrix, USERS, 2).nearest(4), monkeypatch
    )
    assert_rows_equal(actual, brute_force.neighbors(rows, 4, 2))
    co_rating_count = sum(
        count**2 for count in Counter(row[1] for row in rows).values()
    )
    assert max(shuffle.rows for shuffle in shuffles) < co_rating_count / 3


@pytest.mark.parametrize("hot, min_overlap", [(1, 2), (5, 1)])
def test_block_search_is_exact_with_hubs_and_oversized_source(
    large_spark, monkeypatch, hot, min_overlap
):
    monkeypatch.setattr(locality, "BLOCK_LOAD", 150)
    monkeypatch.setattr(neighbors, "CROWD", 20)
    monkeypatch.setattr(neighbors, "MAX_HUBS", 2)
    monkeypatch.setattr(neighbors, "MAX_WIDTH", 4)
    rows = brute_force.make_random_ratings(7, hot=hot)
    actual = NeighborSearch(
        make_df(large_spark, rows, RATINGS_SCHEMA), USERS, min_overlap
    ).nearest(4)
    assert_rows_equal(
        collect_tuples(actual), brute_force.neighbors(rows, 4, min_overlap)
    )


def test_large_region_is_split_into_blocks_with_bounded_load(large_spark):
    loads = dict(enumerate(random.Random(1).choices(range(1, 20), k=2000)))
    placements = large_spark.range(1500).selectExpr(
        "id as _owner", "0 as _region", "0 as _home"
    )
    blocks, num_blocks = locality.assign_blocks(
        make_df(large_spark, loads.items(), "_owner bigint, _load bigint"),
        placements,
        100,
    )
    block_loads = Counter()
    for owner, block in collect_tuples(blocks):
        block_loads[block] += loads.pop(owner)
    assert (
        not loads
        and max(block_loads) < num_blocks
        and max(block_loads.values()) < 100 + 20
    )
