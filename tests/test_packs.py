"""Check that each key's rows are shuffled to blocks in batches, and that merged blocks respect the task row limit."""

import pytest

from dinelens.operators import locality, neighbors
from dinelens.operators.neighbors import NeighborSearch
from dinelens.operators.ratings import USERS
from tests import brute_force
from tests.helpers import RATINGS_SCHEMA, assert_rows_equal, make_df, collect_tuples
from tests.shuffles import run_with_shuffle_metrics


def test_ratings_are_replicated_to_blocks_in_batches(large_spark, monkeypatch):
    monkeypatch.setattr(locality, "BLOCK_LOAD", 1000)
    rows = brute_force.make_clustered_ratings(towns=1, users=120)
    matrix = make_df(large_spark, rows, RATINGS_SCHEMA)
    actual, shuffles = run_with_shuffle_metrics(
        lambda: NeighborSearch(matrix, USERS, 2).nearest(4), monkeypatch
    )
    assert_rows_equal(actual, brute_force.neighbors(rows, 4, 2))
    assert max(shuffle.rows for shuffle in shuffles) < 2 * len(rows)


def test_key_spanning_multiple_batches_preserves_all_rows(large_spark, monkeypatch):
    monkeypatch.setattr(locality, "PACK_ROWS", 2)
    monkeypatch.setattr(neighbors, "CROWD", 20)
    rows = brute_force.make_random_ratings(2, hot=1)
    actual = NeighborSearch(
        make_df(large_spark, rows, RATINGS_SCHEMA), USERS, 2
    ).nearest(4)
    assert_rows_equal(collect_tuples(actual), brute_force.neighbors(rows, 4, 2))


@pytest.mark.parametrize(
    "limit, merged", [(71, 1), (72, 2), (94, 4), (137, 4), (138, 8)]
)
def test_blocks_are_merged_only_within_row_limit(spark, monkeypatch, limit, merged):
    """Each block has one source row and joins to 10 block-specific rows plus 50 rows shared by all blocks."""
    monkeypatch.setattr(locality, "BLOCK_LOAD", limit)
    num_blocks = 8 * spark.sparkContext.defaultParallelism
    blocks = spark.range(num_blocks).selectExpr("int(id) as _block", "1L as _rows")
    shared_key_df = spark.range(1).selectExpr(
        f"sequence(0, {num_blocks - 1}) as _blocks", "50L as count"
    )
    assert (
        locality._blocks_per_task(
            blocks,
            shared_key_df.union(blocks.selectExpr("array(_block)", "10L")),
            num_blocks,
        )
        == merged
    )
