"""Test that cold-start recommendations do not depend on block size and that profiles are not replicated per target."""

import pytest

from dinelens import Settings
from dinelens.operators import blocks, cold_start
from dinelens.plans import ratings_sql, recommendations_sql
from dinelens.plans.recommendations import cold_start_recommendations
from tests.helpers import assert_tables_equal, run_sql, collect_tuples


@pytest.mark.parametrize(
    "panel_ratings, block_bytes",
    [(cold_start.PANEL_RATINGS, 50_000), (8, blocks.BLOCK_BYTES)],
)
def test_recommendations_match_sql_with_small_blocks_or_split_targets(
    spark, test_data, monkeypatch, panel_ratings, block_bytes
):
    monkeypatch.setattr(cold_start, "PANEL_RATINGS", panel_ratings)
    monkeypatch.setattr(cold_start, "_CELLS_AT_ONCE", 1000)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    folder = str(test_data / "sf0.01")
    expected = run_sql(folder, recommendations_sql.COLD_START_RECOMMENDATIONS)
    assert_tables_equal(cold_start_recommendations(spark, folder).toArrow(), expected)


def test_cold_profiles_are_shuffled_once_and_candidates_are_pruned_per_task(
    spark, test_data, monkeypatch
):
    original_search, (profile_count, candidate_count) = (
        cold_start._neighbors_in_block,
        (spark.sparkContext.accumulator(0) for _ in range(2)),
    )

    def spy_search(k, min_support, rated, cold_profiles):
        neighbors = original_search(k, min_support, rated, cold_profiles)
        profile_count.add(len(cold_profiles))
        candidate_count.add(
            len(neighbors.group_by(["user_id", "business_id"]).aggregate([]))
        )
        return neighbors

    monkeypatch.setattr(cold_start, "_neighbors_in_block", spy_search)
    folder = str(test_data / "sf0.01")
    users = sorted(
        {
            user
            for (user,) in collect_tuples(
                run_sql(folder, ratings_sql.PREPARE_RATINGS), "user_id"
            )
        }
    )
    recommendations = collect_tuples(
        cold_start_recommendations(
            spark, folder, Settings(target_users=users, list_length=1)
        )
    )
    assert len(recommendations) == len(users) > 100
    assert (
        0
        < profile_count.value
        < run_sql(folder, "select distinct business_id from reviews").num_rows
    )
    assert candidate_count.value < len(users) * profile_count.value / 2
