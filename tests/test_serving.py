"""Predictions for a few target users match the full-graph results and only process the targets' neighborhoods."""

import random

import pyarrow.parquet as pq
import pytest

from dinelens import Settings
from dinelens.operators import neighbors
from dinelens.operators.ratings import BUSINESSES, USERS
from dinelens.operators.recommender import Recommender
from dinelens.plans import recommendations, recommendations_sql
from dinelens.sources.buckets import Buckets
from dinelens.sources.storage import write_new
from tests import brute_force
from tests.helpers import (
    RATINGS_SCHEMA,
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    run_sql,
    collect_tuples,
)
from tests.test_neighbors import GRAPH_SCHEMA

SETTINGS = Settings(neighbors=5, min_support=2)
TARGETS = ["town0-user0", "town0-user1", "town1-user0"]


def make_town_ratings(num_towns=8):
    """Generate ratings where users rate businesses in their own town plus one chain shared by all towns."""
    rng = random.Random(num_towns)
    return [
        (f"town{town}-user{user}", business, float(rng.randint(1, 5)))
        for town in range(num_towns)
        for user in range(14)
        for business in [
            "chain",
            *(f"town{town}-place{place}" for place in rng.sample(range(16), 6)),
        ]
    ]


def listed(spark, user_ids):
    return make_df(
        spark, zip([*user_ids, *user_ids, "unknown", None]), "user_id string"
    )


@pytest.mark.parametrize(
    "session, crowd", [("spark", 500), ("large_spark", 500), ("spark", 4)]
)
def test_neighbor_search_is_limited_to_candidate_businesses(
    request, monkeypatch, session, crowd
):
    monkeypatch.setattr(neighbors, "CROWD", crowd)
    spark = request.getfixturevalue(session)
    ratings = make_town_ratings()
    recommender = Recommender(make_df(spark, ratings, RATINGS_SCHEMA), SETTINGS)
    targets_df = listed(spark, TARGETS)
    edges = collect_tuples(recommender.business_lists_for(targets_df))

    ratings_by_business = [(business, user, stars) for user, business, stars in ratings]
    graph = brute_force.neighbors(ratings_by_business, 5, 1)
    searched_ids = {edge[0] for edge in edges}
    assert_rows_equal(edges, [edge for edge in graph if edge[0] in searched_ids])
    assert {business[:5] for business in searched_ids} == {"town0", "town1"}

    all_predictions = brute_force.compute_predictions(ratings_by_business, graph, 2)
    expected = [
        (user, business, *rest)
        for business, user, *rest in all_predictions
        if user in TARGETS
    ]
    assert expected
    assert_rows_equal(
        collect_tuples(
            recommender.from_graph(
                make_df(spark, edges, GRAPH_SCHEMA), BUSINESSES, targets_df
            )
        ),
        expected,
    )


def test_item_based_predictions_match_sql_when_matrix_is_treated_as_large(
    large_spark, test_data
):
    input_dir = str(test_data / "sf0.01")
    actual = recommendations.predict_item_based(large_spark, input_dir).toArrow()
    assert_tables_equal(
        actual, run_sql(input_dir, recommendations_sql.PREDICT_ITEM_BASED)
    )


def test_unknown_targets_yield_no_business_neighbors(spark):
    recommender = Recommender(
        make_df(spark, make_town_ratings(2), RATINGS_SCHEMA), SETTINGS
    )
    assert collect_tuples(recommender.business_lists_for(listed(spark, []))) == []


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_reads_only_buckets_of_targets_and_their_neighbors(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    ratings = make_town_ratings()
    matrix_df = write_new(
        make_df(spark, ratings, RATINGS_SCHEMA),
        f"{tmp_path}/matrix",
        buckets=Buckets(("user_id",), 64),
    )
    graph = brute_force.neighbors(ratings, 5, 2)
    required_users = {user for edge in graph if edge[0] in TARGETS for user in edge[:2]}
    files = list((tmp_path / "matrix").glob("part-*"))
    prunable_files = [
        file
        for file in files
        if required_users.isdisjoint(pq.read_table(file)["user_id"].to_pylist())
    ]
    for file in prunable_files:
        # Deliberately corrupt the file so that the job fails if it opens it.
        file.write_bytes(bytes(file.stat().st_size))

    targets_df = make_df(spark, zip(TARGETS), "user_id string")
    actual_df = Recommender(matrix_df, SETTINGS).from_graph(
        make_df(spark, graph, GRAPH_SCHEMA), USERS, targets_df
    )
    expected = [
        row
        for row in brute_force.compute_predictions(ratings, graph, 2)
        if row[0] in TARGETS
    ]
    assert expected and len(prunable_files) > len(files) / 2
    assert_rows_equal(collect_tuples(actual_df), expected)
