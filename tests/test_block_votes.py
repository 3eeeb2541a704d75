"""Test that blockwise predictions for all users match brute force without shuffling individual neighbor votes."""

import pytest

from dinelens.operators import locality, predictions
from dinelens.operators.ratings import BUSINESSES, USERS
from tests import brute_force
from tests.helpers import assert_rows_equal, make_df, collect_tuples
from tests.shuffles import run_with_shuffle_metrics
from tests.test_neighbors import GRAPH_SCHEMA

AXES = pytest.mark.parametrize("axis", [USERS, BUSINESSES], ids=lambda axis: axis.name)


def predict(spark, rows, graph, axis):
    matrix = make_df(
        spark, rows, f"{axis.id} string, {axis.feature} string, stars double"
    )
    predictions_df = predictions.predict_unrated(
        make_df(spark, graph, GRAPH_SCHEMA), matrix, axis, 3, fan_out=20
    )
    return predictions_df.select(axis.id, axis.feature, "prediction", "support")


@AXES
def test_neighbor_votes_are_not_shuffled(large_spark, monkeypatch, axis):
    rows = brute_force.make_clustered_ratings()
    graph = brute_force.neighbors(rows, 20, 2)
    actual, shuffles = run_with_shuffle_metrics(
        lambda: predict(large_spark, rows, graph, axis), monkeypatch
    )
    assert_rows_equal(actual, brute_force.compute_predictions(rows, graph, 3))
    assert max(shuffle.rows for shuffle in shuffles) < 6 * len(graph)


@AXES
def test_predictions_match_brute_force_with_high_degree_neighbors_and_oversized_users(
    large_spark, monkeypatch, axis
):
    monkeypatch.setattr(predictions, "PROLIFIC", 6)
    monkeypatch.setattr(locality, "BLOCK_LOAD", 100)
    rows = brute_force.make_random_ratings(3)
    graph = brute_force.neighbors(rows, 20, 2)
    assert_rows_equal(
        collect_tuples(predict(large_spark, rows, graph, axis)),
        brute_force.compute_predictions(rows, graph, 3),
    )
