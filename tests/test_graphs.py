"""Test iterative graph algorithms with blocks small enough that no task processes the whole graph."""

import random
from collections import Counter

import numpy as np

from dinelens.operators import graphs
from dinelens.operators.propagation import recommend_by_random_walk
from tests import brute_force
from tests.helpers import RATINGS_SCHEMA, assert_rows_equal, make_df, collect_tuples


def test_connected_components_converge_on_long_paths(spark, monkeypatch):
    monkeypatch.setattr(graphs, "BLOCK_ROWS", 40)
    ids = [f"n{i:03}" for i in random.Random(2).sample(range(260), 260)]
    components = [ids[:150], sorted(ids[150:250]), ids[250:259], ids[259:]]
    edges = [
        (max(pair), min(pair)) for nodes in components for pair in zip(nodes, nodes[1:])
    ]
    actual = graphs.label_components(
        make_df(spark, zip(ids), "id string"),
        make_df(spark, edges, "high string, low string"),
    )
    assert_rows_equal(
        collect_tuples(actual),
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def test_rating_core_matches_iterative_pruning(spark, monkeypatch):
    monkeypatch.setattr(graphs, "BLOCK_ROWS", 150)
    rows = brute_force.make_random_ratings(5)
    core, previous_size = rows, 0
    while len(core) != previous_size:
        previous_size = len(core)
        user_degrees, business_degrees = (
            Counter(row[i] for row in core) for i in (0, 1)
        )
        core = [
            row
            for row in core
            if user_degrees[row[0]] >= 4 and business_degrees[row[1]] >= 5
        ]
    assert 0 < len(core) < len(rows)
    assert_rows_equal(
        collect_tuples(
            graphs.compute_rating_core(make_df(spark, rows, RATINGS_SCHEMA), 5, 4)
        ),
        core,
    )


def test_salted_random_walk_matches_dense_reference(large_spark):
    rows = brute_force.make_random_ratings(7, ids=30, features=20, hot=1)
    nodes = sorted({node for row in rows for node in row[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for user, business, stars in rows:
        adjacency[nodes.index(user), nodes.index(business)] = stars >= 4
    adjacency += adjacency.T
    restart_vector = scores = np.eye(len(nodes))[nodes.index("twin00")]
    for _ in range(5):
        scores = (
            0.85 * (scores / np.maximum(adjacency.sum(axis=1), 1)) @ adjacency
            + 0.15 * restart_vector
        )
    unrated = {row[1] for row in rows} - {row[1] for row in rows if row[0] == "twin00"}
    expected = [
        (node, score)
        for node, score in zip(nodes, scores.tolist())
        if score > 0 and node in unrated
    ]

    targets = make_df(large_spark, [("twin00",)], "user_id string")
    actual = recommend_by_random_walk(
        make_df(large_spark, rows, RATINGS_SCHEMA), targets, 99, steps=5
    )
    assert expected
    assert_rows_equal(collect_tuples(actual, "business_id", "score"), expected)
