"""Test neighbor search and predictions, with thresholds lowered so that small matrices trigger skew handling."""

import random
from collections import Counter

import numpy as np
import pytest

from dinelens import Settings
from dinelens.operators import neighbors, predictions, search, similarity
from dinelens.operators.neighbors import NeighborSearch
from dinelens.operators.ratings import (
    USERS,
    latest_ratings,
    rating_matrix,
    build_rating_vector_blocks,
)
from dinelens.operators.recommender import Recommender
from dinelens.plans import recommendations
from dinelens.sources.storage import materialize
from tests import brute_force
from tests.helpers import RATINGS_SCHEMA, assert_rows_equal, make_df, collect_tuples

GRAPH_SCHEMA = (
    "id string, other_id string, overlap bigint, similarity double, rank bigint"
)


@pytest.fixture
def crowds(monkeypatch):
    monkeypatch.setattr(neighbors, "CROWD", 20)
    monkeypatch.setattr(search, "TILE", 6)
    monkeypatch.setattr(search, "SPAN", 2)
    monkeypatch.setattr(search, "CHUNK", 50)


def test_worked_example(spark):
    ratings_by_user = {
        "1": {"10": 5, "20": 3, "30": 1},
        "2": {"10": 5, "20": 3, "30": 1, "40": 3},
        "3": {"10": 4, "30": 2, "40": 5, "50": 1},
        "4": {"10": 5, "20": 2, "40": 4, "50": 1},
        "5": {"10": 1, "20": 3, "30": 5, "40": 3},
        "6": {"10": 4, "20": 4, "30": 4},
        "7": {"10": 5, "40": 1, "50": 3},
        "8": {"10": 2, "20": 2, "60": 5},
    }
    rows = [
        (u, b, s, "2020-01-02")
        for u, ratings in ratings_by_user.items()
        for b, s in ratings.items()
    ]
    superseded = [("1", "30", 5, "2020-01-01"), ("2", "40", 2, "2020-01-02")]
    reviews = make_df(spark, rows + superseded, f"{RATINGS_SCHEMA}, review_date string")
    matrix = rating_matrix(latest_ratings(reviews).drop("review_date"), 2, 3)
    recommender = Recommender(matrix, Settings())
    targets = make_df(spark, [("1",)], "user_id string")

    assert matrix.count() == 25
    assert_rows_equal(
        collect_tuples(
            recommender.comparable_users(targets), "other_id", "similarity", "rank"
        ),
        [
            ("2", 1.0, 1),
            ("3", 0.447214, 2),
            ("4", 0.447214, 3),
            ("5", -1.0, None),
            ("6", None, None),
        ],
        tolerance=1e-6,
    )
    assert_rows_equal(
        collect_tuples(recommender.user_based(targets)),
        [("1", "40", 3.708204, 3)],
        1e-6,
    )
    assert_rows_equal(
        collect_tuples(recommender.item_based(targets)),
        [("1", "50", 3.197617, 3)],
        1e-6,
    )


@pytest.mark.parametrize(
    "hot, min_overlap, max_hubs",
    [(1, 2, 16), (1, 1, 16), (3, 2, 16), (5, 1, 2), (4, 3, 16)],
)
def test_neighbors_are_exact_with_hot_keys(
    spark, crowds, monkeypatch, hot, min_overlap, max_hubs
):
    monkeypatch.setattr(neighbors, "MAX_HUBS", max_hubs)
    rows = brute_force.make_random_ratings(hot, hot=hot)
    actual = NeighborSearch(
        make_df(spark, rows, RATINGS_SCHEMA), USERS, min_overlap
    ).nearest(4)
    assert_rows_equal(
        collect_tuples(actual), brute_force.neighbors(rows, 4, min_overlap)
    )


def test_hubs_beyond_max_width_fall_back_to_join(spark, crowds, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_HUBS", 2)
    monkeypatch.setattr(neighbors, "MAX_WIDTH", 3)
    rows = brute_force.make_random_ratings(7, hot=6)
    actual = NeighborSearch(make_df(spark, rows, RATINGS_SCHEMA), USERS, 2).nearest(4)
    assert_rows_equal(collect_tuples(actual), brute_force.neighbors(rows, 4, 2))


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_only_users_overlapping_targets_are_mean_centered(
    request, monkeypatch, session
):
    spark = request.getfixturevalue(session)
    original_profiles = similarity.profiles
    profiled_ids = set()

    def profiles_spy(entries, *keys):
        profiled_ids.update(key for (key,) in collect_tuples(entries, "id"))
        return original_profiles(entries, *keys)

    monkeypatch.setattr(similarity, "profiles", profiles_spy)
    rows = brute_force.make_random_ratings(5, hot=1)
    targets = ["i001", "i002", "i003", "i004"]
    sources = make_df(spark, zip([*targets, "unknown", None]), "id string")
    actual = NeighborSearch(
        make_df(spark, rows, RATINGS_SCHEMA), USERS, 2, sources
    ).nearest(4)
    assert_rows_equal(
        collect_tuples(actual), brute_force.neighbors(rows, 4, 2, sources=targets)
    )

    vectors = brute_force.vectors(rows)
    target_features = {feature for target in targets for feature in vectors[target]}
    assert profiled_ids == {
        key
        for key, vector in vectors.items()
        if len(target_features & vector.keys()) >= 2
    }
    assert 0 < len(profiled_ids) < len(vectors) / 3


@pytest.mark.parametrize(
    "job", [recommendations.recommend_user_based, recommendations.recommend_item_based]
)
def test_small_target_set_triggers_no_count_jobs(
    large_spark, test_data, monkeypatch, job
):
    def fail_on_action(*args):
        raise AssertionError("a job was started to count")

    for action in ("collect", "count"):
        monkeypatch.setattr(type(large_spark.range(0)), action, fail_on_action)
    assert collect_tuples(job(large_spark, str(test_data / "sf0.01")))


@pytest.mark.parametrize("side", ["sources", "candidates"])
def test_filters_sources_or_candidates_by_large_id_list(spark, crowds, side):
    rows = brute_force.make_random_ratings(8, hot=2)
    selected_ids = sorted({row[0] for row in rows})[::2]
    filter_kwargs = {
        side: make_df(spark, [(key,) for key in selected_ids * 2], "id string")
    }
    actual = NeighborSearch(
        make_df(spark, rows, RATINGS_SCHEMA), USERS, 1, **filter_kwargs
    ).nearest(3)
    assert_rows_equal(
        collect_tuples(actual),
        brute_force.neighbors(rows, 3, 1, **{side: selected_ids}),
    )


def test_feature_split_joins_mildly_skewed_keys_and_isolates_hubs(
    spark, crowds, monkeypatch
):
    monkeypatch.setattr(neighbors, "CROWD", 8)
    rows = brute_force.make_random_ratings(2, hot=1)
    feature_counts = Counter(feature for _, feature, _ in rows)
    threshold, num_hubs, _ = neighbors._plan_feature_split(
        make_df(spark, feature_counts.items(), "feature string, count bigint")
    )
    assert (threshold, num_hubs) == (16, 1)
    actual = NeighborSearch(make_df(spark, rows, RATINGS_SCHEMA), USERS, 2).nearest(4)
    assert_rows_equal(collect_tuples(actual), brute_force.neighbors(rows, 4, 2))


def test_neighbors_are_exact_without_broadcast_joins(large_spark, crowds):
    rows = brute_force.make_random_ratings(2, hot=1)
    actual = NeighborSearch(
        make_df(large_spark, rows, RATINGS_SCHEMA), USERS, 2
    ).nearest(4)
    assert_rows_equal(collect_tuples(actual), brute_force.neighbors(rows, 4, 2))


def test_hot_key_is_not_self_joined(spark):
    """A self-join on the business that every user rated would produce ten billion rows."""
    matrix = spark.range(100_000).selectExpr(
        "id as user_id", "stack(2, -1L, 5d, id div 2, 1d) as (business_id, stars)"
    )
    actual = NeighborSearch(matrix, USERS, 2).nearest(50)
    assert collect_tuples(
        actual.selectExpr("count(*)", "count_if(id div 2 = other_id div 2)")
    ) == [(100_000, 100_000)]


def test_approximate_search_is_near_optimal_with_exact_similarities(spark, crowds):
    rows = brute_force.make_random_ratings(4)
    actual = collect_tuples(
        NeighborSearch(make_df(spark, rows, RATINGS_SCHEMA), USERS, 2).nearest(
            4, exhaustive=False
        )
    )
    ground_truth = brute_force.compute_similarities(rows, 2)
    assert all(row[3] == pytest.approx(ground_truth[row[:2]][1]) for row in actual)
    assert sum(row[3] for row in actual) >= 0.9 * sum(
        row[3] for row in brute_force.neighbors(rows, 4, 2)
    )


def make_high_overlap_ratings(num_users):
    """Generate ratings where each user rates 13 of 20 popular businesses, plus one shared by up to four users."""
    rng = random.Random(num_users)
    pairs = (
        (user, business)
        for user in range(num_users)
        for business in [*rng.sample(range(20), 13), 100 + user // 4]
    )
    return [
        (f"u{user:04}", f"b{business}", float(rng.randint(1, 5)))
        for user, business in pairs
    ]


def brute_force_neighbors(rows, k):
    """Return all pairwise cosine similarities and each user's top-k neighbor rows.

    Uses a single matrix product and assumes that all users overlap.
    """
    (users, user_idx), (_, business_idx) = (
        np.unique([row[i] for row in rows], return_inverse=True) for i in (0, 1)
    )
    stars = np.zeros((len(users), business_idx.max() + 1))
    stars[user_idx, business_idx] = [row[2] for row in rows]
    centered = (14 * stars - stars.sum(axis=1, keepdims=True)) * (stars > 0)
    gram = centered @ centered.T
    cosines = (gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))).round(
        12
    ) - 2 * np.eye(len(users))
    top_k = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
    return cosines, [
        (f"u{a:04}", f"u{b:04}", cosines[a, b].item())
        for a in range(len(users))
        for b in top_k[a]
    ]


def test_many_hubs_per_user_shuffle_few_pairs_and_approximate_search_scores_fewer(
    spark, costs, monkeypatch
):
    monkeypatch.setattr(neighbors, "CROWD", 50)
    monkeypatch.setattr(search, "TILE", 64)
    original_scan = search.scan_tiles
    original_multiply = neighbors._multiply
    pair_counts = []

    def record_pair_counts(func):
        def wrapper(*args):
            pairs = materialize(func(*args))
            pair_counts.append(pairs.count())
            return pairs

        return wrapper

    monkeypatch.setattr(search, "scan_tiles", record_pair_counts(original_scan))
    monkeypatch.setattr(neighbors, "scan_tiles", record_pair_counts(original_scan))
    monkeypatch.setattr(neighbors, "_multiply", record_pair_counts(original_multiply))
    monkeypatch.setattr(neighbors, "PROBES", 60)

    def run_search(num_users, exhaustive):
        pair_counts.clear()
        costs.scored.value = 0
        graph = NeighborSearch(
            make_df(spark, make_high_overlap_ratings(num_users), RATINGS_SCHEMA),
            USERS,
            2,
        ).nearest(10, exhaustive)
        return (
            collect_tuples(graph, "id", "other_id", "similarity"),
            sum(pair_counts),
            costs.scored.value,
        )

    (_, half_size_shuffled, _), (exact, exact_shuffled, exact_scored) = run_search(
        600, True
    ), run_search(1200, True)
    cosines, expected = brute_force_neighbors(make_high_overlap_ratings(1200), 10)
    assert_rows_equal(exact, expected)
    assert exact_shuffled < 2.5 * half_size_shuffled and exact_shuffled < 50 * 1200
    assert exact_scored <= 1200**2

    approximate, approximate_shuffled, approximate_scored = run_search(1200, False)
    assert all(
        score == pytest.approx(cosines[int(a[1:]), int(b[1:])])
        for a, b, score in approximate
    )
    assert sum(row[2] for row in approximate) >= 0.9 * sum(row[2] for row in exact)
    assert len({row[0] for row in approximate}) >= 0.95 * 1200
    assert approximate_scored < exact_scored / 3 and approximate_shuffled < 50 * 1200


def test_estimated_similarities_are_within_tolerance(spark):
    rng = random.Random(1)
    latent_scores = [rng.random() for _ in range(3000)]
    rows = [
        (
            f"i{i:02}",
            f"f{f}",
            float(round(1 + i / 6 * latent_scores[f] + 2 * rng.random())),
        )
        for i in range(14)
        for f in rng.sample(range(3000), 2200)
    ]
    pairs = NeighborSearch(make_df(spark, rows, RATINGS_SCHEMA), USERS, 1).above(
        0.1, 2e-4
    )
    actual = {
        (a, b): (overlap, similarity)
        for a, b, overlap, similarity in collect_tuples(pairs)
    }
    ground_truth = brute_force.compute_similarities(rows, 1)
    required_pairs = {
        pair
        for pair, (_, score) in ground_truth.items()
        if score >= 0.15 and pair[0] < pair[1]
    }
    assert required_pairs and required_pairs <= actual.keys()
    assert all(
        abs(score - ground_truth[pair][1]) < 0.05 for pair, (_, score) in actual.items()
    )
    assert all(
        sampled_overlap < ground_truth[pair][0]
        for pair, (sampled_overlap, _) in actual.items()
    )


def test_threshold_search_includes_pairs_sharing_only_hubs(spark, crowds):
    rows = brute_force.make_random_ratings(6, hot=2)
    actual = NeighborSearch(make_df(spark, rows, RATINGS_SCHEMA), USERS, 1).above(
        0.3, 1e-9
    )
    ground_truth = brute_force.compute_similarities(rows, 1)
    expected = [
        (a, b, score)
        for (a, b), (_, score) in ground_truth.items()
        if a < b and score >= 0.3
    ]
    assert_rows_equal(collect_tuples(actual, "id", "other_id", "similarity"), expected)


@pytest.mark.parametrize("prolific, min_support", [(30, 3), (4, 3), (4, 2), (4, 1)])
def test_predictions_are_exact_with_high_degree_neighbors(
    spark, monkeypatch, prolific, min_support
):
    monkeypatch.setattr(predictions, "PROLIFIC", prolific)
    rows = brute_force.make_random_ratings(3)
    graph = brute_force.neighbors(rows, 60, 2)
    actual = predictions.predict_unrated(
        make_df(spark, graph, GRAPH_SCHEMA),
        make_df(spark, rows, RATINGS_SCHEMA),
        USERS,
        min_support,
    )
    assert_rows_equal(
        collect_tuples(actual),
        brute_force.compute_predictions(rows, graph, min_support),
    )


def test_vector_blocks_reconstruct_rating_matrix(spark):
    rows = brute_force.make_random_ratings(1)
    blocks = build_rating_vector_blocks(
        make_df(spark, rows, RATINGS_SCHEMA), block_size=10
    )
    entries_by_axis = {"user": [], "business": []}
    for axis, key, other_ids, stars in collect_tuples(
        blocks, "axis", "id", "other_ids", "stars"
    ):
        assert len(other_ids) <= 25
        entries_by_axis[axis] += [(key, *entry) for entry in zip(other_ids, stars)]
    assert_rows_equal(entries_by_axis["user"], rows)
    assert_rows_equal(
        entries_by_axis["business"], [(b, u, stars) for u, b, stars in rows]
    )
