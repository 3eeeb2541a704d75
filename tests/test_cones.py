"""Test cone-based inner product search for correctness, pruning and query replication."""

import numpy as np
import pyarrow as pa

from dinelens.functions import cone_scan
from dinelens.operators import cones, search
from dinelens.sources.storage import materialize
from tests.helpers import assert_rows_equal, collect_tuples
from tests.shuffles import run_with_shuffle_metrics


def matches(spark, users, items, k_per_user):
    queries = pa.table(
        {"id": range(len(users)), "weights": list(users), "depth": k_per_user}
    )
    candidates = pa.table({"other_id": range(len(items)), "weights": list(items)})
    return cones.find_top_dense_matches(
        spark.createDataFrame(queries), materialize(spark.createDataFrame(candidates))
    )


def brute_force_matches(users, items, k_per_user):
    scores = (users @ items.T).round(12)
    rankings = np.argsort(-scores, axis=1, kind="stable").tolist()
    return [
        (user, item, scores[user, item].item())
        for user, row in enumerate(rankings)
        for item in row[: k_per_user[user]]
    ]


def test_queries_are_not_replicated_to_every_unpruned_cone(spark, monkeypatch):
    monkeypatch.setattr(cones, "CONE_SIZE", 8)
    rng = np.random.default_rng(2)
    users = rng.integers(-4, 5, (2000, 24)) / 4
    items = rng.integers(-4, 5, (240, 24)) / 4
    users[0], items[200:] = 0, items[0]
    k_per_user = [3, 50, 1000, *[2] * 1997]
    actual, shuffles = run_with_shuffle_metrics(
        lambda: matches(spark, users, items, k_per_user), monkeypatch
    )
    assert_rows_equal(actual, brute_force_matches(users, items, k_per_user))
    assert (
        max(shuffle.rows for shuffle in shuffles)
        < 3 * 2000 + 240 * spark.sparkContext.defaultParallelism
    )


def test_two_pass_search_prunes_most_pairs(spark, costs, monkeypatch):
    monkeypatch.setattr(cones, "CONE_SIZE", 40)
    monkeypatch.setattr(search, "TILE", 32)
    rng = np.random.default_rng(1)
    original_dense_products = cone_scan.dense_products
    scored_pairs = costs.scored
    centroids = rng.normal(size=(12, 8))
    users, items = (
        centroids[np.arange(n) % 12] * rng.uniform(0.5, 2, (n, 1))
        + rng.normal(0, 0.2, (n, 8))
        for n in (200, 800)
    )
    users[0] = 0

    def spy_dense_products(queries, candidates):
        scored_pairs.add(len(queries) * len(candidates))
        return original_dense_products(queries, candidates)

    monkeypatch.setattr(cone_scan, "dense_products", spy_dense_products)
    assert_rows_equal(
        collect_tuples(matches(spark, users, items, [5] * 200)),
        brute_force_matches(users, items, [5] * 200),
    )
    assert 2 * 5 * 200 < scored_pairs.value < 0.35 * 200 * 800
