"""Compare incrementally refreshed neighbor graphs with brute force, using synthetic ratings and review batches."""

import json
import random
from pathlib import Path

import pytest

from dinelens import Settings
from dinelens.operators import neighbors
from dinelens.operators.live_graph import IncrementalKnnGraph
from dinelens.operators.ratings import USERS
from dinelens.outputs import open_table
from dinelens.plans.neighbors import refresh_similar_businesses, refresh_user_neighbors
from dinelens.plans.recommendations import predict_item_based, predict_user_based
from dinelens.sources.buckets import MIN_BUCKETS, Buckets
from dinelens.sources.storage import materialize
from tests import brute_force
from tests.helpers import (
    RATINGS_SCHEMA,
    assert_rows_equal,
    make_df,
    collect_tuples,
    write_tables,
)


def materialize_ratings(spark, rows):
    return materialize(make_df(spark, rows, RATINGS_SCHEMA))


def edges(state):
    return collect_tuples(
        state.where("rank is not null"),
        "id",
        "other_id",
        "overlap",
        "similarity",
        "rank",
    )


def edited(rows):
    """Delete two ids, update the ratings of three, and insert one that sorts first in a group of ties."""
    rng = random.Random(0)
    retained = [row for row in rows if row[0] not in ("twin01", "i007")]
    updated = [
        (i, f, float(rng.randint(1, 5)) if i in ("i003", "i011", "twin02") else stars)
        for i, f, stars in retained
    ]
    return updated + [("twin", f, stars) for i, f, stars in rows if i == "twin05"]


@pytest.fixture
def searched(monkeypatch):
    """Record the source ids of each search that has no candidate filter."""
    calls = []
    original_nearest = IncrementalKnnGraph._nearest

    def nearest_spy(graph, matrix, sources=None, candidates=None):
        if candidates is None:
            calls.append(
                None if sources is None else {key for (key,) in collect_tuples(sources)}
            )
        return original_nearest(graph, matrix, sources, candidates)

    monkeypatch.setattr(IncrementalKnnGraph, "_nearest", nearest_spy)
    return calls


@pytest.mark.parametrize(
    "session, crowd", [("spark", 20), ("large_spark", neighbors.CROWD)]
)
def test_refresh_matches_full_rebuild_and_searches_few_ids(
    request, monkeypatch, searched, session, crowd
):
    monkeypatch.setattr(neighbors, "CROWD", crowd)
    spark = request.getfixturevalue(session)
    graph = IncrementalKnnGraph(USERS, 2, 4)
    rows = brute_force.make_random_ratings(3)
    refreshed = graph.refresh(
        materialize(graph.build(materialize_ratings(spark, rows))),
        materialize_ratings(spark, edited(rows)),
    )
    assert_rows_equal(edges(refreshed), brute_force.neighbors(edited(rows), 4, 2))
    assert 6 < len(searched[-1]) < len(brute_force.vectors(rows)) / 2


def test_refresh_skips_unchanged_input_and_rebuilds_when_k_changes(spark, searched):
    rows = brute_force.make_random_ratings(4, ids=30)
    matrix = materialize_ratings(spark, rows)
    state = materialize(IncrementalKnnGraph(USERS, 2, 2).build(matrix))
    assert IncrementalKnnGraph(USERS, 2, 2).refresh(
        state, matrix
    ) is state and searched == [None]
    assert_rows_equal(
        edges(IncrementalKnnGraph(USERS, 2, 5).refresh(state, matrix)),
        brute_force.neighbors(rows, 5, 2),
    )
    assert (
        IncrementalKnnGraph(USERS, 2, 2)
        .refresh(state, materialize_ratings(spark, []))
        .isEmpty()
    )


@pytest.mark.parametrize("axis", ["user", "business"])
def test_predictions_reflect_new_batch_and_read_only_required_buckets(
    spark, tmp_path, axis
):
    rows = brute_force.make_random_ratings(6, ids=45, features=20)
    output_dir = str(tmp_path / "out")
    target = "twin03"
    reviews = (
        {"user_id": u, "business_id": b, "stars": stars, "date": "2022-08-01 12:00:00"}
        for u, b, stars in rows
    )
    lines = (
        json.dumps({"review_id": f"r{i}", "text": "", **review})
        for i, review in enumerate(reviews)
    )
    (tmp_path / "delivery.json").write_text("\n".join(lines))
    data_dir = write_tables(tmp_path)
    overrides = {"min_raters": 1, "min_businesses": 1, "min_support": 1, "neighbors": 5}
    refresh_settings = Settings(
        output_dir=output_dir,
        inputs={"review_lines": str(tmp_path / "delivery.json")},
        **overrides,
    )
    if axis == "user":
        refresh = refresh_user_neighbors
        predict = predict_user_based
        keys = [target]
        expected = brute_force.compute_predictions(
            rows, brute_force.neighbors(rows, 5, 2), 1
        )
    else:
        refresh = refresh_similar_businesses
        predict = predict_item_based
        keys = [b for u, b, _ in rows if u == target]
        transposed = [(b, u, stars) for u, b, stars in rows]
        item_predictions = brute_force.compute_predictions(
            transposed, brute_force.neighbors(transposed, 5, 1), 1
        )
        expected = [(u, b, *rest) for b, u, *rest in item_predictions]
    refresh(spark, data_dir, refresh_settings)

    (table_dir,) = open_table(spark, output_dir, f"live_{axis}_neighbors").folders()
    required_buckets = Buckets(("id",), MIN_BUCKETS).touched(
        make_df(spark, zip(keys), "id string")
    )
    # Leave the first file intact: Spark infers the schema from its footer, regardless of its bucket.
    _, *part_files = sorted(Path(table_dir).glob("part-*"))
    pruned_files = [
        path
        for path in part_files
        if not any(f"_{bucket:05}." in path.name for bucket in required_buckets)
    ]
    for path in pruned_files:
        path.write_bytes(b"damaged, so that a job that opens it fails")
    serving_settings = Settings(
        matrix_table=f"{output_dir}/live_matrix",
        neighbor_table=f"{output_dir}/live_{axis}_neighbors",
        target_users=[target],
        **overrides,
    )
    actual = collect_tuples(
        predict(spark, data_dir, serving_settings),
        "user_id",
        "business_id",
        "prediction",
        "support",
    )
    assert pruned_files and actual
    assert_rows_equal(actual, [row for row in expected if row[0] == target])
