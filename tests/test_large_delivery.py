"""Test incremental k-NN graph refresh after most vectors have changed."""

from dinelens.operators.live_graph import IncrementalKnnGraph
from dinelens.operators.ratings import USERS
from dinelens.sources.storage import materialize
from tests import brute_force
from tests.helpers import assert_rows_equal, collect_tuples
from tests.test_live_graph import edges, materialize_ratings


def test_refresh_recomputes_invalidated_neighbor_lists_once_and_updates_others_incrementally(
    spark, monkeypatch
):
    search_calls = []
    original_nearest = IncrementalKnnGraph._nearest

    def spy_nearest(graph, matrix, sources, candidates=None):
        search_calls.append({key for (key,) in collect_tuples(sources)})
        return original_nearest(graph, matrix, sources, candidates)

    graph = IncrementalKnnGraph(USERS, 2, 4)
    rows = brute_force.make_clustered_ratings(users=20)
    changed_users = {
        user
        for user, _, _ in rows
        if not user.startswith("town0") and int(user[-2:]) >= 4
    }
    updated_rows = [
        (user, business, stars % 5 + 1 if user in changed_users else stars)
        for user, business, stars in rows
    ]
    state = materialize(graph.build(materialize_ratings(spark, rows)))
    monkeypatch.setattr(IncrementalKnnGraph, "_nearest", spy_nearest)
    assert_rows_equal(
        edges(graph.refresh(state, materialize_ratings(spark, updated_rows))),
        brute_force.neighbors(updated_rows, 4, 2),
    )

    incremental_users, recomputed_users = search_calls
    invalidated_users = {
        edge[0]
        for edge in brute_force.neighbors(rows, 4, 2)
        if edge[1] in changed_users
    }
    assert (
        invalidated_users - changed_users
        and incremental_users
        == {row[0] for row in rows} - changed_users - invalidated_users
    )
    assert not any(user.startswith("town0") for user in recomputed_users)
