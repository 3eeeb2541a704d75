"""Test the rating k-core when pruning cascades along a chain of users and businesses."""

from dinelens.operators import graphs
from tests.helpers import RATINGS_SCHEMA, assert_rows_equal, make_df
from tests.shuffles import run_with_shuffle_metrics


def test_cascading_pruning_shuffles_full_ratings_only_once(spark, monkeypatch):
    core = [
        (f"u{user}", f"b{business}", 3.0)
        for user in range(100)
        for business in range(100)
    ]
    chain = [(f"link{i}", f"place{i + step}", 1.0) for i in range(8) for step in (0, 1)]
    ratings = make_df(spark, [*core, *chain, ("u0", "place8", 2.0)], RATINGS_SCHEMA)
    actual, shuffles = run_with_shuffle_metrics(
        lambda: graphs.compute_rating_core(ratings, 2, 2), monkeypatch
    )
    assert_rows_equal(actual, core)
    assert sum(shuffle.rows >= len(core) for shuffle in shuffles) == 1
