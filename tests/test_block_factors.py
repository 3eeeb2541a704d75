"""Test that factor matrices too large to broadcast are shuffled once per block, not once per rating."""

import pytest

from dinelens.models.least_squares import Objective, factorize
from tests import brute_force
from tests.helpers import RATINGS_SCHEMA, make_df, collect_tuples
from tests.shuffles import run_with_shuffle_metrics


def test_factors_are_not_shuffled_per_rating(spark, large_spark, monkeypatch):
    rows = brute_force.make_clustered_ratings(towns=16, users=15)
    rank = 48

    def fit(session):
        return factorize(
            make_df(session, rows, RATINGS_SCHEMA), Objective(rank, 0.3), 1, 1, 1000
        ).select("id", "factors")

    actual, shuffles = run_with_shuffle_metrics(lambda: fit(large_spark), monkeypatch)
    assert dict(actual) == {
        key: pytest.approx(factors, abs=1e-9)
        for key, factors in collect_tuples(fit(spark))
    }
    assert max(shuffle.size for shuffle in shuffles) < len(rows) * rank * 8
