"""Correlations, p-values and resampling, checked against known values and exhaustive enumeration."""

import itertools
import math

import numpy as np
import pytest

from dinelens.operators import products
from dinelens.operators.correlation import with_p_values
from dinelens.operators.lexicon import Lexicon
from dinelens.operators.resampling import (
    compute_bootstrap_intervals,
    run_permutation_tests,
)
from dinelens.operators.screens import (
    compute_leave_one_out_influence,
    run_pearson_screen,
)
from tests.helpers import assert_rows_equal, make_df, make_lexicon_df, collect_tuples

USAGE = [0.31, 0.52, 0.48, 0.77, 0.9, 0.52]
SCORES = {
    "up": [0.1, 0.3, 0.2, 0.5, 0.9, 0.25],
    "noise": [0.5, 0.1, 0.9, 0.0, 0.6, 0.3],
    "rare": [0, 0, 0, 0.4, 0, 0],
    "flat": [0.2] * 6,
}


def make_samples_and_lexicon(spark, scores, bed_usage):
    rows = [(str(i), None, 1.0, y) for i, y in enumerate(bed_usage)]
    rows += [
        (str(i), term, x, bed_usage[i])
        for term, xs in scores.items()
        for i, x in enumerate(xs)
        if x
    ]
    schema = "zip_code string, term string, score double, bed_usage double"
    return make_df(spark, rows, schema), Lexicon(make_lexicon_df(spark, scores))


def row_correlations(x, y):
    x, y = np.broadcast_arrays(x, y)
    has_variance = (np.ptp(x, axis=1) > 0) & (np.ptp(y, axis=1) > 0)
    x, y = (
        v[has_variance] - v[has_variance].mean(axis=1, keepdims=True) for v in (x, y)
    )
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def test_pearson_screen_matches_known_values(spark):
    scores = {
        "up": [0.2, 0.1, 0.4, 0.3, 0.5],
        "down": [0.5, 0.4, 0.3, 0.1, 0.2],
        "line": [0.2, 0.4, 0.6, 0.8, 1.0],
        "rare": [0, 0, 0.3, 0.1, 0.2],
        "flat": [0, 0, 0, 0, 0],
    }
    expected = [
        ("up", 5, 0.8, 2.309401, 0.104088, 0.520440),
        ("down", 5, -0.9, -3.576237, 0.037386, 0.186930),
        ("line", 5, 1.0, None, 0.0, 0.0),
        ("rare", 5, 0.606339, 1.320676, 0.278319, 1.0),
        ("flat", 5, None, None, None, None),
    ]
    actual_df = run_pearson_screen(
        *make_samples_and_lexicon(spark, scores, [0.1, 0.2, 0.3, 0.4, 0.5])
    )
    assert_rows_equal(collect_tuples(actual_df), expected, tolerance=1e-6)


def test_p_values_for_extreme_inputs(spark):
    cases = {
        (3, 0.5): pytest.approx(1 - 2 / math.pi * math.asin(0.5)),
        (4, -0.999999): pytest.approx(1e-6, rel=1e-6),
        (10**6, 1e-9): pytest.approx(math.erfc(1e-6 / math.sqrt(2)), abs=1e-10),
        (10**10, 2e-5): pytest.approx(math.erfc(2 / math.sqrt(2)), rel=1e-5),
        (10**6, 0.5): 0.0,
        (9, 0.0): 1.0,
        (2, 1.0): None,
    }
    p_values_df = with_p_values(make_df(spark, cases, "n bigint, r double"))
    assert {
        (n, r): p for n, r, p in collect_tuples(p_values_df, "n", "r", "p")
    } == cases


def test_leave_one_out_when_one_zip_dominates_variance(spark):
    scores = [1.0, 1e-9, 0, 3e-9, 4e-9, 0]
    actual_df = compute_leave_one_out_influence(
        *make_samples_and_lexicon(spark, {"term": scores}, USAGE)
    )
    expected = np.corrcoef(scores[1:], USAGE[1:])[0, 1].item()
    assert_rows_equal(
        collect_tuples(actual_df, "zip_code", "r_without"), [("0", expected)]
    )


def test_permutation_p_values_approximate_exact_test(spark, monkeypatch):
    samples_df, lexicon = make_samples_and_lexicon(spark, SCORES, USAGE)
    actual = collect_tuples(run_permutation_tests(samples_df, lexicon, 2000, seed=1))
    permutations = np.array(list(itertools.permutations(USAGE)))
    abs_correlations = {
        term: abs(row_correlations([SCORES[term]], permutations)) for term, *_ in actual
    }
    max_abs_correlations = np.max(list(abs_correlations.values()), axis=0)

    assert abs_correlations.keys() == {"up", "noise", "rare"}
    for term, r, p, p_family in actual:
        for estimated_p, null_distribution in (
            (p, abs_correlations[term]),
            (p_family, max_abs_correlations),
        ):
            exact_p = np.mean(null_distribution >= abs(r) - 1e-11)
            assert (
                abs(estimated_p - exact_p)
                <= 4 * math.sqrt(exact_p * (1 - exact_p) / 2000) + 0.001
            )

    monkeypatch.setattr(products, "BLOCK_UNITS", 2)
    assert_rows_equal(
        collect_tuples(
            run_permutation_tests(samples_df.repartition(3), lexicon, 2000, seed=1)
        ),
        actual,
    )


def test_bootstrap_intervals_approximate_exhaustive_resampling(spark):
    intervals = collect_tuples(
        compute_bootstrap_intervals(
            *make_samples_and_lexicon(spark, SCORES, USAGE), 2000, seed=1
        )
    )
    resample_indices = np.array(list(itertools.product(range(6), repeat=6)))
    assert len(intervals) == 3
    for term, _, low, high in intervals:
        correlations = row_correlations(
            np.array(SCORES[term])[resample_indices], np.array(USAGE)[resample_indices]
        )
        quantiles = np.quantile(correlations, [0.01, 0.04, 0.96, 0.99])
        assert quantiles[0] - 1e-9 <= low <= quantiles[1] + 1e-9
        assert quantiles[2] - 1e-9 <= high <= quantiles[3] + 1e-9
