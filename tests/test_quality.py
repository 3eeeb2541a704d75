"""Accuracy guarantees of the model-based and approximate jobs, measured on the largest sample tables."""

import pytest

from dinelens.cli import jobs
from dinelens.plans import neighbors_sql
from dinelens.plans.common_sql import (
    BED_USAGE,
    MATRIX,
    MENTIONS,
    HOLDOUT_SPLIT,
    WORD_CHAR,
    collaborative_filtering_ctes,
    query,
)
from tests.helpers import run_sql


@pytest.fixture
def measure(spark, test_data):
    """Run a job, expose its output as ``result``, and return the single row of a metrics query."""

    def compute_metrics(job_name, *sql_parts, scale_factor="sf0.1"):
        input_dir = str(test_data / scale_factor)
        result = jobs()[job_name](spark, input_dir).toArrow()
        return tuple(
            run_sql(input_dir, query(*sql_parts), result=result).to_pylist()[0].values()
        )

    return compute_metrics


def test_rating_model_beats_business_mean_baseline(measure):
    prediction_count, mse, baseline_mse = measure(
        "factor_model_ratings",
        MATRIX,
        HOLDOUT_SPLIT,
        """select count(prediction), avg((prediction - stars) ^ 2),
            avg((coalesce(mean, (select avg(stars) from training)) - stars) ^ 2)
        from result
        left join (select business_id, avg(stars) as mean from training group by all) using (business_id)""",
    )
    assert prediction_count > 2000 and mse < baseline_mse


def test_visit_model_beats_popularity_baseline(measure):
    hits, baseline_hits = measure(
        "factor_model_top_ten",
        MATRIX,
        HOLDOUT_SPLIT,
        """popular as (
            from (from (select user_id from held_out), (select business_id, count(*) as n from training group by all))
            anti join training using (user_id, business_id)
            qualify row_number() over (partition by user_id order by n desc, business_id) <= 10)""",
        """select (select count(*) from result join held_out using (user_id, business_id)) as hits,
            (select count(*) from popular join held_out using (user_id, business_id)) as baseline""",
    )
    assert hits > baseline_hits > 0


def test_text_model_beats_mean_baseline_by_20_percent(measure):
    row_count, rmse, baseline_rmse = measure(
        "stars_from_text",
        "select count(stars), sqrt(avg((prediction - stars) ^ 2)), stddev_pop(stars) from result",
    )
    assert row_count > 1000 and rmse < 0.8 * baseline_rmse


def test_approx_user_neighbors_are_close_to_exact(measure):
    similarity_ratio, user_coverage = measure(
        "approx_user_neighbors",
        f"exact as ({neighbors_sql.ALL_USER_NEIGHBORS})",
        """select sum(similarity) / (select sum(similarity) from exact) as similarity,
            count(distinct user_id) / (select count(distinct user_id) from exact) as served from result""",
        scale_factor="sf0.01",
    )
    assert 0.9 <= similarity_ratio < 1.000001 and user_coverage >= 0.95


def test_approx_similar_businesses_have_high_recall_and_low_error(measure):
    recall, fraction_within_tolerance = measure(
        "approx_similar_businesses",
        MATRIX,
        collaborative_filtering_ctes("business"),
        """select avg((r.similarity is not null)::int) filter (c.similarity >= 0.15) as found,
            avg((abs(r.similarity - c.similarity) <= 0.05)::int) as near
        from business_cosines c left join result r on (id, other_id) = (business_a, business_b) where id < other_id""",
    )
    assert recall >= 0.95 and fraction_within_tolerance >= 0.95


def test_approx_reviewer_counts_are_within_5_percent(measure):
    (fraction_within_tolerance,) = measure(
        "approx_term_reviewers",
        MENTIONS,
        """select avg(coalesce(abs(reviewers - exact) <= greatest(1, exact / 20), false)::int) from result
        full join (select zip_code, term, count(distinct user_id) as exact from mentions group by all)
        using (zip_code, term)""",
        scale_factor="sf0.01",
    )
    assert fraction_within_tolerance >= 0.99


def test_all_frequent_words_are_found_with_counts_within_tolerance(measure):
    frequent_count, matched_count = measure(
        "approx_frequent_words",
        f"""counts as (
            select word, count(*) as exact, sum(count(*)) over () as total
            from (select unnest(regexp_extract_all(lower(text), '{WORD_CHAR}+')) as word from reviews)
            group by word)""",
        """select count(*) as frequent, count(*) filter (abs(occurrences - exact) <= total / 20000) as listed
        from counts left join result using (word) where exact >= total / 10000""",
        scale_factor="sf0.01",
    )
    assert frequent_count == matched_count > 0


def test_weekly_median_rank_error_is_within_1_percent(measure):
    max_fraction_below, min_fraction_at_or_below = measure(
        "approx_bed_usage_quantiles",
        BED_USAGE,
        """select max(below), min(up_to) from (
            select avg((ratio < p50)::int) as below, avg((ratio <= p50)::int) as up_to
            from result join usable using (collection_week) group by collection_week)""",
    )
    assert max_fraction_below <= 0.51 and min_fraction_at_or_below >= 0.49
