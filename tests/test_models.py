"""Test models against dense reference solutions and on held-out synthetic data with a known structure."""

import random

import numpy as np
import pytest

from dinelens.models import (
    biases,
    clusters,
    dirichlet,
    factors,
    meanings,
    regression,
    stars,
    topics,
)
from dinelens.models.least_squares import Objective, factorize
from dinelens.operators import cones, search
from dinelens.operators.corpus import Corpus
from dinelens.operators.evaluation import hold_out_latest, compute_prediction_errors
from dinelens.operators.hospitals import compute_weekly_quantiles
from dinelens.operators.lexicon import Lexicon
from dinelens.sources.storage import materialize
from dinelens.sources.tables import Table
from tests import brute_force
from tests.helpers import (
    RATINGS_SCHEMA,
    assert_rows_equal,
    make_df,
    make_lexicon_df,
    collect_tuples,
)
from tests.test_statistics import SCORES, USAGE, make_samples_and_lexicon


def save_and_reload(model, folder):
    Table(model.sparkSession, str(folder)).replace(model)
    return Table(model.sparkSession, str(folder)).read()


def test_biases_match_closed_form_solution(spark):
    rows = brute_force.make_random_ratings(9)
    ids = sorted({key for row in rows for key in row[:2]})
    design = np.array([[key in row[:2] for key in ids] for row in rows], dtype=float)
    ratings = np.array([row[2] for row in rows])
    expected = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(ids)), design.T @ (ratings - ratings.mean())
    )
    fitted = biases.fit_biases(make_df(spark, rows, RATINGS_SCHEMA))
    assert_rows_equal(
        collect_tuples(fitted, "id", "baseline"),
        zip(ids, (expected + ratings.mean()).tolist()),
    )


def test_sliced_factor_model_beats_business_mean_baseline(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(factors, "MAX_RATINGS_PER_SLICE", 40)
    rng = random.Random(3)
    rows = [
        (f"u{u}", f"b{b}", 1.0 + u % 3 // 2 + 3 * (u % 2 == b % 2), str(rng.random()))
        for u in range(150)
        for b in rng.sample(range(30), 15)
    ]
    training, held_out = hold_out_latest(
        make_df(spark, rows, f"{RATINGS_SCHEMA}, review_date string")
    )
    model = save_and_reload(factors.fit_rating_model(training, seed=1), tmp_path)
    eval_df = held_out.union(make_df(spark, [("new", "new", 3.0)], RATINGS_SCHEMA))
    scored = factors.with_business_mean(
        factors.predict_ratings(model, eval_df), training
    )
    rmse = dict(
        collect_tuples(
            compute_prediction_errors(scored, ["prediction", "baseline"]),
            "method",
            "rmse",
        )
    )
    assert rmse["prediction"] < 0.5 * rmse["baseline"]
    assert all(
        1 <= prediction <= 5 for (prediction,) in collect_tuples(scored, "prediction")
    )


def test_visit_recommendations_are_exact_top_k_and_recall_held_out_visits(
    spark, tmp_path
):
    rng = random.Random(4)
    rows = [
        (f"u{u}", f"town{u % 6}-{b}", 3.0, str(rng.random()))
        for u in range(240)
        for b in rng.sample(range(10), 7)
    ]
    training, held_out = hold_out_latest(
        make_df(spark, rows, f"{RATINGS_SCHEMA}, review_date string")
    )
    model = save_and_reload(factors.fit_visit_model(training, seed=1, rank=6), tmp_path)
    recommended = collect_tuples(
        factors.recommend_visits(model, training, 4), "user_id", "business_id"
    )

    factors_by_id = dict(collect_tuples(model, "id", "factors"))
    visits_by_user = brute_force.vectors(collect_tuples(training))
    businesses = {row[1] for row in rows}
    expected = [
        (user, business)
        for user, visited in visits_by_user.items()
        for business in sorted(
            businesses - visited.keys(),
            key=lambda b: -np.dot(factors_by_id[user], factors_by_id[b]),
        )[:4]
    ]
    assert_rows_equal(recommended, expected)
    assert (
        len(set(recommended) & set(collect_tuples(held_out, "user_id", "business_id")))
        > 0.9 * 240
    )


def test_slicing_hot_business_preserves_recommendations_and_scores(spark, monkeypatch):
    rng = random.Random(5)
    rows = [
        (f"u{u}", f"town{u % 4}-{b}", 3.0)
        for u in range(160)
        for b in rng.sample(range(8), 6)
    ]
    training = make_df(
        spark, rows + [(f"u{u}", "hot", 3.0) for u in range(40, 160)], RATINGS_SCHEMA
    )

    def fit_and_recommend():
        recommended = factors.recommend_visits(
            factors.fit_visit_model(training, seed=1, rank=4, iterations=10),
            training,
            3,
        )
        return {
            (user, business): score
            for user, _, business, score in collect_tuples(recommended)
            if int(user[1:]) < 40
        }

    unsliced_scores = fit_and_recommend()
    monkeypatch.setattr(factors, "MAX_RATINGS_PER_SLICE", 40)
    assert fit_and_recommend() == pytest.approx(unsliced_scores, abs=1e-9)
    assert sum(business == "hot" for _, business in unsliced_scores) == 40


@pytest.mark.parametrize("confidence", [None, 10.0])
def test_als_half_steps_solve_normal_equations_including_sliced_ids(
    large_spark, confidence
):
    rows = brute_force.make_random_ratings(9)
    objective = Objective(3, 0.3, confidence)
    step1_factors, step2_factors = (
        dict(
            collect_tuples(
                factorize(
                    make_df(large_spark, rows, RATINGS_SCHEMA),
                    objective,
                    steps,
                    1,
                    slice_size=15,
                ),
                "id",
                "factors",
            )
        )
        for steps in (1, 2)
    )
    by_user = brute_force.vectors(rows)
    by_business = brute_force.vectors((b, u, rating) for u, b, rating in rows)
    for solved_side, fixed_side, fixed_factors in (
        (by_business, by_user, step1_factors),
        (by_user, by_business, step2_factors),
    ):
        design = np.array([fixed_factors[other_id] for other_id in fixed_side])
        for key, vector in solved_side.items():
            is_rated, rating = np.array(
                [
                    (other_id in vector, vector.get(other_id, 0))
                    for other_id in fixed_side
                ],
                float,
            ).T
            weights, target = (
                (is_rated, rating)
                if confidence is None
                else (1 + confidence * is_rated, is_rated)
            )
            lhs = design.T * weights @ design + 0.3 * len(vector) * np.eye(3)
            assert step2_factors[key] == pytest.approx(
                np.linalg.solve(lhs, design.T * weights @ target), abs=1e-9
            )


def test_large_catalog_search_is_exact_and_prunes_most_pairs(spark, monkeypatch):
    monkeypatch.setattr(cones, "CONE_SIZE", 40)
    monkeypatch.setattr(search, "TILE", 32)
    rng = np.random.default_rng(1)
    original_scan = search.scan_tiles
    pair_counts = []
    centroids = rng.normal(size=(12, 8))
    user_factors, item_factors = (
        centroids[np.arange(n) % 12] * rng.uniform(0.5, 2, (n, 1))
        + rng.normal(0, 0.2, (n, 8))
        for n in (200, 800)
    )
    user_factors[0] = 0

    def scan_spy(probes, tiles, min_overlap):
        pair_counts.append(
            probes.select("shelf").join(tiles.select("shelf"), "shelf").count()
        )
        return original_scan(probes, tiles, min_overlap)

    monkeypatch.setattr(search, "scan_tiles", scan_spy)
    queries = spark.createDataFrame(
        [(i, row, 5) for i, row in enumerate(user_factors.tolist())],
        "id long, weights array<double>, depth long",
    )
    candidates = spark.createDataFrame(
        list(enumerate(item_factors.tolist())), "other_id long, weights array<double>"
    )
    top_k = np.argsort(-user_factors @ item_factors.T, axis=1, kind="stable")[:, :5]
    actual = cones.find_top_dense_matches(queries, materialize(candidates))
    assert_rows_equal(
        collect_tuples(actual, "id", "other_id"),
        [(user, item) for user, row in enumerate(top_k.tolist()) for item in row],
    )
    assert sum(pair_counts) < 0.35 * 200 * 800


@pytest.mark.parametrize(
    "max_direct, tolerance", [(regression.MAX_DIRECT_TERMS, 2e-9), (0, 1e-7)]
)
def test_ridge_regression_matches_dense_solution(
    spark, monkeypatch, max_direct, tolerance
):
    monkeypatch.setattr(regression, "MAX_DIRECT_TERMS", max_direct)
    samples, lexicon = make_samples_and_lexicon(spark, SCORES, USAGE)
    x = np.array([SCORES[term] for term in ("up", "noise", "rare")]).T
    z = (np.vstack([x, [0.7, 0, 0]]) - x.mean(axis=0)) / x.std(axis=0)
    weights = np.linalg.solve(z[:6].T @ z[:6] / 6 + np.eye(3), z[:6].T @ USAGE / 6)

    unseen_zip_rows = [("6", None, 1.0), ("6", "up", 0.7), ("6", "flat", 0.9)]
    term_scores = samples.drop("bed_usage").union(
        make_df(spark, unseen_zip_rows, "zip_code string, term string, score double")
    )
    predicted = regression.predict_usage(
        regression.fit_ridge(samples, lexicon), term_scores
    )
    assert_rows_equal(
        collect_tuples(predicted),
        zip("0123456", (z @ weights + np.mean(USAGE)).tolist()),
        tolerance,
    )


def test_regression_handles_twenty_thousand_non_constant_terms(spark):
    x = np.random.default_rng(2).random((len(USAGE), 20_000))
    samples, lexicon = make_samples_and_lexicon(
        spark, {f"t{j}": scores for j, scores in enumerate(x.T.tolist())}, USAGE
    )
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    expected = z @ z.T @ np.linalg.solve(
        z @ z.T + 6 * np.eye(6), USAGE - np.mean(USAGE)
    ) + np.mean(USAGE)
    predicted = regression.predict_usage(
        regression.fit_ridge(samples, lexicon), samples
    )
    assert_rows_equal(collect_tuples(predicted), zip("012345", expected.tolist()), 1e-7)


def test_single_zip_fits_intercept_only(spark):
    samples, lexicon = make_samples_and_lexicon(spark, {"tea": [0.3]}, [0.6])
    assert collect_tuples(
        regression.predict_usage(regression.fit_ridge(samples, lexicon), samples)
    ) == [("0", 0.6)]


@pytest.mark.parametrize("distinct", [60, 3])
def test_every_zip_is_assigned_to_nearest_centroid(spark, distinct):
    points = np.random.default_rng(0).random((distinct, 4))[np.arange(90) % distinct]
    rows = [(f"{i:02}", str(j), float(x)) for (i, j), x in np.ndenumerate(points)]
    scores = make_df(spark, rows, "zip_code string, term string, score double")
    usage = make_df(spark, [("00", 0.5)], "zip_code string, bed_usage double")
    assignments = clusters.assign_clusters(scores, seed=1)
    member_stats = clusters.describe_members(
        scores, assignments, clusters.cluster_means(scores, assignments), usage
    )
    _, labels, distances, usages = map(
        np.array, zip(*sorted(collect_tuples(member_stats)))
    )

    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in set(labels)]
    )
    assert len(centroids) == min(8, distinct)
    assert distances == pytest.approx(
        np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    )
    assert all(int(label) == np.argmax(labels == label) for label in labels)
    assert list(usages) == [0.5 if label == "00" else None for label in labels]


def test_reloaded_text_model_predicts_stars_for_later_reviews(spark, tmp_path):
    rng = random.Random(6)
    sentiment_words = ["awful", "poor", "fine", "good", "superb"]
    rows = [
        (
            f"r{i}",
            1.0 + i % 5,
            str(2020 + i % 3),
            f"The {rng.choice('xyz')} was {sentiment_words[i % 5]}!",
        )
        for i in range(300)
    ]
    rows += [rows[2], ("odd", float("nan"), "2020", "?"), ("silent", 3.0, "2022", "")]
    schema = "review_id string, stars double, review_date string, text string"
    training, held_out = stars.split_by_date(make_df(spark, rows, schema))
    stars.save_model(stars.fit_stars_model(training), Table(spark, str(tmp_path)))
    model = stars.load_model(Table(spark, str(tmp_path)))

    scored = collect_tuples(stars.predict_stars(model, held_out), "stars", "prediction")
    assert len(scored) == 101
    assert all(1 <= predicted <= 5 for _, predicted in scored)
    assert all(abs(label - predicted) < 0.3 for label, predicted in scored if label)


def test_suggests_words_with_shared_contexts(spark):
    texts = [f"we drank {drink} from a cup" for drink in ("tea", "teas", "cocoa")]
    texts += [f"a slice of rye {food} with butter" for food in ("bread", "toast")]
    vectors = meanings.word_vectors(
        make_df(spark, zip([*texts * 10, None, ""]), "text string")
    )
    lexicon = Lexicon(make_lexicon_df(spark, ["tea*", "rye bread", "unused"]))
    suggested = meanings.suggest_words(vectors, lexicon, k=1)
    assert sorted(collect_tuples(suggested, "term", "word")) == [
        ("rye bread", "toast"),
        ("tea*", "cocoa"),
    ]


def test_rare_context_is_retained_regardless_of_corpus_size(spark):
    texts = spark.range(1210).selectExpr(
        "if(id < 10, 'smoked eel', repeat('a ', 1000)) as text"
    )
    assert sorted(
        collect_tuples(meanings.word_vectors(texts).where("word = 'eel'"), "context")
    ) == [("<smoked",), (">$",)]


def test_synthetic_topic_correlates_with_bed_usage_and_fit_counts_all_tokens(
    spark, monkeypatch
):
    original_expected_counts = dirichlet._expected_counts
    recorded_counts = []

    def expected_counts_spy(*args):
        recorded_counts.append(original_expected_counts(*args))
        return recorded_counts[-1]

    monkeypatch.setattr(dirichlet, "_expected_counts", expected_counts_spy)
    rng = random.Random(8)
    topic_words = ["fries burger shake bacon", "kale tofu lentil quinoa"]
    rows = [
        (
            str(business),
            " ".join(
                rng.choices(topic_words[rng.random() > business / 9].split(), k=20)
            )
            + " the",
        )
        for business in range(10)
        for _ in range(60)
    ]
    businesses = [(str(business), f"z{business}") for business in range(10)]
    corpus = Corpus(
        make_df(spark, rows, "business_id string, text string"),
        make_df(spark, businesses, "business_id string, postal_code string"),
        min_chars=1,
    )
    usage = make_df(
        spark,
        [(f"z{i}", i / 10) for i in range(10)],
        "zip_code string, bed_usage double",
    )
    correlations = topics.screen_topics(
        topics.fit_topics(corpus, 1, count=2, max_share=0.9), usage
    )
    negative, positive = sorted(
        collect_tuples(correlations, "r", "p_adjusted", "top_words")
    )
    assert negative[0] < -0.9 and positive[0] > 0.9 and positive[1] < 0.01
    assert set(positive[2].split()[:4]) == set(topic_words[0].split())
    assert np.sum(recorded_counts) == pytest.approx(20 * len(rows))


def test_weekly_quantile_rank_error_is_within_one_percent(spark):
    ratios = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, '', 'week') as collection_week", "id / 60000 as ratio"
    )
    assert_rows_equal(
        collect_tuples(compute_weekly_quantiles(ratios)),
        [("week", 40_000, 0.1, 0.5, 0.9)],
        0.01,
    )
