"""Jobs that evaluate the recommenders on each user's held-out latest rating."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dinelens.operators import evaluation
from dinelens.operators.predictions import get_top_predictions, predict_pairs
from dinelens.operators.ratings import BUSINESSES, USERS, Axis
from dinelens.operators.recommender import Recommender
from dinelens.plans.run import Run
from dinelens.settings import DEFAULTS, Settings
from dinelens.sources.storage import materialize

NEIGHBORHOOD_SIZES = (5, 10, 20, 50, 100)
SUPPORT_THRESHOLDS = (1, 3, 5)


def evaluate_user_based(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each held-out rating from similar users, and write coverage and error metrics."""
    return _backtest(
        Run(spark, data_dir, settings), "user_based", Recommender.user_neighbors, USERS
    )


def evaluate_item_based(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each held-out rating from similar businesses, and write coverage and error metrics."""
    return _backtest(
        Run(spark, data_dir, settings),
        "item_based",
        Recommender.business_neighbors,
        BUSINESSES,
    )


def tune_neighborhood(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute user-based coverage and error metrics over a grid of neighborhood sizes and support thresholds."""
    split, _ = Run(spark, data_dir, settings).split.coded()
    recommender = Recommender(
        split.training, replace(settings, neighbors=max(NEIGHBORHOOD_SIZES))
    )
    neighbors = materialize(recommender.user_neighbors().drop("overlap"))
    return evaluation.evaluate_neighborhood_grid(
        split, neighbors, NEIGHBORHOOD_SIZES, SUPPORT_THRESHOLDS
    )


def evaluate_top_ten(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute hit rate and catalog coverage for both recommenders and a popularity baseline."""
    split = Run(spark, data_dir, settings).split
    recommender = Recommender(split.training, settings)
    list_length = settings.list_length
    recommendations = {
        "user_based": get_top_predictions(recommender.user_based(), list_length),
        "item_based": get_top_predictions(recommender.item_based(), list_length),
        "popular": evaluation.recommend_most_popular(split, list_length),
    }
    return evaluation.evaluate_recommendation_lists(recommendations, split.held_out)


def recommender_significance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether the recommenders' errors differ from each other and from mean-rating baselines."""
    (training, scored), _ = Run(spark, data_dir, settings).split.coded()
    recommender = Recommender(training, settings)
    methods = {
        "user_based": (USERS, recommender.user_neighbors),
        "item_based": (BUSINESSES, recommender.business_neighbors),
    }
    for name, (axis, find_neighbors) in methods.items():
        neighbors = materialize(find_neighbors().select("id", "other_id", "similarity"))
        predictions = predict_pairs(
            scored, neighbors, training, axis, settings.min_support
        )
        renamed = predictions.drop("support").withColumnRenamed("prediction", name)
        scored = materialize(evaluation.with_mean_stars(renamed, training, axis))
    return evaluation.compare_errors(scored, [*methods, "user_mean", "business_mean"])


def _backtest(
    run: Run, name: str, find_neighbors: Callable[[Recommender], DataFrame], axis: Axis
) -> DataFrame:
    (training, held_out), id_codes = run.split.coded()
    neighbors = materialize(
        find_neighbors(Recommender(training, run.settings)).select(
            "id", "other_id", "similarity"
        )
    )
    predictions = predict_pairs(
        held_out, neighbors, training, axis, run.settings.min_support
    )
    scored = run.save(f"{name}_backtest", id_codes.decode(predictions))
    run.save(f"{name}_errors", evaluation.compute_prediction_errors(scored))
    return scored
