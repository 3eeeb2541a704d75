"""Jobs that fit a model, save it and apply it."""

from pyspark.sql import DataFrame, SparkSession

from dinelens.models import (
    biases,
    clusters,
    factors,
    forecast,
    meanings,
    regression,
    stars,
    topics,
)
from dinelens.operators.correlation import join_bed_usage
from dinelens.operators.evaluation import compute_prediction_errors
from dinelens.operators.hospitals import compute_weekly_zip_usage
from dinelens.operators.usage import fill_zeros, with_scores
from dinelens.plans.run import Run
from dinelens.settings import DEFAULTS, Settings
from dinelens.sources.storage import materialize


def rating_biases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Jointly fit business and user rating biases."""
    return biases.fit_biases(Run(spark, data_dir, settings).matrix).drop("bias")


def factor_model_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a latent factor model and predict the held-out ratings; write the model and errors."""
    run = Run(spark, data_dir, settings)
    training, held_out = run.split
    model = run.save("rating_model", factors.fit_rating_model(training, settings.seed))
    predicted = factors.with_business_mean(
        factors.predict_ratings(model, held_out), training
    )
    scored = run.save("rating_model_backtest", predicted)
    run.save(
        "rating_model_errors",
        compute_prediction_errors(scored, ["prediction", "baseline"]),
    )
    return scored.drop("baseline")


def factor_model_top_ten(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an implicit-feedback model to predict each user's next visits; write the model and recommendations."""
    run = Run(spark, data_dir, settings)
    training = run.split.training
    model = run.save("visit_model", factors.fit_visit_model(training, settings.seed))
    return run.save(
        "visit_lists", factors.recommend_visits(model, training, settings.list_length)
    )


def bed_usage_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict bed usage by ridge regression on all term scores, including for zip codes without a hospital."""
    run = Run(spark, data_dir, settings)
    scores = materialize(with_scores(run.term_counts))
    observed = materialize(run.bed_usage)
    model = regression.fit_ridge(join_bed_usage(scores, observed), run.lexicon)
    predicted = regression.predict_usage(run.save("bed_usage_model", model), scores)
    return predicted.join(observed, "zip_code", "left").select(
        "zip_code", "bed_usage", "prediction"
    )


def forecast_bed_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each zip code's bed usage four weeks ahead; write the forecasts, the weights and the errors."""
    run = Run(spark, data_dir, settings)
    series = materialize(
        forecast.build_usage_series(
            compute_weekly_zip_usage(run.usable_reports), settings.horizon_days
        )
    )
    weights = run.save(
        "bed_usage_forecast_weights", forecast.fit_weekly_weights(series)
    )
    forecasts = run.save(
        "bed_usage_forecasts", forecast.forecast_usage(series, weights)
    )
    prediction_cols = ["forecast", "bed_usage", "running_mean"]
    run.save(
        "bed_usage_forecast_errors",
        compute_prediction_errors(forecasts, prediction_cols, "observed"),
    )
    return forecasts.drop("running_mean")


def stars_from_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a star rating model on the text of older reviews, and score recent and unrated reviews."""
    run = Run(spark, data_dir, settings)
    training, reviews_to_score = stars.split_by_date(run.read("reviews"))
    if training.isEmpty():
        return training.selectExpr("review_id", "stars", "stars as prediction")
    model = stars.fit_stars_model(training)
    stars.save_model(model, run.table("stars_model"))
    scored = run.save("predicted_stars", stars.predict_stars(model, reviews_to_score))
    run.save(
        "stars_model_errors",
        compute_prediction_errors(scored, ["prediction", "baseline"]),
    )
    return scored.drop("baseline")


def zip_term_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster zip codes by term usage, write the clusters' mean scores and compare bed usage."""
    run = Run(spark, data_dir, settings)
    scores = fill_zeros(materialize(with_scores(run.term_counts)), run.lexicon)
    assignments = materialize(clusters.assign_clusters(scores, settings.seed))
    means = run.save("cluster_term_means", clusters.cluster_means(scores, assignments))
    return clusters.describe_members(scores, assignments, means, run.bed_usage)


def lexicon_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train word embeddings on the reviews, and suggest similar words missing from the lexicon."""
    run = Run(spark, data_dir, settings)
    vectors = run.save("word_vectors", meanings.word_vectors(run.read("reviews")))
    return meanings.suggest_words(vectors, run.lexicon)


def topic_correlation_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a topic model on the reviews, and test each topic's share per zip code for correlation with bed usage."""
    run = Run(spark, data_dir, settings)
    fitted = topics.fit_topics(run.corpus, settings.seed)
    stored = topics.Topics(
        run.save("topics", fitted.descriptions),
        run.save("zip_topic_shares", fitted.shares),
    )
    return topics.screen_topics(stored, run.bed_usage)
