"""Jobs that predict ratings and recommend businesses."""

from pyspark.sql import DataFrame, SparkSession

from dinelens.operators import cold_start, predictions, propagation
from dinelens.operators.ratings import BUSINESSES, RATING_KEYS, USERS, latest_ratings
from dinelens.operators.recommender import Recommender, compare_predictions
from dinelens.plans.run import Run
from dinelens.settings import DEFAULTS, Settings
from dinelens.sources.storage import is_broadcastable, materialize


def recommend_user_based(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write user-based rating predictions for each target user's unrated businesses."""
    ctx = Run(spark, data_dir, settings)
    return ctx.save(
        "user_based_predictions", ctx.recommender.user_based(ctx.target_users)
    )


def recommend_item_based(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write item-based rating predictions for each target user's unrated businesses."""
    ctx = Run(spark, data_dir, settings)
    return ctx.save(
        "item_based_predictions", ctx.recommender.item_based(ctx.target_users)
    )


def predict_user_based(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict target users' ratings from a stored user graph, or compute their neighbors if none is set."""
    ctx = Run(spark, data_dir, settings)
    if settings.neighbor_table:
        edges_df = ctx.stored_graph(USERS, ctx.target_users)
    else:
        edges_df = ctx.recommender.user_neighbors(ctx.target_users)
    return ctx.recommender.from_graph(edges_df, USERS, ctx.target_users)


def predict_item_based(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each target user's ratings from the full business graph, independently of other targets.

    Without a stored graph, compute only the neighbor lists relevant to the target users. If the matrix
    is small enough to broadcast, compute the full graph, which gives the same predictions faster.
    """
    ctx = Run(spark, data_dir, settings)
    if settings.neighbor_table:
        edges_df = ctx.stored_graph(
            BUSINESSES, ctx.recommender.businesses_of(ctx.target_users)
        )
    elif is_broadcastable(ctx.matrix):
        edges_df = ctx.recommender.business_neighbors()
    else:
        edges_df = ctx.recommender.business_lists_for(ctx.target_users)
    return ctx.recommender.from_graph(edges_df, BUSINESSES, ctx.target_users)


def explain_user_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the neighbor ratings and weights that contribute to each user-based prediction."""
    ctx = Run(spark, data_dir, settings)
    return ctx.recommender.explain_user_based(ctx.target_users)


def top_ten_user_based(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every user's top N unrated businesses, ranked by user-based prediction."""
    ctx = Run(spark, data_dir, settings)
    top_n_df = predictions.get_top_predictions(
        ctx.coded_recommender.user_based(), settings.list_length
    )
    return ctx.save("user_based_lists", ctx.codes.decode(top_n_df))


def top_ten_item_based(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every user's top N unrated businesses, ranked by item-based prediction."""
    ctx = Run(spark, data_dir, settings)
    top_n_df = predictions.get_top_predictions(
        ctx.coded_recommender.item_based(), settings.list_length
    )
    return ctx.save("item_based_lists", ctx.codes.decode(top_n_df))


def blended_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Blend both recommenders into a top-N list per target user, padded with top-rated businesses."""
    ctx = Run(spark, data_dir, settings)
    return ctx.recommender.blended(ctx.target_users, ctx.read("reviews"))


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend businesses with too few raters to each target user, based on review term profiles."""
    ctx = Run(spark, data_dir, settings)
    reviews_df = ctx.read("reviews")
    profiles_df = cold_start.build_term_profiles(
        reviews_df, ctx.lexicon, settings.min_chars
    )
    return cold_start.recommend_from_profiles(
        profiles_df,
        ctx.matrix,
        reviews_df,
        ctx.target_users,
        settings.neighbors,
        settings.min_support,
        settings.list_length,
    )


def random_walk_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend unrated businesses to each target user using a random walk over positive ratings."""
    ctx = Run(spark, data_dir, settings)
    return propagation.recommend_by_random_walk(
        ctx.matrix, ctx.target_users, settings.list_length
    )


def recommendation_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the stored user-based predictions after a delivery and return a before/after comparison.

    Only changed rows are upserted into the table. A null prediction marks a deletion.
    """
    ctx = Run(spark, data_dir, settings)
    archived_df = materialize(latest_ratings(ctx.read("reviews")))
    delivered_df = ctx.delivered("review_lines", quarantine=False).select(
        *archived_df.columns
    )

    def predict(ratings_df: DataFrame) -> DataFrame:
        return Recommender(materialize(ctx.matrix_of(ratings_df)), settings).user_based(
            ctx.target_users
        )

    table = ctx.table("refreshed_predictions")
    previous_df = table.replace(predict(archived_df))
    comparison_df = ctx.save(
        "prediction_changes",
        compare_predictions(previous_df, predict(archived_df.union(delivered_df))),
    )
    changed_df = comparison_df.where("status != 'same' or support != old_support")
    table.upsert(
        changed_df.selectExpr(*RATING_KEYS, "new_prediction as prediction", "support")
    )
    return comparison_df.select(
        *RATING_KEYS, "old_prediction", "new_prediction", "status"
    )


def neighbor_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: return all ratings by each target user's neighbors."""
    ctx = Run(spark, data_dir, settings)
    return ctx.recommender.neighbor_ratings(ctx.target_users)


def unrated_neighbor_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: return neighbor ratings for businesses the target user has not rated."""
    ctx = Run(spark, data_dir, settings)
    return predictions.exclude_rated(
        ctx.recommender.neighbor_ratings(ctx.target_users), ctx.matrix
    )


def neighbor_support(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: count neighbor ratings per target user and business, keeping pairs that meet ``min_support``."""
    counts_df = (
        neighbor_ratings(spark, data_dir, settings).groupBy(*RATING_KEYS).count()
    )
    return counts_df.toDF(*RATING_KEYS, "support").where(
        f"support >= {settings.min_support}"
    )


def all_user_based_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: compute user-based predictions for all users, before top-N selection."""
    ctx = Run(spark, data_dir, settings)
    return ctx.codes.decode(ctx.coded_recommender.user_based())


def all_item_based_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: compute item-based predictions for all users, before top-N selection."""
    ctx = Run(spark, data_dir, settings)
    return ctx.codes.decode(ctx.coded_recommender.item_based())


def first_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: return each target user's first N user-based predictions, ordered by business ID."""
    ctx = Run(spark, data_dir, settings)
    predictions_df = ctx.recommender.user_based(ctx.target_users)
    return predictions.get_first_businesses(predictions_df, settings.list_length)
