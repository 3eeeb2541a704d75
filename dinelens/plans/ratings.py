"""Jobs that build and summarize the rating matrix."""

from pyspark.sql import DataFrame, SparkSession

from dinelens.operators import attrition, graphs, ratings
from dinelens.operators.predictions import get_first_businesses
from dinelens.operators.ratings import BUSINESSES, RATING_KEYS, USERS
from dinelens.plans.run import Run
from dinelens.settings import DEFAULTS, Settings
from dinelens.sources.files import select_fields
from dinelens.sources.storage import materialize


def prepare_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the rating matrix: the latest ratings, filtered by minimum business and user support."""
    ctx = Run(spark, data_dir, settings)
    return ctx.save("rating_matrix", ctx.matrix_of(ctx.read("reviews")))


def rating_core(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the bipartite core of the ratings by applying both support filters until convergence."""
    latest_df = latest_ratings(spark, data_dir, settings)
    return graphs.compute_rating_core(
        latest_df, settings.min_raters, settings.min_businesses
    )


def review_attrition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the reviews, users and businesses remaining after each cleaning step."""
    ctx = Run(spark, data_dir, settings)
    return attrition.review_attrition(
        ctx.read("reviews"), ctx.read("businesses"), settings
    )


def rating_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one sparse rating vector per user and per business, with its mean and norm."""
    return ratings.build_rating_vectors(Run(spark, data_dir, settings).matrix)


def rating_vector_blocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build rating vectors in bounded-size blocks, for businesses with too many ratings for one row."""
    return ratings.build_rating_vector_blocks(Run(spark, data_dir, settings).matrix)


def centered_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mean-center each rating by user and, separately, by business."""
    return ratings.mean_center(Run(spark, data_dir, settings).matrix, USERS, BUSINESSES)


def raw_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: select the four review fields used by the recommenders."""
    reviews_df = Run(spark, data_dir, settings).read("reviews")
    return select_fields(
        reviews_df, {name: name for name in (*RATING_KEYS, "stars", "review_date")}
    )


def latest_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: deduplicate ratings, keeping the latest per user and business."""
    return ratings.latest_ratings(raw_ratings(spark, data_dir, settings))


def well_rated_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: filter the latest ratings to businesses with at least ``min_raters`` raters."""
    latest_df = materialize(latest_ratings(spark, data_dir, settings))
    return ratings.filter_by_min_support(latest_df, BUSINESSES, settings.min_raters)


def active_user_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: apply the user support filter after the business support filter, retaining review dates."""
    business_filtered_df = well_rated_ratings(spark, data_dir, settings)
    return ratings.filter_by_min_support(
        business_filtered_df, USERS, settings.min_businesses
    )


def user_centered_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: mean-center the rating matrix by user."""
    return ratings.mean_center(Run(spark, data_dir, settings).matrix, USERS)


def business_centered_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: mean-center the rating matrix by business."""
    return ratings.mean_center(Run(spark, data_dir, settings).matrix, BUSINESSES)


def vector_norms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: compute the mean rating and centered vector norm of every user and business."""
    return ratings.compute_vector_norms(Run(spark, data_dir, settings).matrix)


def target_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: filter the rating matrix to the target users."""
    ctx = Run(spark, data_dir, settings)
    return ctx.recommender.ratings_of(ctx.target_users)


def first_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: return each target user's first N ratings, ordered by business ID."""
    return get_first_businesses(
        target_ratings(spark, data_dir, settings), settings.list_length
    )
