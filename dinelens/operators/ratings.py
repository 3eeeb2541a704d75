"""The rating matrix: one row ``(user_id, business_id, stars)`` per user and business."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.functions.numbers import is_finite
from dinelens.operators.skew import join_lookup
from dinelens.sources.buckets import is_bucketed
from dinelens.sources.storage import materialize, share

RATING_KEYS = ("user_id", "business_id")

_SORTED_CELLS = "sort_array(collect_list(struct(feature, stars))) as cells"
_CELL_ARRAYS = ("cells.feature as other_ids", "cells.stars as stars")


@dataclass(frozen=True)
class Axis:
    """An orientation of the matrix: one sparse vector per ``id``, with one rating per ``feature``."""

    name: str
    id: str
    feature: str

    def entries(self, matrix: DataFrame) -> DataFrame:
        """Return the matrix as ``(id, feature, stars)`` rows."""
        return matrix.selectExpr(
            f"{self.id} as id", f"{self.feature} as feature", "stars"
        )


USERS = Axis("user", "user_id", "business_id")
BUSINESSES = Axis("business", "business_id", "user_id")


def is_complete() -> Column:
    """Return a predicate for reviews with a non-null user, business and date, and a finite star rating."""
    has_required_fields = F.expr(
        "user_id is not null and business_id is not null and review_date is not null"
    )
    return has_required_fields & is_finite("stars")


def get_complete_ratings(reviews: DataFrame) -> DataFrame:
    """Return the ratings and dates of complete reviews."""
    return reviews.where(is_complete()).select(*RATING_KEYS, "stars", "review_date")


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return each user's latest rating of each business."""
    return keep_latest(get_complete_ratings(reviews))


def keep_latest(ratings: DataFrame, *extra: Column) -> DataFrame:
    """Deduplicate to the latest rating per user-business pair, adding any ``extra`` aggregates.

    Dates are compared as strings, and ties are broken by the higher star rating.
    """
    latest = ratings.groupBy(*RATING_KEYS).agg(
        F.expr("max(struct(review_date, stars)) as latest"), *extra
    )
    return latest.select(
        *RATING_KEYS, "latest.stars", "latest.review_date", *latest.columns[3:]
    )


def filter_by_min_support(
    ratings: DataFrame, axis: Axis, min_ratings: int
) -> DataFrame:
    """Keep the ratings of users or businesses (per ``axis``) with at least ``min_ratings`` ratings."""
    eligible_ids = (
        ratings.groupBy(axis.id)
        .count()
        .where(f"count >= {int(min_ratings)}")
        .select(axis.id)
    )
    return join_lookup(ratings, share(eligible_ids), [axis.id], "semi").select(
        *ratings.columns
    )


def rating_matrix(
    ratings: DataFrame, min_raters: int, min_businesses: int
) -> DataFrame:
    """Filter the latest ratings to businesses with enough raters, then to users with enough ratings.

    Each filter runs once, so a business can end up with fewer than ``min_raters`` raters.
    """
    filtered_by_business = filter_by_min_support(
        materialize(ratings), BUSINESSES, min_raters
    )
    return filter_by_min_support(share(filtered_by_business), USERS, min_businesses)


def stack_axes(matrix: DataFrame) -> DataFrame:
    """Return the entries of both the user and business vectors, labeled by an ``axis`` column."""
    axis_structs = ", ".join(
        f"struct('{axis.name}' as axis, {axis.id} as id, {axis.feature} as feature)"
        for axis in (USERS, BUSINESSES)
    )
    return matrix.selectExpr(f"inline(array({axis_structs}))", "stars")


def join_summary(
    ratings: DataFrame, summary: DataFrame, join_key: str, bucketed: bool
) -> DataFrame:
    """Join ratings to their aggregate. If they are ``bucketed`` by the join key, neither side is shuffled."""
    return (
        ratings.join(summary.hint("merge"), join_key)
        if bucketed
        else join_lookup(ratings, summary, [join_key])
    )


def mean_center(matrix: DataFrame, *axes: Axis) -> DataFrame:
    """Add ``user_centered`` or ``business_centered`` for each axis: the rating minus its vector's mean."""
    centered = matrix
    for axis in axes:
        means = matrix.groupBy(axis.id).agg(F.expr("avg(stars) as mean"))
        centered = join_summary(
            centered, means, axis.id, is_bucketed(centered, axis.id)
        ).selectExpr(*centered.columns, f"stars - mean as {axis.name}_centered")
    return centered


def compute_vector_norms(matrix: DataFrame, *extra: Column) -> DataFrame:
    """Compute ``mean_stars`` and the mean-centered L2 ``norm`` for every user and business."""
    return (
        stack_axes(matrix)
        .groupBy("axis", "id")
        .agg(
            *extra,
            F.expr("avg(stars) as mean_stars"),
            F.expr(
                "if(min(stars) = max(stars), 0d, sqrt(count(*) * var_pop(stars))) as norm"
            ),
        )
    )


def build_rating_vectors(matrix: DataFrame) -> DataFrame:
    """Collect each user's and business's ratings into one row of parallel arrays.

    This format is only used for export. Row size grows with the vector, so use
    ``build_rating_vector_blocks`` for vectors that are too large for a single row.
    """
    return compute_vector_norms(matrix, F.expr(_SORTED_CELLS)).selectExpr(
        "axis", "id", *_CELL_ARRAYS, "mean_stars", "norm"
    )


def build_rating_vector_blocks(matrix: DataFrame, block_size: int = 1000) -> DataFrame:
    """Split each vector by feature hash into ``blocks`` rows of about ``block_size`` ratings each."""
    entries = stack_axes(matrix)
    block_counts = entries.groupBy("axis", "id").agg(
        F.expr(f"ceil(count(*) / {block_size}) as blocks")
    )
    return (
        join_lookup(entries, block_counts, ["axis", "id"])
        .groupBy(
            "axis", "id", F.expr("pmod(xxhash64(feature), blocks) as block"), "blocks"
        )
        .agg(F.expr(_SORTED_CELLS))
        .selectExpr("axis", "id", "block", "blocks", *_CELL_ARRAYS)
    )
