"""Incrementally maintain each business's rater count, mean stars and the date it reached enough raters.

Each business row stores the state needed by the next batch: its ``total_stars``, and its ``earliest``
raters up to the required number. An update therefore never has to read the business's other raters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators.ranking import top_k_per_group
from dinelens.operators.ratings import RATING_KEYS

STATE_COLUMNS = ("total_stars", "earliest")


def update_support(
    batch: DataFrame,
    previous_ratings: DataFrame | None,
    previous_support: DataFrame | None,
    min_raters: int,
) -> DataFrame:
    """Return the updated support row for every business in a batch.

    Args:
        batch: Incoming user-business pairs, each with its latest rating and its ``first_date``.
        previous_ratings: Existing ratings for the same pairs; ``None`` for the first batch.
        previous_support: Existing rows for the same businesses, computed with the same ``min_raters``.
        min_raters: Minimum number of raters for a business to be eligible.
    """
    first_dates = batch.select(*RATING_KEYS, "first_date")
    if previous_ratings is None:
        deltas = batch.selectExpr("business_id", "1L as raters", "stars as total_stars")
    else:
        joined = batch.join(
            previous_ratings.selectExpr(
                *RATING_KEYS, "struct(review_date, stars) as old"
            ),
            list(RATING_KEYS),
            "left",
        )
        deltas = joined.selectExpr(
            "business_id",
            "bigint(old is null) as raters",
            "greatest(old, struct(review_date, stars)).stars - nvl(old.stars, 0d) as total_stars",
        )
    if previous_support is not None:
        deltas = deltas.unionByName(previous_support.select(*deltas.columns))
        combined_dates = first_dates.unionByName(
            previous_support.selectExpr("business_id", "inline(earliest)")
        )
        first_dates = combined_dates.groupBy(*RATING_KEYS).agg(
            F.expr("min(first_date) as first_date")
        )

    earliest_raters = (
        top_k_per_group(
            first_dates, ["business_id"], ["first_date", "user_id"], min_raters
        )
        .groupBy("business_id")
        .agg(
            F.expr("sort_array(collect_list(struct(first_date, user_id))) as earliest")
        )
    )
    totals = deltas.groupBy("business_id").agg(
        *(F.sum(name).alias(name) for name in ("raters", "total_stars"))
    )
    return totals.join(earliest_raters, "business_id", "left").selectExpr(
        "business_id",
        "raters",
        "total_stars / raters as mean_stars",
        f"get(earliest, {int(min_raters)} - 1).first_date as eligible_since",
        *STATE_COLUMNS,
    )
