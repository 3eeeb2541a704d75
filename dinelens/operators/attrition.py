"""Counts of the reviews, users and businesses remaining after each cleaning stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators.corpus import count_listings, listings
from dinelens.operators.ratings import RATING_KEYS, is_complete
from dinelens.operators.skew import join_lookup
from dinelens.settings import Settings
from dinelens.sources.storage import materialize, share

STAGES = (
    "input",
    "complete",
    "latest",
    "business_support",
    "user_support",
    "located",
    "long_text",
)


def review_attrition(
    reviews: DataFrame, businesses: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``(stage, n_rows, n_users, n_businesses)`` for each cleaning stage of the rating and text jobs."""
    per_id = (
        _count_rows_per_pair(reviews, businesses, settings)
        .selectExpr(
            "stack(2, true, user_id, false, business_id) as (is_user, id)", *STAGES
        )
        .groupBy("is_user", "id")
        .agg(*(F.sum(stage).alias(stage) for stage in STAGES))
    )
    totals_expr = ", ".join(
        f"""struct(
            '{stage}' as stage,
            nvl(sum({stage}) filter (where is_user), 0) as n_rows,
            count(id) filter (where {stage} > 0 and is_user) as n_users,
            count(id) filter (where {stage} > 0 and not is_user) as n_businesses)"""
        for stage in STAGES
    )
    return per_id.agg(F.expr(f"array({totals_expr}) as stages")).selectExpr(
        "inline(stages)"
    )


def _count_rows_per_pair(
    reviews: DataFrame, businesses: DataFrame, settings: Settings
) -> DataFrame:
    """Count the rows at each stage per user-business pair, in a single pass over the reviews."""
    pair_counts = materialize(
        reviews.groupBy(*RATING_KEYS).agg(
            F.expr("count(*) as input"),
            F.count_if(is_complete()).alias("complete"),
            F.expr(f"count_if(length(text) >= {settings.min_chars}) as long"),
        )
    )
    per_business = (
        pair_counts.groupBy("business_id")
        .agg(F.expr(f"count_if(complete > 0) >= {settings.min_raters} as well_rated"))
        .join(count_listings(listings(businesses)), "business_id", "left")
    )
    stage_counts = share(
        join_lookup(pair_counts, per_business, ["business_id"], "left").selectExpr(
            *RATING_KEYS,
            "input",
            "complete",
            "int(complete > 0) as latest",
            "int(complete > 0 and well_rated) as business_support",
            "input * copies as located",
            "long * copies as long_text",
        )
    )
    per_user = stage_counts.groupBy("user_id").agg(
        F.expr(f"sum(business_support) >= {settings.min_businesses} as active")
    )
    return join_lookup(stage_counts, per_user, ["user_id"], "left").selectExpr(
        "*", "if(active, business_support, 0) as user_support"
    )
