"""The two reports in DuckDB SQL."""

from dinelens.plans import common_sql as common
from dinelens.plans.common_sql import IS_TARGET, query

RECOMMENDER_REPORT = query(
    common.DELIVERED_REVIEWS,
    common.rating_matrix("all_reviews"),
    common.TARGET_USER_CF,
    common.TARGET_ITEM_CF,
    f"""select *, row_number() over (partition by section, user_id order by business_id) as rank
    from (select 'rating' as section, user_id, business_id, stars as value from matrix
          union all select 'user_based', user_id, business_id, prediction from user_predictions
          union all select 'item_based', user_id, business_id, prediction from business_predictions)
    where {IS_TARGET} qualify rank <= 10""",
)

COMMUNITY_HEALTH_REPORT = query(
    common.DELIVERED_REVIEWS,
    common.UPDATED_BUSINESSES,
    common.DELIVERED_REPORTS,
    "all_reports as (from hospital_reports union all by name from delivered_reports)",
    common.bed_usage("all_reports"),
    common.mention_ctes("all_reviews", "updated_businesses"),
    common.SCREEN,
    common.TOP_TERMS,
    """select direction as section, 'all' as zip_code, rank, term, r as value, p, p_adjusted
    from strongest
    union all select 'bed_usage', zip_code, 1, null, bed_usage, null, null
    from zip_usage semi join target_zips using (zip_code)
    union all select 'top_terms', zip_code, rank, term, score, null, null
    from top_terms semi join target_zips using (zip_code)""",
)
