"""DuckDB SQL queries for the final results of the streaming jobs."""

from dinelens.plans.common_sql import (
    IS_COMPLETE,
    DELIVERED_REVIEWS,
    MATRIX,
    MENTIONS,
    collaborative_filtering_ctes,
    query,
)
from dinelens.plans.hospitals_sql import ZIP_BED_USAGE
from dinelens.plans.ratings_sql import LATEST_RATINGS
from dinelens.plans.terms_sql import ZIP_TERM_USAGE

STREAM_LATEST_RATINGS = LATEST_RATINGS
STREAM_ZIP_TERM_USAGE = ZIP_TERM_USAGE
STREAM_ZIP_BED_USAGE = ZIP_BED_USAGE

STREAM_REVIEW_INGEST = query(
    DELIVERED_REVIEWS,
    "from delivered_reviews qualify line_id = min(line_id) over (partition by review_id)",
)

STREAM_BUSINESS_SUPPORT = query(
    MATRIX,
    f"""firsts as (
        select user_id, business_id, min(review_date) as first_date
        from reviews where {IS_COMPLETE} group by all)""",
    """select business_id, count(*) as raters, avg(stars) as mean_stars,
        list(first_date order by first_date)[30] as eligible_since
    from latest join firsts using (user_id, business_id) group by business_id""",
)

STREAM_SCORE_NEW_REVIEWS = query(
    DELIVERED_REVIEWS,
    MATRIX,
    collaborative_filtering_ctes("business"),
    """select line_id, user_id, business_id, stars, if(support >= 3, prediction, null) as prediction,
        coalesce(support, 0) as support
    from delivered_reviews left join business_tallies using (user_id, business_id)""",
)

STREAM_WEEKLY_TERM_MENTIONS = query(
    MENTIONS,
    r"""weeks as (
        select *, count(*) over (partition by week_start) as documents
        from (select distinct review_id, text,
                     strftime(date_trunc('week', try_cast(left(review_date, 10) as date)), '%Y-%m-%d')
                         as week_start
              from reviews
              where length(text) >= 256 and regexp_matches(review_date, '^\d{4}-\d\d-\d\d'))
        where week_start is not null)""",
    """select week_start, term, count(*) as hits, documents, count(*) / documents as score
    from weeks join text_terms using (text) group by week_start, term, documents""",
)
