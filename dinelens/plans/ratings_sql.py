"""The rating matrix jobs in DuckDB SQL."""

from dinelens.plans.common_sql import IS_COMPLETE, IS_TARGET, MATRIX, query

_ENTRIES = """entries as (
    select 'user' as axis, user_id as id, business_id as other_id, stars from matrix
    union all select 'business', business_id, user_id, stars from matrix)"""
_NORM = "avg(stars) as mean_stars, sqrt(count(*) * var_pop(stars)) as norm"
_USER_CENTERED = "stars - avg(stars) over (partition by user_id) as user_centered"
_BUSINESS_CENTERED = (
    "stars - avg(stars) over (partition by business_id) as business_centered"
)
_REVIEWS_WITH_ZIP = (
    "reviews join businesses using (business_id) where postal_code is not null"
)
_STAGES = {
    "input": "reviews",
    "complete": f"reviews where {IS_COMPLETE}",
    "latest": "latest",
    "business_support": "well_rated",
    "user_support": "matrix",
    "located": _REVIEWS_WITH_ZIP,
    "long_text": f"{_REVIEWS_WITH_ZIP} and length(text) >= 256",
}

PREPARE_RATINGS = query(MATRIX, "from matrix")

RATING_CORE = query(
    MATRIX,
    """passes as (
        select user_id, business_id, stars, 0 as pass from latest
        union all
        select user_id, business_id, stars, pass + 1
        from (select *, count(*) over (partition by business_id) >= 30
                    and count(*) over (partition by user_id) >= 5 as holds
              from passes)
        qualify holds and not bool_and(holds) over ())""",
    """select user_id, business_id, stars from passes where pass = (select max(pass) from passes)
    qualify count(*) over (partition by business_id) >= 30
        and count(*) over (partition by user_id) >= 5""",
)

REVIEW_ATTRITION = query(
    MATRIX,
    " union all ".join(
        f"""select '{stage}' as stage, count(*) as n_rows, count(distinct user_id) as n_users,
            count(distinct business_id) as n_businesses from {source_sql}"""
        for stage, source_sql in _STAGES.items()
    ),
)

RATING_VECTORS = query(
    MATRIX,
    _ENTRIES,
    f"""select axis, id, list(other_id order by other_id) as other_ids,
        list(stars order by other_id) as stars, {_NORM} from entries group by axis, id""",
)

CENTERED_RATINGS = query(
    MATRIX, f"select *, {_USER_CENTERED}, {_BUSINESS_CENTERED} from matrix"
)
RAW_RATINGS = "select user_id, business_id, stars, review_date from reviews"
LATEST_RATINGS = query(MATRIX, "from latest")
WELL_RATED_RATINGS = query(MATRIX, "from well_rated")
ACTIVE_USER_RATINGS = query(MATRIX, "from dated_matrix")
USER_CENTERED_RATINGS = query(MATRIX, f"select *, {_USER_CENTERED} from matrix")
BUSINESS_CENTERED_RATINGS = query(MATRIX, f"select *, {_BUSINESS_CENTERED} from matrix")
VECTOR_NORMS = query(
    MATRIX, _ENTRIES, f"select axis, id, {_NORM} from entries group by axis, id"
)
TARGET_RATINGS = query(MATRIX, f"from matrix where {IS_TARGET}")

FIRST_RATINGS = query(
    MATRIX,
    f"""select *, row_number() over (partition by user_id order by business_id) as rank
    from matrix where {IS_TARGET} qualify rank <= 10""",
)
