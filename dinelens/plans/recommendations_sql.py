"""The recommendation jobs in DuckDB SQL."""

from dinelens.plans.common_sql import (
    DELIVERED_REVIEWS,
    IS_TARGET,
    MATRIX,
    MENTIONS,
    TARGET_ITEM_CF,
    TARGET_USER_CF,
    collaborative_filtering_ctes,
    query,
    rating_matrix,
)

RECOMMEND_USER_BASED = query(MATRIX, TARGET_USER_CF, "from user_predictions")
RECOMMEND_ITEM_BASED = query(
    MATRIX, TARGET_ITEM_CF, f"from business_predictions where {IS_TARGET}"
)

PREDICT_USER_BASED = query(
    MATRIX,
    collaborative_filtering_ctes("user"),
    f"from user_predictions where {IS_TARGET}",
)
PREDICT_ITEM_BASED = query(
    MATRIX,
    collaborative_filtering_ctes("business"),
    f"from business_predictions where {IS_TARGET}",
)

COLD_START_RECOMMENDATIONS = query(
    MATRIX,
    MENTIONS,
    f"""profiles as (
        select *, sum(hits * hits) over (partition by business_id) as squares
        from (select business_id, term, count(distinct review_id) as hits from reviews join text_terms using (text)
              where length(text) >= 256 and business_id is not null group by all)),
    cosines as (
        select user_id, cold.business_id, rated.business_id as other_id, stars,
               round(sum(cold.hits * rated.hits) / sqrt(cold.squares * rated.squares), 12) as similarity
        from (from profiles anti join matrix using (business_id)) cold
        join (from profiles join matrix using (business_id) where {IS_TARGET}) rated using (term)
        group by user_id, cold.business_id, other_id, stars, cold.squares, rated.squares),
    predicted as (
        select user_id, business_id, sum(similarity * stars) / sum(similarity) as prediction, count(*) as support
        from (from cosines anti join reviews using (user_id, business_id) where similarity > 0
              qualify row_number() over (partition by user_id, business_id order by similarity desc, other_id) <= 50)
        group by all having support >= 3)""",
    """select *, row_number() over (
        partition by user_id order by round(prediction, 9) desc, support desc, business_id) as rank
    from predicted qualify rank <= 10""",
)

EXPLAIN_USER_PREDICTIONS = query(
    MATRIX,
    TARGET_USER_CF,
    """select * exclude (rank),
        similarity / sum(similarity) over (partition by user_id, business_id) as weight
    from user_votes semi join user_predictions using (user_id, business_id)""",
)

TOP_TEN_USER_BASED = query(
    MATRIX, collaborative_filtering_ctes("user"), "from user_lists"
)
TOP_TEN_ITEM_BASED = query(
    MATRIX, collaborative_filtering_ctes("business"), "from business_lists"
)

BLENDED_RECOMMENDATIONS = query(
    MATRIX,
    TARGET_USER_CF,
    TARGET_ITEM_CF,
    """grid as (
        select * from (select distinct user_id from target_users),
                      (select business_id, avg(stars) as mean from matrix group by business_id)),
    offers as (
        select user_id, business_id,
               coalesce((u.prediction + i.prediction) / 2, u.prediction, i.prediction, mean) as score,
               case when u.prediction + i.prediction is not null then 'both'
                    when u.prediction is not null then 'user_based'
                    when i.prediction is not null then 'item_based' else 'fallback' end as source
        from (from grid anti join reviews using (user_id, business_id))
        left join user_predictions u using (user_id, business_id)
        left join business_predictions i using (user_id, business_id))""",
    """select *, row_number() over (
        partition by user_id order by source = 'fallback', round(score, 9) desc, business_id) as rank
    from offers qualify rank <= 10""",
)

RANDOM_WALK_RECOMMENDATIONS = query(
    MATRIX,
    """edges as materialized (
        select *, count(*) over (partition by node) as degree
        from (select 'u' || user_id as node, 'b' || business_id as next from matrix where stars >= 4
              union all select 'b' || business_id, 'u' || user_id from matrix where stars >= 4)),
    walk as (
        select distinct user_id, 'u' || user_id as node, 1::double as mass, 0 as step
        from target_users
        union all
        select user_id, next, sum(mass), step + 1
        from (select user_id, next, 0.85 * mass / degree as mass, step from walk join edges using (node)
              union all select distinct user_id, 'u' || user_id, 0.15, step from walk)
        where step < 20 group by all),
    reached as (
        select user_id, substr(node, 2) as business_id, mass as score
        from walk where step = 20 and starts_with(node, 'b'))""",
    """select *, row_number() over (
        partition by user_id order by round(score, 12) desc, business_id) as rank
    from reached anti join matrix using (user_id, business_id) qualify rank <= 10""",
)

_REFRESHED = query(
    DELIVERED_REVIEWS,
    rating_matrix("all_reviews"),
    TARGET_USER_CF,
    "from user_predictions",
)
RECOMMENDATION_CHANGES = f"""
    select user_id, business_id, o.prediction as old_prediction, n.prediction as new_prediction,
           case when o.prediction is null then 'added' when n.prediction is null then 'removed'
                when abs(o.prediction - n.prediction) > 1e-9 then 'changed' else 'same' end as status
    from ({RECOMMEND_USER_BASED}) o full join ({_REFRESHED}) n using (user_id, business_id)"""

NEIGHBOR_RATINGS = query(
    MATRIX, TARGET_USER_CF, "select * exclude (rank) from user_votes"
)
UNRATED_NEIGHBOR_RATINGS = (
    f"{NEIGHBOR_RATINGS} anti join matrix using (user_id, business_id)"
)
NEIGHBOR_SUPPORT = query(
    MATRIX,
    TARGET_USER_CF,
    "select * exclude (prediction) from user_tallies where support >= 3",
)
ALL_USER_BASED_PREDICTIONS = query(
    MATRIX, collaborative_filtering_ctes("user"), "from user_predictions"
)
ALL_ITEM_BASED_PREDICTIONS = query(
    MATRIX, collaborative_filtering_ctes("business"), "from business_predictions"
)

FIRST_PREDICTIONS = query(
    MATRIX,
    TARGET_USER_CF,
    """select *, row_number() over (partition by user_id order by business_id) as rank
    from user_predictions qualify rank <= 10""",
)
