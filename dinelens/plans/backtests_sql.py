"""DuckDB reference queries for the backtest jobs."""

from dinelens.plans.common_sql import (
    MATRIX,
    HOLDOUT_SPLIT,
    collaborative_filtering_ctes,
    query,
    significance_test_ctes,
)


def _backtest(axis: str) -> str:
    return query(
        MATRIX,
        HOLDOUT_SPLIT,
        collaborative_filtering_ctes(axis, "training"),
        f"""select user_id, business_id, stars, if(support >= 3, prediction, null) as prediction,
            coalesce(support, 0) as support
        from held_out left join {axis}_tallies using (user_id, business_id)""",
    )


EVALUATE_USER_BASED = _backtest("user")
EVALUATE_ITEM_BASED = _backtest("business")

TUNE_NEIGHBORHOOD = query(
    MATRIX,
    HOLDOUT_SPLIT,
    collaborative_filtering_ctes("user", "training", k=100),
    """grid as (
        select k::bigint as k, min_support::bigint as min_support
        from unnest([5, 10, 20, 50, 100]) a(k), unnest([1, 3, 5]) b(min_support)),
    errors as (
        select k, min_support, sum(similarity * v.stars) / sum(similarity) - h.stars as error
        from held_out h join user_votes v using (user_id, business_id) join grid on rank <= k
        group by k, min_support, user_id, h.stars having count(*) >= min_support)""",
    """select k, min_support, (select count(*) from held_out) as held_out, count(error) as predicted,
        sqrt(avg(error * error)) as rmse, avg(abs(error)) as mae
    from grid left join errors using (k, min_support) group by k, min_support""",
)

EVALUATE_TOP_TEN = query(
    MATRIX,
    HOLDOUT_SPLIT,
    collaborative_filtering_ctes("user", "training"),
    collaborative_filtering_ctes("business", "training"),
    """popular as (
        select user_id, business_id
        from (from (select user_id from held_out),
                   (select business_id, count(*) as n from training group by business_id))
        anti join training using (user_id, business_id)
        qualify row_number() over (partition by user_id order by n desc, business_id) <= 10),
    lists as (
        select 'popular' as method, * from popular
        union all select 'user_based', user_id, business_id from user_lists
        union all select 'item_based', user_id, business_id from business_lists)""",
    """select method, count(distinct user_id) as users_served,
        count(distinct business_id) as businesses_shown, count(stars) as hits,
        count(stars) / (select nullif(count(*), 0) from held_out) as hit_rate
    from unnest(['user_based', 'item_based', 'popular']) m(method) left join lists using (method)
    left join held_out using (user_id, business_id) group by method""",
)

RECOMMENDER_SIGNIFICANCE = query(
    MATRIX,
    HOLDOUT_SPLIT,
    collaborative_filtering_ctes("user", "training"),
    collaborative_filtering_ctes("business", "training"),
    """guesses as (
        select 'user_based' as method, user_id, abs(prediction - stars) as error
        from held_out join user_tallies using (user_id, business_id) where support >= 3
        union all select 'item_based', user_id, abs(prediction - stars)
        from held_out join business_tallies using (user_id, business_id) where support >= 3
        union all select 'user_mean', user_id, abs(avg(t.stars) - h.stars)
        from held_out h join training t using (user_id) group by user_id, h.stars
        union all select 'business_mean', user_id, abs(mean - stars)
        from held_out join (select business_id, avg(stars) as mean from training group by all) using (business_id)),
    methods as (from unnest(['business_mean', 'item_based', 'user_based', 'user_mean']) m(method)),
    gaps as (
        select a.method as method_a, b.method as method_b, a.error as error_a, b.error as error_b,
               round(a.error - b.error, 9) as gap
        from guesses a join guesses b using (user_id)),
    compared as (
        select method_a, method_b, count(gap) as n, avg(error_a) as mae_a, avg(error_b) as mae_b,
               case when min(gap) < max(gap) then avg(gap) / sqrt(avg(gap * gap)) end as r
        from (select a.method as method_a, b.method as method_b from methods a join methods b on a.method < b.method)
        left join gaps using (method_a, method_b) group by all)""",
    significance_test_ctes("compared", count="6", freedom="n - 1"),
    "select * exclude (r) from tests",
)
