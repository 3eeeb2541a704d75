"""The similarity jobs in DuckDB SQL."""

from dinelens.plans.common_sql import (
    DELIVERED_REVIEWS,
    IS_TARGET,
    MATRIX,
    TARGET_ITEM_CF,
    TARGET_USER_CF,
    collaborative_filtering_ctes,
    query,
    rating_matrix,
)

_CANDIDATES = f"select distinct business_id from matrix where {IS_TARGET}"


def _graph_edges_sql(axis: str) -> str:
    return f"""select id as {axis}_id, other_id as neighbor_id, rank, overlap, similarity
        from {axis}_neighbors"""


def _normalized_co_ratings_sql(axis: str, feature: str, where: str) -> str:
    return f"""select a.id, b.id as other_id, a.feature as {feature},
        a.c / nullif(a.norm, 0) as weight, b.c / nullif(b.norm, 0) as other_weight
        from {axis}_entries a join {axis}_entries b on a.feature = b.feature and a.id != b.id
        where {where}"""


USER_SIMILARITY = query(
    MATRIX,
    TARGET_USER_CF,
    """select id as user_id, other_id, c.overlap, c.similarity, rank as neighbor_rank
    from user_cosines c left join user_neighbors using (id, other_id)""",
)

ITEM_NEIGHBORS = query(MATRIX, TARGET_ITEM_CF, _graph_edges_sql("business"))
ALL_USER_NEIGHBORS = query(
    MATRIX, collaborative_filtering_ctes("user"), _graph_edges_sql("user")
)
SIMILAR_BUSINESSES = query(
    MATRIX, collaborative_filtering_ctes("business"), _graph_edges_sql("business")
)

_DELIVERED_MATRIX = (DELIVERED_REVIEWS, rating_matrix("all_reviews"))
REFRESH_USER_NEIGHBORS = query(
    *_DELIVERED_MATRIX, collaborative_filtering_ctes("user"), _graph_edges_sql("user")
)
REFRESH_SIMILAR_BUSINESSES = query(
    *_DELIVERED_MATRIX,
    collaborative_filtering_ctes("business"),
    _graph_edges_sql("business"),
)

LOOKUP_PAIR_SIMILARITY = query(
    MATRIX,
    collaborative_filtering_ctes(
        "user", where="a.id in (select first_id from pair_requests)"
    ),
    collaborative_filtering_ctes("business"),
    """known as (
        select 'user' as kind, * from user_cosines
        union all select 'business', * from business_cosines)""",
    """select request_id, similarity is not null as found, coalesce(similarity, 0) as similarity
    from pair_requests r
    left join known k on r.kind = k.kind and first_id = id and second_id = other_id""",
)

BUSINESS_COMMUNITIES = query(
    MATRIX,
    collaborative_filtering_ctes("business", k=3),
    """links as (
        select a.id, a.other_id
        from business_neighbors a join business_neighbors b on a.id = b.other_id and a.other_id = b.id),
    reached as (
        select distinct business_id, business_id as id from matrix
        union select business_id, other_id from reached join links using (id))""",
    """select business_id, min(id) as community_id, count(*) over (partition by min(id)) as members
    from reached group by business_id""",
)

USER_CO_RATINGS = query(
    MATRIX,
    TARGET_USER_CF,
    _normalized_co_ratings_sql("user", "business_id", "a.id in (from target_users)"),
)
USER_OVERLAPS = query(
    MATRIX, TARGET_USER_CF, "select id, other_id, overlap from user_cosines"
)
USER_COSINES = query(MATRIX, TARGET_USER_CF, "from user_cosines")
NEIGHBOR_CANDIDATES = query(
    MATRIX, TARGET_USER_CF, "from user_cosines where similarity > 0"
)
TARGET_NEIGHBORS = query(MATRIX, TARGET_USER_CF, _graph_edges_sql("user"))
CANDIDATE_BUSINESSES = query(MATRIX, _CANDIDATES)
BUSINESS_CO_RATINGS = query(
    MATRIX,
    TARGET_ITEM_CF,
    _normalized_co_ratings_sql("business", "user_id", f"b.id in ({_CANDIDATES})"),
)
BUSINESS_COSINES = query(MATRIX, TARGET_ITEM_CF, "from business_cosines")
