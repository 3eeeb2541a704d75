"""Cosine similarity of mean-centered rating vectors.

A vector of ``n`` ratings is centered as ``n * stars - sum(stars)``. Scaling by ``n`` leaves the
cosine unchanged and keeps all sums exact for integer ratings, so a similarity does not depend on
row order and rounding error never makes a true zero slightly positive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.functions.numbers import round_coefficient
from dinelens.operators.ratings import USERS, Axis, stack_axes, join_summary
from dinelens.operators.skew import join_lookup, join_many_to_many, filter_by_ids
from dinelens.sources.buckets import is_bucketed
from dinelens.sources.storage import materialize, share

_CENTERED = ("id", "feature", "ratings * stars - total as deviation", "squares")


def profiles(entries: DataFrame, *keys: str) -> DataFrame:
    """Compute each vector's count (``ratings``), sum (``total``) and centered sum of ``squares``."""
    squares_sql = "count(*) * (count(*) * sum(stars * stars) - sum(stars) * sum(stars))"
    return entries.groupBy(*keys).agg(
        F.expr("count(*) as ratings"),
        F.expr("sum(stars) as total"),
        F.expr(
            f"if(min(stars) = max(stars), 0d, greatest({squares_sql}, 0d)) as squares"
        ),
    )


def compute_deviations(matrix: DataFrame, axis: Axis) -> DataFrame:
    """Return the mean-centered matrix as ``(id, feature, deviation, squares)``."""
    entries = axis.entries(matrix)
    return join_summary(
        entries, profiles(entries, "id"), "id", is_bucketed(matrix, axis.id)
    ).selectExpr(*_CENTERED)


def compute_overlapping_deviations(
    matrix: DataFrame, axis: Axis, features: DataFrame, min_overlap: int
) -> DataFrame:
    """Compute only the deviations needed to compare against vectors limited to ``features``.

    Two semi-joins prune the matrix first: to the entries for those features, and then to the
    vectors that have at least ``min_overlap`` of them. Means and norms are computed only for those
    vectors, and only the filtered entries are centered.
    """
    entries = axis.entries(matrix)
    overlapping = share(filter_by_ids(entries, features, "feature"))
    candidate_ids = share(
        overlapping.groupBy("id")
        .count()
        .where(f"count >= {int(min_overlap)}")
        .select("id")
    )
    candidate_profiles = share(
        profiles(filter_by_ids(entries, candidate_ids, "id"), "id")
    )
    return join_lookup(overlapping, candidate_profiles, ["id"]).selectExpr(*_CENTERED)


def cosine(dot_product: str, squares: str = "squares * other_squares") -> Column:
    """Divide a dot product by both norms and round to 12 decimals; null if either norm is zero."""
    return round_coefficient(f"try_divide({dot_product}, sqrt({squares}))")


def with_other_prefix(entries: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Prefix all columns except the join keys with ``other_`` to prepare for a self-join."""
    return entries.toDF(
        *(name if name in join_keys else f"other_{name}" for name in entries.columns)
    )


def get_co_ratings_for_ids(
    matrix: DataFrame,
    axis: Axis,
    sources: DataFrame | None = None,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return the co-ratings between the given ``sources`` or ``candidates`` and all other vectors."""
    if sources is None and candidates is None:
        raise ValueError(
            "list sources or candidates; NeighborSearch compares all with all"
        )
    if sources is None:
        entries = share(compute_deviations(matrix, axis))
    else:
        features = share(filter_by_ids(matrix, sources, axis.id).select(axis.feature))
        entries = share(compute_overlapping_deviations(matrix, axis, features, 1))
    candidate_entries = with_other_prefix(
        filter_by_ids(entries, candidates, "id"), ["feature"]
    )
    return join_many_to_many(
        filter_by_ids(entries, sources, "id"), candidate_entries, ["feature"]
    ).where("id != other_id")


def compute_similarities(co_ratings: DataFrame, min_overlap: int) -> DataFrame:
    """Aggregate co-ratings into ``(id, other_id, overlap, similarity)``, keeping non-positive similarities.

    Only the dot product is limited to the shared features. The norms cover the full vectors.
    """
    return (
        co_ratings.groupBy("id", "other_id")
        .agg(
            F.expr("count(*) as overlap"),
            F.expr("sum(deviation * other_deviation) as dot"),
            F.expr("max(squares * other_squares) as squares"),
        )
        .where(f"overlap >= {int(min_overlap)}")
        .select(
            "id", "other_id", "overlap", cosine("dot", "squares").alias("similarity")
        )
    )


def lookup_similarities(
    requests: DataFrame,
    matrix: DataFrame,
    min_user_overlap: int,
    min_business_overlap: int,
) -> DataFrame:
    """Return ``found`` and ``similarity`` for each ``(request_id, kind, first_id, second_id)`` request.

    Each distinct pair is computed once, by looking up the entries of its shorter vector in the
    longer one. A request involving a very popular business therefore costs no more than any other.
    """
    pair_keys = ["axis", "low", "high"]
    normalized_requests = requests.selectExpr(
        "request_id",
        "kind as axis",
        "least(first_id, second_id) as low",
        "greatest(first_id, second_id) as high",
    )
    entries = stack_axes(matrix)
    vector_profiles = (
        profiles(entries, "axis", "id")
        .where("squares > 0")
        .selectExpr("axis", "id", "struct(ratings, id, total, squares) as profile")
    )
    pairs = normalized_requests.where("low < high").select(*pair_keys).distinct()
    for side in ("low", "high"):
        pairs = join_lookup(
            pairs, vector_profiles.toDF("axis", side, f"{side}_profile"), ["axis", side]
        )
    pairs = materialize(
        pairs.selectExpr(
            *pair_keys,
            "least(low_profile, high_profile) as a",
            "greatest(low_profile, high_profile) as b",
        )
    )

    shorter_vector_entries = join_many_to_many(
        pairs.selectExpr("*", "a.id as id"), entries, ["axis", "id"]
    )
    probes = shorter_vector_entries.selectExpr(
        *pair_keys, "a", "b", "b.id as id", "feature", "stars as a_stars"
    )
    similarities = (
        join_lookup(probes, entries, ["axis", "id", "feature"])
        .groupBy(*pair_keys)
        .agg(
            F.expr("count(*) as overlap"),
            F.expr(
                "sum((a.ratings * a_stars - a.total) * (b.ratings * stars - b.total)) as dot"
            ),
            F.expr("max(a.squares * b.squares) as squares"),
        )
        .where(
            f"overlap >= if(axis = '{USERS.name}', {min_user_overlap}, {min_business_overlap})"
        )
        .select(*pair_keys, cosine("dot", "squares").alias("similarity"))
    )
    return join_lookup(normalized_requests, similarities, pair_keys, "left").selectExpr(
        "request_id",
        "similarity is not null as found",
        "nvl(similarity, 0d) as similarity",
    )
