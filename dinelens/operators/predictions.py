"""Rating prediction using the similarity-weighted mean of the neighbors' raw star ratings.

Shared by the user-based and item-based recommenders. ``neighbors`` has columns
``(id, other_id, similarity, rank)`` for a given axis. A *vote* is a neighbor's rating of a
feature, which contributes to the prediction for ``(id, feature)``.
"""

from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinelens.functions.block_sums import vote_sums
from dinelens.operators.locality import join_in_blocks, compute_locality_keys
from dinelens.operators.ranking import top_k_per_group
from dinelens.operators.ratings import RATING_KEYS, USERS, Axis
from dinelens.operators.skew import join_and_group, join_lookup, join_many_to_many
from dinelens.sources.storage import (
    is_broadcastable,
    materialize,
    materialize_with_metrics,
    share,
)

PROLIFIC = 500


def join_neighbor_ratings(
    neighbors: DataFrame, matrix: DataFrame, axis: Axis
) -> DataFrame:
    """Join each neighbor row to that neighbor's ratings, adding ``feature`` and ``stars``."""
    return join_many_to_many(
        share(neighbors), _as_neighbor_ratings(matrix, axis), ["other_id"]
    )


def exclude_rated(rows: DataFrame, matrix: DataFrame) -> DataFrame:
    """Drop user-business pairs that already have a rating."""
    return rows.join(matrix.select(*RATING_KEYS), list(RATING_KEYS), "anti")


def predict_unrated(
    neighbors: DataFrame,
    matrix: DataFrame,
    axis: Axis,
    min_support: int,
    fan_out: int = 0,
    users: int | None = None,
) -> DataFrame:
    """Return ``prediction`` and ``support`` for all unrated pairs with at least ``min_support`` votes.

    A prolific vector (more than ``PROLIFIC`` ratings) can be a neighbor of every id, making the join
    quadratic. Since ``min_support - 1`` neighbors cannot produce a prediction on their own, up to that
    many prolific neighbors are deferred and joined only on features that another neighbor has rated.

    ``fan_out`` is the estimated number of votes per rating and is only used to size tasks. ``users`` is
    the approximate number of target users. With few users the vote count stays linear, so no
    neighbors are deferred.
    """
    ratings = _as_neighbor_ratings(matrix, axis)
    num_deferred = 0
    has_few_users = users is not None and users <= PROLIFIC
    if not has_few_users:
        prolific, num_prolific = materialize_with_metrics(
            ratings.groupBy("other_id").count().where(f"count > {PROLIFIC}"), "count(*)"
        )
        num_deferred = min(num_prolific, max(min_support - 1, 0))

    edges = _add_self_loops(neighbors)
    use_block_join = not has_few_users and not (
        is_broadcastable(edges) and is_broadcastable(ratings)
    )
    if num_deferred or use_block_join:
        edges = materialize(edges)
    if num_deferred:
        edges = _defer_prolific_neighbors(edges, prolific, num_deferred)
    if use_block_join:
        sums = _sum_votes_in_blocks(edges, ratings, axis, min_support)
    else:
        sums = _sum_votes(
            edges,
            ratings,
            axis,
            has_few_users,
            expected_votes=matrix.count() * fan_out if fan_out else 0,
        )
    if num_deferred:
        deferred_ratings = share(join_lookup(ratings, prolific, ["other_id"], "semi"))
        pending_sums = sums.where(f"support + size(late) >= {min_support}")
        if use_block_join:
            # Recomputing the block sums is cheaper than shuffling the sums that are already complete.
            pending_sums = pending_sums.where("size(late) > 0")
        for slot in range(num_deferred):
            pending_sums = _add_deferred_vote(pending_sums, deferred_ratings, slot)
        sums = (
            pending_sums.unionByName(sums.where("size(late) = 0"))
            if use_block_join
            else pending_sums
        )

    renamed = sums.withColumnsRenamed({"id": axis.id, "feature": axis.feature})
    return renamed.where(f"support >= {min_support}").selectExpr(
        *RATING_KEYS, "weighted / weight as prediction", "support"
    )


def get_votes_for_pairs(
    pairs: DataFrame, neighbors: DataFrame, matrix: DataFrame, axis: Axis
) -> DataFrame:
    """Return the votes for the given distinct user-business pairs. Materialize ``neighbors`` first."""
    target_pairs = pairs.selectExpr(
        *RATING_KEYS, f"{axis.id} as id", f"{axis.feature} as feature"
    )
    pair_neighbors = join_lookup(target_pairs, neighbors, ["id"])
    return join_lookup(
        pair_neighbors, _as_neighbor_ratings(matrix, axis), ["other_id", "feature"]
    ).drop("id", "feature")


def predict_pairs(
    rows: DataFrame,
    neighbors: DataFrame,
    matrix: DataFrame,
    axis: Axis,
    min_support: int,
) -> DataFrame:
    """Add ``prediction`` and ``support`` columns. The prediction is null below ``min_support`` votes."""
    predictions = (
        get_votes_for_pairs(
            rows.select(*RATING_KEYS).distinct(), neighbors, matrix, axis
        )
        .groupBy(*RATING_KEYS)
        .agg(
            F.expr("sum(similarity * stars) / sum(similarity) as prediction"),
            F.expr("count(*) as support"),
        )
    )
    return join_lookup(rows, predictions, RATING_KEYS, "left").selectExpr(
        *rows.columns,
        f"if(support >= {min_support}, prediction, null) as prediction",
        "nvl(support, 0) as support",
    )


def get_top_predictions(predictions: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` predictions, breaking ties by higher support, then lower business id."""
    order_by = [
        F.expr("rint(prediction * 1e9)").desc(),
        F.desc("support"),
        "business_id",
    ]
    return top_k_per_group(predictions, ["user_id"], order_by, n).select(
        "user_id", "rank", "business_id", "prediction", "support"
    )


def get_first_businesses(rows: DataFrame, n: int, *by: str) -> DataFrame:
    """Return each user's first ``n`` rows by business id, as a deterministic sample for reports."""
    return top_k_per_group(rows, [*by, "user_id"], ["business_id"], n)


def _as_neighbor_ratings(matrix: DataFrame, axis: Axis) -> DataFrame:
    return axis.entries(matrix).withColumnRenamed("id", "other_id")


def _add_self_loops(neighbors: DataFrame) -> DataFrame:
    """Add a self-loop with null similarity for each id to flag the features it has already rated.

    This detects rated pairs during vote aggregation and avoids a second shuffle of the sums.
    """
    neighbor_expr = "struct(other_id, similarity)"
    with_self_loop_expr = (
        f"array({neighbor_expr}, struct(id as other_id, double(null) as similarity))"
    )
    return neighbors.selectExpr(
        "id", f"inline(if(rank = 1, {with_self_loop_expr}, array({neighbor_expr})))"
    )


def _sum_votes(
    edges: DataFrame,
    ratings: DataFrame,
    axis: Axis,
    has_few_users: bool,
    expected_votes: int,
) -> DataFrame:
    """Sum the votes per unrated pair.

    Large inputs are partitioned by user, because the top predictions are later selected per user.
    If ``has_few_users``, the target users' side has few rows per neighbor, so a lookup join is used.
    """
    passthrough_cols = edges.drop("id", "other_id", "similarity").columns
    if has_few_users:
        join_sides = (ratings, share(edges)) if axis is USERS else (edges, ratings)
        grouped_votes = join_lookup(*join_sides, ["other_id"]).groupBy("id", "feature")
    elif axis is USERS or not expected_votes:
        grouped_votes = join_and_group(
            share(edges),
            ratings,
            ["other_id"],
            ["id", "feature", *passthrough_cols],
            expected_votes,
        )
    else:
        grouped_votes = join_and_group(
            ratings,
            materialize(edges),
            ["other_id"],
            ["feature", "id", *passthrough_cols],
            expected_votes,
        )
    return _aggregate_votes(grouped_votes)


def _sum_votes_in_blocks(
    edges: DataFrame, ratings: DataFrame, axis: Axis, min_support: int
) -> DataFrame:
    """Sum votes for pairs that can reach ``min_support``, partitioning by user to avoid shuffling votes."""
    passthrough_schema = edges.drop("id", "other_id", "similarity").schema
    if axis is USERS:
        left, right, by, locality_keys = (
            edges,
            ratings,
            ("id", "feature"),
            compute_locality_keys(ratings, "other_id", "feature"),
        )
    else:
        left, right, by, locality_keys = (
            ratings,
            edges,
            ("feature", "id"),
            compute_locality_keys(ratings, "feature", "other_id"),
        )

    def join_and_aggregate(rows: DataFrame) -> DataFrame:
        return _aggregate_votes(
            join_and_group(rows, right, ["other_id"], [*by, *passthrough_schema.names])
        ).select(*by, *schema.names)

    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL("weighted double, weight double, support bigint"),
        ]
    )
    aggregate_block = partial(vote_sums, min_support=min_support)
    return join_in_blocks(
        left,
        right,
        ["other_id"],
        by,
        locality_keys,
        aggregate_block,
        join_and_aggregate,
        schema,
    )


def _aggregate_votes(grouped_votes: GroupedData) -> DataFrame:
    return grouped_votes.agg(
        F.expr("sum(similarity * stars) as weighted"),
        F.expr("sum(similarity) as weight"),
        F.expr("count(*) as support"),
        F.expr("any(similarity is null) as rated"),
    ).where("not rated")


def _defer_prolific_neighbors(
    neighbors: DataFrame, prolific: DataFrame, count: int
) -> DataFrame:
    """Move each id's ``count`` most prolific neighbors into a ``late`` array column on its remaining rows."""
    prolific_neighbors = join_lookup(
        neighbors.where("id != other_id"), prolific, ["other_id"]
    )
    deferred = materialize(
        top_k_per_group(
            prolific_neighbors, ["id"], [F.desc("count"), "other_id"], count
        )
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(struct(other_id, similarity))) as late"))
    )
    edges = (
        join_lookup(neighbors, deferred, ["id"], "left")
        .withColumn("late", F.expr("nvl(late, array())"))
        .where("not array_contains(late.other_id, other_id)")
    )
    return edges if is_broadcastable(deferred) else materialize(edges)


def _add_deferred_vote(sums: DataFrame, ratings: DataFrame, slot: int) -> DataFrame:
    # Use the row's own id as the join key for an empty slot, since null keys would skew the join.
    keyed_sums = sums.selectExpr(
        "*", f"nvl(get(late, {slot}).other_id, id) as other_id"
    )
    similarity_expr = f"if(stars is null, 0d, nvl(get(late, {slot}).similarity, 0d))"
    return keyed_sums.join(ratings, ["other_id", "feature"], "left").selectExpr(
        "id",
        "feature",
        "late",
        f"weighted + {similarity_expr} * nvl(stars, 0d) as weighted",
        f"weight + {similarity_expr} as weight",
        f"support + int({similarity_expr} > 0) as support",
    )
