"""User-based and item-based collaborative filtering over one rating matrix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelens.operators.neighbors import NeighborSearch, strongest
from dinelens.operators.predictions import (
    exclude_rated,
    predict_unrated,
    join_neighbor_ratings,
)
from dinelens.operators.ranking import with_global_row_number, top_k_per_group
from dinelens.operators.ratings import BUSINESSES, RATING_KEYS, USERS, Axis
from dinelens.operators.similarity import get_co_ratings_for_ids, compute_similarities
from dinelens.operators.skew import join_lookup, filter_by_ids
from dinelens.settings import DEFAULTS, Settings
from dinelens.sources.buckets import is_bucketed, prune_buckets
from dinelens.sources.storage import materialize, materialize_with_metrics, share


class Recommender:
    """User-based and item-based neighborhood recommenders.

    The matrix is read repeatedly, so it should be materialized. In all methods, ``targets`` is a
    DataFrame of user ids, and ``None`` means all users.
    """

    def __init__(self, matrix: DataFrame, settings: Settings = DEFAULTS) -> None:
        self.matrix = matrix
        self.settings = settings

    def ratings_of(self, targets: DataFrame | None) -> DataFrame:
        """Return the target users' ratings."""
        if targets is None:
            return self.matrix
        return share(filter_by_ids(self.matrix, targets, "user_id"))

    def businesses_of(self, targets: DataFrame) -> DataFrame:
        """Return the distinct businesses rated by any target user."""
        return self.ratings_of(targets).select("business_id").distinct()

    def user_neighbors(
        self, targets: DataFrame | None = None, exhaustive: bool = True
    ) -> DataFrame:
        """Return the nearest neighbors of each target user."""
        return self._user_search(targets).nearest(self.settings.neighbors, exhaustive)

    def business_neighbors(self, targets: DataFrame | None = None) -> DataFrame:
        """Return each business's nearest neighbors among the businesses rated by any target user."""
        return self._nearest_among(
            None if targets is None else self.ratings_of(targets)
        )

    def business_lists_for(self, targets: DataFrame) -> DataFrame:
        """Return the full neighbor lists of the businesses that can yield a prediction for a target user.

        A neighbor rated by a target ranks at least as high among the targets' businesses as among all
        businesses. So ``item_based``, which searches only that subset, predicts every pair that the full
        graph would. Only the businesses it returns are then compared with all others.
        """
        predicted_businesses = materialize(
            self.item_based(targets).select("business_id").distinct()
        )
        search = NeighborSearch(
            self.matrix,
            BUSINESSES,
            self.settings.min_business_overlap,
            sources=predicted_businesses,
        )
        return search.nearest(self.settings.neighbors)

    def user_based(self, targets: DataFrame | None = None) -> DataFrame:
        """Predict ratings for the targets' unrated businesses from the ratings of similar users."""
        search = self._user_search(targets)
        return self._predict(
            search.nearest(self.settings.neighbors), self.matrix, USERS, search.listed
        )

    def item_based(self, targets: DataFrame | None = None) -> DataFrame:
        """Predict ratings for the targets' unrated businesses from their own ratings of similar ones.

        Only businesses rated by some target can be neighbors, so a user's predictions depend on the other targets.
        """
        ratings, num_users = self._counted_ratings(targets)
        return self._predict(
            self._nearest_among(None if targets is None else ratings),
            ratings,
            BUSINESSES,
            num_users,
        )

    def from_graph(
        self, graph: DataFrame, axis: Axis, targets: DataFrame | None = None
    ) -> DataFrame:
        """Predict ratings for the targets' unrated businesses from a precomputed user or business neighbor graph.

        ``graph`` has columns ``(id, other_id, similarity, rank)``. No neighbor search runs, so the graph can be
        reused across requests, and a user's predictions do not depend on the other targets. If the matrix is
        bucketed by user, only the buckets of the targets and their contributing neighbors are read.
        """
        ratings, num_users = self._counted_ratings(targets)
        graph = graph.where(f"rank <= {self.settings.neighbors}")
        if axis is BUSINESSES:
            return self._predict(graph, ratings, BUSINESSES, num_users)
        neighbors = filter_by_ids(graph, targets, "id")
        ratings = self.matrix
        if targets is not None and is_bucketed(ratings, "user_id"):
            neighbors = materialize(neighbors)
            ratings = prune_buckets(
                ratings,
                neighbors.select(F.explode(F.array("id", "other_id"))),
                "user_id",
            )
        return self._predict(neighbors, ratings, USERS, num_users)

    def comparable_users(self, targets: DataFrame) -> DataFrame:
        """Return all users who meet the minimum overlap with a target. ``rank`` is null for non-neighbors."""
        co_ratings = get_co_ratings_for_ids(self.matrix, USERS, sources=targets)
        similarities = materialize(
            compute_similarities(co_ratings, self.settings.min_user_overlap)
        )
        ranks = strongest(similarities, self.settings.neighbors).select(
            "id", "other_id", "rank"
        )
        return similarities.join(ranks, ["id", "other_id"], "left")

    def neighbor_ratings(self, targets: DataFrame) -> DataFrame:
        """Return all ratings by each target's neighbors, with the neighbor's similarity."""
        return join_neighbor_ratings(
            self.user_neighbors(targets), self.matrix, USERS
        ).selectExpr(
            "id as user_id",
            "feature as business_id",
            "other_id as neighbor_id",
            "stars",
            "similarity",
        )

    def explain_user_based(self, targets: DataFrame) -> DataFrame:
        """Return the neighbor ratings contributing to each user-based prediction, with weights that sum to 1."""
        # A prediction has at most one vote per neighbor, which bounds the window partition size.
        pair_window = Window.partitionBy(*RATING_KEYS)
        weighted = exclude_rated(
            self.neighbor_ratings(targets), self.matrix
        ).withColumns(
            {
                "weight": F.col("similarity") / F.sum("similarity").over(pair_window),
                "support": F.count("*").over(pair_window),
            }
        )
        return weighted.where(f"support >= {self.settings.min_support}").drop("support")

    def blended(self, targets: DataFrame, reviews: DataFrame) -> DataFrame:
        """Return each target's recommendations: blended predictions first, then top-rated businesses as a fallback.

        Businesses the target has reviewed are excluded, whether or not the review is in the matrix.
        """
        list_length = self.settings.list_length
        visited = materialize(
            filter_by_ids(reviews.select(*RATING_KEYS), targets, "user_id").distinct()
        )
        predictions = (
            self.user_based(targets)
            .selectExpr(*RATING_KEYS, "prediction", "'user_based' as source")
            .union(
                self.item_based(targets).selectExpr(
                    *RATING_KEYS, "prediction", "'item_based'"
                )
            )
            .groupBy(*RATING_KEYS)
            .agg(
                F.expr("avg(prediction) as score"),
                F.expr("if(count(*) = 2, 'both', min(source)) as source"),
            )
        )
        order_by = [F.expr("rint(score * 1e9)").desc(), "business_id"]
        business_means = self.matrix.groupBy("business_id").agg(
            F.expr("avg(stars) as score")
        )
        fallback = get_top_unvisited(
            targets.distinct(), visited, business_means, order_by, list_length
        )
        candidates = exclude_rated(predictions, visited).union(
            fallback.selectExpr(*RATING_KEYS, "score", "'fallback'")
        )
        deduplicated = (
            candidates.groupBy(*RATING_KEYS)
            .agg(
                F.expr(
                    "min(struct(source = 'fallback' as is_fallback, score, source)) as offer"
                )
            )
            .select(*RATING_KEYS, "offer.*")
        )
        return top_k_per_group(
            deduplicated, ["user_id"], ["is_fallback", *order_by], list_length
        ).select("user_id", "rank", "business_id", "score", "source")

    def _nearest_among(self, ratings: DataFrame | None) -> DataFrame:
        rated_businesses = None if ratings is None else ratings.select("business_id")
        search = NeighborSearch(
            self.matrix,
            BUSINESSES,
            self.settings.min_business_overlap,
            candidates=rated_businesses,
        )
        return search.nearest(self.settings.neighbors)

    def _user_search(self, targets: DataFrame | None) -> NeighborSearch:
        return NeighborSearch(
            self.matrix, USERS, self.settings.min_user_overlap, sources=targets
        )

    def _counted_ratings(
        self, targets: DataFrame | None
    ) -> tuple[DataFrame, int | None]:
        """Return the targets' ratings and their approximate distinct user count."""
        if targets is None:
            return self.matrix, None
        return materialize_with_metrics(
            filter_by_ids(self.matrix, targets, "user_id"),
            "approx_count_distinct(user_id)",
        )

    def _predict(
        self,
        neighbors: DataFrame,
        ratings: DataFrame,
        axis: Axis,
        num_users: int | None,
    ) -> DataFrame:
        fan_out = self.settings.neighbors if num_users is None else 0
        return predict_unrated(
            neighbors, ratings, axis, self.settings.min_support, fan_out, num_users
        )


def get_top_unvisited(
    users: DataFrame,
    visited: DataFrame,
    businesses: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return each user's top ``n`` unvisited businesses from a single global ranking.

    Avoids a cross join of users and businesses: every result is at most ``n`` positions after the
    start of the ranking or after a visited business, and within the first ``n + visits`` positions.
    """
    businesses = with_global_row_number(businesses, order_by)
    positions = businesses.select("business_id", "position")
    visited_positions = join_lookup(
        visited.select(*RATING_KEYS), positions, ["business_id"]
    ).drop("business_id")
    range_starts = visited_positions.unionByName(
        users.selectExpr("user_id", "0L as position")
    )
    max_positions = range_starts.groupBy("user_id").agg(
        F.expr(f"count(*) - 1 + {n} as last")
    )
    unvisited_positions = (
        join_lookup(range_starts, max_positions, ["user_id"])
        .where("position < last")
        .selectExpr(
            "user_id",
            f"explode(sequence(position + 1, least(position + {n}, last))) as position",
        )
        .distinct()
        .join(visited_positions, ["user_id", "position"], "anti")
    )
    top_positions = top_k_per_group(unvisited_positions, ["user_id"], ["position"], n)
    return join_lookup(top_positions, businesses, ["position"]).drop("position")


def compare_predictions(
    old: DataFrame, new: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return each pair's old and new predictions with a ``status`` of added, removed, changed or same."""
    return (
        old.selectExpr(
            *RATING_KEYS, "prediction as old_prediction", "support as old_support"
        )
        .join(
            new.selectExpr(*RATING_KEYS, "prediction as new_prediction", "support"),
            list(RATING_KEYS),
            "full",
        )
        .selectExpr(
            "*",
            f"""case
                when old_prediction is null then 'added'
                when new_prediction is null then 'removed'
                when abs(new_prediction - old_prediction) > {tolerance} then 'changed'
                else 'same'
            end as status""",
        )
    )
