"""Message passing over the bipartite user-business rating graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators.predictions import exclude_rated
from dinelens.operators.ranking import top_k_per_group
from dinelens.operators.ratings import BUSINESSES, USERS, stack_axes
from dinelens.operators.skew import HotKeys, join_lookup
from dinelens.sources.storage import is_broadcastable, materialize

_ITERATIONS_PER_CHECKPOINT = 4


class WeightedEdges:
    """Materialized weighted edges ``(node, destination, weight)`` prepared for repeated joins.

    The join strategy (broadcasting the edges or salting hot nodes) is chosen once.
    """

    def __init__(self, edges: DataFrame) -> None:
        self._hot = None if is_broadcastable(edges) else HotKeys(edges, ["node"])
        self._links = (
            F.broadcast(edges) if self._hot is None else self._hot.scatter(edges)
        )

    def send(self, values: DataFrame) -> DataFrame:
        """Emit one weighted message per outgoing edge for each ``(node, value)``, preserving other columns."""
        if self._hot is None:
            joined = values.join(self._links, "node")
        else:
            joined = self._hot.replicate(values).join(
                self._links, ["node", self._hot.salt]
            )
        message_exprs = {
            "node": "destination as node",
            "value": "value * weight as value",
        }
        return joined.selectExpr(
            *(message_exprs.get(name, name) for name in values.columns)
        )


def aggregate_messages(messages: DataFrame) -> DataFrame:
    """Sum ``value``, grouping by all other columns."""
    group_keys = [name for name in messages.columns if name != "value"]
    return messages.groupBy(*group_keys).agg(F.expr("sum(value) as value"))


def evaluate_power_series(
    initial_values: DataFrame,
    coefficients: Sequence[float],
    forward: WeightedEdges,
    backward: WeightedEdges,
) -> DataFrame:
    """Return the sum over ``j`` of ``coefficients[j]`` times ``initial_values`` after ``j`` forward-backward passes.

    Horner's rule reduces this to a single chain of joins, whose lineage is truncated every few iterations.
    """

    def scale_initial(factor: float) -> DataFrame:
        return initial_values.withColumn("value", F.expr(f"value * {float(factor)}d"))

    total = scale_initial(coefficients[-1])
    for iteration, coefficient in enumerate(reversed(coefficients[:-1]), start=1):
        total = aggregate_messages(
            backward.send(aggregate_messages(forward.send(total))).unionByName(
                scale_initial(coefficient)
            )
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            total = materialize(total)
    return total


def recommend_by_random_walk(
    matrix: DataFrame,
    targets: DataFrame,
    n: int,
    min_stars: float = 4.0,
    damping: float = 0.85,
    steps: int = 20,
) -> DataFrame:
    """Return each target user's top ``n`` unrated businesses, scored by a random walk with restart.

    Edges are ratings of at least ``min_stars``. At each step, every node distributes a ``damping``
    fraction of its probability mass along its edges, and the target receives ``1 - damping``. Mass
    only reaches businesses after an odd number of hops, so only those terms are computed.
    """
    positive_ratings = stack_axes(matrix.where(f"stars >= {min_stars}"))
    degrees = positive_ratings.groupBy("axis", "id").count()
    edges = materialize(
        join_lookup(positive_ratings, degrees, ["axis", "id"]).selectExpr(
            "axis", "id as node", "feature as destination", "1 / count as weight"
        )
    )
    forward, backward = (
        WeightedEdges(edges.where(f"axis = '{axis.name}'").drop("axis"))
        for axis in (USERS, BUSINESSES)
    )
    initial_values = materialize(
        targets.distinct().selectExpr("user_id", "user_id as node", "1d as value")
    )
    coefficients = [
        damping**hops * (1 if hops == steps else 1 - damping)
        for hops in range(1, steps + 1, 2)
    ]
    mass = aggregate_messages(
        forward.send(
            evaluate_power_series(initial_values, coefficients, forward, backward)
        )
    )
    scores = mass.selectExpr("user_id", "node as business_id", "value as score").where(
        "score > 0"
    )
    order_by = [F.expr("rint(score * 1e12)").desc(), "business_id"]
    return top_k_per_group(
        exclude_rated(scores, matrix), ["user_id"], order_by, n
    ).select("user_id", "rank", "business_id", "score")
