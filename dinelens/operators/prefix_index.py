"""A prefix-filtering index for sparse vectors that scores each pair at most once.

Features are called *hubs* and are numbered from 1 in descending order of frequency. Each pair is
assigned to its least frequent shared hub. All other shared features then fall within both vectors'
*prefixes* up to that hub, so a vector is indexed under each of its hubs with only that prefix. The
product of the two prefix norms is an upper bound on the score, and the search stops once that bound
drops below the query's current threshold (Anastasiu and Karypis, "L2AP", ICDE 2014).

Two optimizations limit the worst-case cost:

* When the posting lists of the most frequent hubs largely overlap, they are merged into one *core*.
  This keeps the number of candidate comparisons from greatly exceeding the number of pairs.
* A posting list too large for one task is split into shards (the ``shelf`` column) by the signs of a
  few weights. An opposite sign or a missing weight cannot increase the score, which tightens the bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators.search import find_top_matches, get_max_candidates_per_task
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize

MAX_SIGNS = 4

# Separate hubs prune better than a merged core, so allow their estimated cost to be higher by this factor.
_CORE_SLACK = 1.1


class PrefixIndex:
    """An index of vectors ``(id, features, weights, squares)`` whose features are ascending hub numbers."""

    def __init__(self, vectors: DataFrame, min_overlap: int) -> None:
        vectors = materialize(vectors)
        self._min_overlap = min_overlap
        self.core = _choose_core_size(self._places(vectors), min_overlap)

        prefixes = self._prefixes(vectors)
        num_pivots_expr = f"least(greatest(ceil(log(3, count / {get_max_candidates_per_task()})), 0), {MAX_SIGNS})"
        pivots_expr = f"array_union(array(if(hub > {self.core}, hub, 1L)), sequence(1L, {MAX_SIGNS}L))"
        hub_pivots = (
            prefixes.groupBy("hub")
            .count()
            .selectExpr(
                "hub", f"slice({pivots_expr}, 1, int({num_pivots_expr})) as pivots"
            )
        )
        signs_expr = "transform(pivots, p -> int(sign(nvl(get(weights, int(array_position(features, p)) - 1), 0d))))"
        self._stock = (
            join_lookup(prefixes, hub_pivots, ["hub"])
            .withColumn("signs", F.expr(signs_expr))
            .withColumn(
                "shelf",
                F.expr(
                    f"hub * {3**MAX_SIGNS} + aggregate(signs, 0, (code, s) -> 3 * code + s + 1)"
                ),
            )
        )
        self._shelves = materialize(
            self._stock.select("hub", "shelf", "pivots", "signs").distinct()
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the top matches ``(id, other_id, overlap, score)`` for query vectors with ``depth`` and ``floor`` columns."""
        contribution_expr = "if(w * nvl(get(signs, int(array_position(pivots, f)) - 1), sign(w)) > 0, w * w, 0d)"
        upper_bound_expr = f"sqrt(aggregate(zip_with(features, weights, (f, w) -> {contribution_expr}), 0d, (s, g) -> s + g) / squares)"
        shard_queries = join_lookup(self._prefixes(queries), self._shelves, ["hub"])
        return find_top_matches(
            shard_queries.selectExpr(
                *queries.columns, "elsewhere", "shelf", f"{upper_bound_expr} as reach"
            ),
            self._stock.selectExpr(
                "shelf", "id as other_id", "features", "weights", "squares", "elsewhere"
            ),
            self._min_overlap,
        )

    def _places(self, vectors: DataFrame) -> DataFrame:
        """Explode vectors to one row per ``hub`` (at index ``i``) whose prefix can meet the minimum overlap."""
        return vectors.selectExpr("*", "posexplode(features) as (i, hub)").where(
            f"i >= {self._min_overlap - 1}"
        )

    def _prefixes(self, vectors: DataFrame) -> DataFrame:
        """Return each vector's prefixes, ending at its last core hub and at every later hub.

        The ``elsewhere`` column holds the remaining features.
        """
        prefix_ends = self._places(vectors).where(
            f"nvl(get(features, i + 1) > {self.core}, true)"
        )
        return prefix_ends.withColumns(
            {
                "hub": F.expr(f"greatest(hub, {self.core}L)"),
                "features": F.expr("slice(features, 1, i + 1)"),
                "weights": F.expr("slice(weights, 1, i + 1)"),
                "elsewhere": F.expr("slice(features, i + 2, size(features))"),
            }
        )


def _choose_core_size(postings: DataFrame, min_overlap: int) -> int:
    """Return the number of hubs to merge: the smallest power of two with a near-minimal comparison count.

    Collects one row per power-of-two bucket of hub numbers to the driver.
    """
    hub_counts = postings.groupBy("hub").agg(
        F.expr("count(*) as holders"), F.expr(f"count_if(i = {min_overlap - 1}) as new")
    )
    bucket = F.expr("if(hub = 1, 1L, shiftleft(1L, length(bin(hub - 1))))")
    bucket_stats = sorted(
        hub_counts.groupBy(bucket)
        .agg(F.sum("new"), F.expr("sum(pow(holders, 2))"))
        .collect()
    )
    core_vectors = 0
    non_core_pairs = sum(num_pairs for _, _, num_pairs in bucket_stats)
    cost_by_size = {1: non_core_pairs}
    for size, new_vectors, num_pairs in bucket_stats:
        core_vectors = core_vectors + new_vectors
        non_core_pairs = non_core_pairs - num_pairs
        cost_by_size[size] = core_vectors**2 + non_core_pairs
    return min(
        size
        for size, cost in cost_by_size.items()
        if cost <= _CORE_SLACK * min(cost_by_size.values())
    )
