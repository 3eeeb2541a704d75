"""Cosine nearest-neighbor search that avoids a quadratic self-join on high-frequency features.

A plain self-join of the matrix would pair all raters of a business, or all businesses of a user,
which is quadratic in the size of the largest such group. Features are therefore split by frequency:

* A feature present in more than ``CROWD`` vectors is a *hub*. Each vector stores its hubs in a
  short array, and those entries are never joined to each other.
* Pairs that share a non-hub feature are found by the join, whose size is now linear in the number
  of ratings. Joined rows include both hub arrays, so their similarity covers all features.
* Pairs that share only hubs are found with a prefix index over the arrays, which scores each pair
  at most once and emits only as many pairs as can still qualify for the result.

The arrays are wide enough for all but ``CROWD`` vectors, capped at ``MAX_WIDTH``. Wider vectors join on
their least frequent hubs. With so few of them, the fan-out per entry is no higher than for other features.

Large joins run within tasks that hold all rows of their sources, and each task emits only the pairs
that can reach the top k.

The result is exact. With a single hub and a minimum overlap of two, no hub-only pair can qualify,
so the index search is skipped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinelens.functions.block_sums import nearest_pairs
from dinelens.operators.locality import join_in_blocks, compute_locality_keys
from dinelens.operators.prefix_index import PrefixIndex
from dinelens.operators.ranking import with_global_row_number, top_k_per_group
from dinelens.operators.ratings import Axis
from dinelens.operators.search import (
    LENGTH,
    split_into_equal_tiles,
    keep_top_matches,
    scan_tiles,
)
from dinelens.operators.similarity import (
    with_other_prefix,
    cosine,
    compute_deviations,
    compute_overlapping_deviations,
)
from dinelens.operators.skew import join_and_group, join_lookup, filter_by_ids
from dinelens.sources.storage import (
    input_bytes,
    is_broadcastable,
    materialize,
    materialize_with_metrics,
    share,
)

CROWD = 500

# The least frequent hubs are joined like regular features as long as the join grows by at most
# this fraction, which is cheaper than searching them.
JOIN_SLACK = 0.5

# Arrays of up to this many hubs are multiplied in generated code. Much wider ones would generate
# a method that is too large for the JVM to compile.
MAX_HUBS = 10

# Maximum hub array length, which bounds the size of every row and search task.
MAX_WIDTH = 500

# Approximate search is calibrated on a sample of PROBES sources. It must recover SIMILARITY_GOAL of
# their exact neighbors' total similarity, and find a neighbor for COVERAGE_GOAL of those that have one.
PROBES = 400
SIMILARITY_GOAL = 0.93
COVERAGE_GOAL = 0.99

_SMALLEST_SIMILARITY = 1e-12
_UNLIMITED = 2**62
_IDS = "approx_count_distinct(id)"
_PAIR = ("id", "other_id")
_RESULT = (*_PAIR, "overlap", "similarity")


class NeighborSearch:
    """Cosine similarity search over the vectors along one axis of a matrix.

    ``sources`` lists the ids to find neighbors for, and ``candidates`` the ids that may be
    neighbors. Each is a single-column DataFrame and defaults to all ids. With ``sources``, only the
    vectors that overlap a source are mean-centered, unless the sources make up most of the matrix.

    Attributes:
        listed: Approximate number of ids in ``sources``, or else ``candidates``; ``None`` if neither is given.
    """

    def __init__(
        self,
        matrix: DataFrame,
        axis: Axis,
        min_overlap: int,
        sources: DataFrame | None = None,
        candidates: DataFrame | None = None,
    ) -> None:
        self._min_overlap = int(min_overlap)
        self._sources = sources
        self._candidates = candidates
        self.listed = None
        self._width = 0
        self._meetings = 0

        # The join is only quadratic for features frequent on both sides, so count them on the filtered side.
        if sources is not None:
            entries_to_count, self.listed = materialize_with_metrics(
                axis.entries(filter_by_ids(matrix, sources, axis.id)), _IDS
            )
            if self._few_listed or 2 * input_bytes(entries_to_count) < input_bytes(
                matrix
            ):
                centered = materialize(
                    compute_overlapping_deviations(
                        matrix, axis, entries_to_count.select("feature"), min_overlap
                    )
                )
            else:
                centered = materialize(compute_deviations(matrix, axis))
            sides = self._sides(centered)
        elif candidates is not None:
            centered = share(compute_deviations(matrix, axis))
            entries_to_count, self.listed = materialize_with_metrics(
                filter_by_ids(centered, candidates, "id"), _IDS
            )
            sides = centered, entries_to_count
        else:
            # A small matrix is not materialized after centering, so counting its raw entries is faster.
            centered = share(compute_deviations(matrix, axis))
            entries_to_count, sides = (
                axis.entries(matrix) if is_broadcastable(matrix) else centered
            ), (centered, centered)

        if not self._few_listed:
            feature_counts = share(entries_to_count.groupBy("feature").count())
            hub_threshold, num_hubs, self._meetings = _plan_feature_split(
                feature_counts
            )
            if num_hubs:
                sides = self._sides(
                    self._set_hubs_aside(
                        centered,
                        feature_counts.where(f"count > {hub_threshold}"),
                        num_hubs,
                    )
                )
        self._left, self._right = (side.where("squares > 0") for side in sides)

    def nearest(self, k: int, exhaustive: bool = True) -> DataFrame:
        """Return each source's ``k`` most similar candidates with a positive similarity.

        Returns ``(id, other_id, overlap, similarity, rank)``, breaking ties by lowest id. If
        ``exhaustive`` is false, the search for hub-only pairs is approximate, calibrated on a sample
        of sources to reach ``SIMILARITY_GOAL``. Similarity values are exact either way.
        """
        if self._width < self._min_overlap:
            return self._best_joined(k, contenders=False)
        pairs, queries = self._contenders(self._best_joined(k, contenders=True), k)
        queries, max_depth = materialize_with_metrics(queries, "nvl(max(depth), 1)")
        # Identical vectors always tie, so only those with the lowest ids can be selected.
        candidate_vectors = top_k_per_group(
            self._stock(), ["features", "weights", "squares"], ["id"], max_depth
        )
        if exhaustive:
            hub_matches = PrefixIndex(candidate_vectors, self._min_overlap).search(
                queries
            )
        else:
            hub_matches = self._sample_hubs(
                pairs, queries, materialize(candidate_vectors), k
            )
        return strongest(_add_hub_only_pairs(pairs, hub_matches), k)

    def above(self, threshold: float, granularity: float) -> DataFrame:
        """Return ``(id, other_id, overlap, similarity)`` for pairs whose estimated similarity reaches ``threshold``.

        Each pair appears once, lower id first. A co-rating that adds less than ``granularity`` to a
        cosine is stochastically rounded to 0 or ``granularity``, which keeps the estimate unbiased with
        a variance of at most ``granularity`` (Zadeh and Carlsson, "DIMSUM", 2013). Long vectors have
        many tiny contributions, so most of their co-ratings are dropped before the shuffle.
        """
        pairs = self._joined_pairs(*self._join_sides(), granularity)
        if self._width >= self._min_overlap:
            pairs = materialize(
                pairs.where(f"greatest(similarity, hub_similarity) >= {threshold}")
            )
            queries = filter_by_ids(self._hubs, self._sources, "id").selectExpr(
                "*", f"{_UNLIMITED} as depth", f"{threshold}d as floor"
            )
            pairs = _add_hub_only_pairs(
                pairs, PrefixIndex(self._stock(), self._min_overlap).search(queries)
            )
        return pairs.select(*_RESULT).where(
            f"id < other_id and similarity >= {threshold}"
        )

    @property
    def _few_listed(self) -> bool:
        """Whether one side has too few ids for any feature to be a hub."""
        return self.listed is not None and self.listed <= CROWD

    def _set_hubs_aside(
        self, centered: DataFrame, hub_counts: DataFrame, num_hubs: int
    ) -> DataFrame:
        """Add each entry's ``hub`` index (null for non-hubs) and its vector's hub arrays."""
        hub_indices = with_global_row_number(
            hub_counts, [F.desc("count"), "feature"], num_hubs
        ).selectExpr("feature", "position as hub")
        entries = join_lookup(
            centered.where("squares > 0"), materialize(hub_indices), ["feature"], "left"
        )
        hub_entries, self._width = entries.where("hub is not null"), num_hubs
        if num_hubs > MAX_HUBS:
            hub_entries = share(hub_entries)
            self._width = min(max(MAX_HUBS, _choose_hub_width(hub_entries)), MAX_WIDTH)
        self._hubs = share(_build_hub_vectors(hub_entries, self._width))
        return share(join_lookup(entries, self._hubs.drop("squares"), ["id"], "left"))

    def _sides(self, entries: DataFrame) -> list[DataFrame]:
        """Return the source entries and the candidate entries."""
        return [
            entries if ids is None else share(filter_by_ids(entries, ids, "id"))
            for ids in (self._sources, self._candidates)
        ]

    def _stock(self) -> DataFrame:
        return filter_by_ids(self._hubs, self._candidates, "id")

    def _best_joined(self, k: int, contenders: bool) -> DataFrame:
        """Return the ranked top-k joined pairs or, with ``contenders``, an unranked superset of those ``_contenders`` keeps."""
        left, right, join_keys = self._join_sides()

        def join_and_score(sources: DataFrame) -> DataFrame:
            pairs = self._joined_pairs(sources, right, join_keys, whole=sources is left)
            return pairs if contenders else strongest(pairs.select(*_RESULT), k)

        if self._few_listed or (is_broadcastable(left) and is_broadcastable(right)):
            return join_and_score(left)
        extra_field = "hub_similarity double" if contenders else "rank bigint"
        schema = StructType.fromDDL(f"overlap bigint, similarity double, {extra_field}")
        aggregate = partial(
            nearest_pairs,
            k=int(k),
            min_overlap=self._min_overlap,
            contenders=contenders,
        )
        return join_in_blocks(
            left,
            right,
            join_keys,
            _PAIR,
            compute_locality_keys(left, "id", "feature"),
            aggregate,
            join_and_score,
            schema,
        )

    def _join_sides(self) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the source entries, the candidate entries renamed by ``with_other_prefix``, and the join keys."""
        left = self._left
        right = self._right
        join_keys = ["feature"]
        if self._width:
            # Entries stored in a hub array only join with hub entries that overflowed their own array.
            in_hub_array = "nvl(array_contains(features, hub), false)"
            is_overflow = f"hub is not null and not {in_hub_array}"
            join_flags = f"explode(if({is_overflow}, array(false, true), array(false)))"
            left = left.selectExpr("*", f"{join_flags} as aside").drop("hub")
            right = right.selectExpr("*", f"{in_hub_array} as aside").drop("hub")
            join_keys.append("aside")
        return left, with_other_prefix(right, join_keys), join_keys

    def _joined_pairs(
        self,
        left: DataFrame,
        right: DataFrame,
        join_keys: list[str],
        granularity: float = 0.0,
        whole: bool = True,
    ) -> DataFrame:
        """Return the full and hub-only similarity of pairs that share a feature outside their hub arrays.

        ``whole`` indicates that ``left`` contains all sources, and only affects task sizing.
        """

        def compute_products(met: DataFrame) -> DataFrame:
            products = _multiply(met.where("id != other_id"), self._width)
            return _sample_products(products, granularity) if granularity else products

        if self._few_listed:
            large_side, small_side = (
                (left, right) if self._sources is None else (right, left)
            )
            grouped = compute_products(
                join_lookup(large_side, small_side, join_keys)
            ).groupBy(*_PAIR)
        else:
            grouped = join_and_group(
                left,
                right,
                join_keys,
                _PAIR,
                self._meetings if whole else 0,
                compute_products,
            )
        return (
            grouped.agg(
                F.expr("count(*) + max(hub_overlap) as overlap"),
                F.expr("sum(product) + max(hub_dot) as dot"),
                F.expr(
                    f"max(if(hub_overlap >= {self._min_overlap}, hub_dot, 0d)) as hub_dot"
                ),
                F.expr("max(squares) as squares"),
            )
            .where(f"overlap >= {self._min_overlap}")
            .select(
                *_PAIR,
                "overlap",
                cosine("dot", "squares").alias("similarity"),
                cosine("hub_dot", "squares").alias("hub_similarity"),
            )
        )

    def _contenders(self, pairs: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
        """Return the joined pairs that can affect the top k, and each source's hub vector with search bounds.

        A source's ``floor`` is its ``k``-th best similarity so far. The index search only scores hubs,
        so a true neighbor can be outranked by ``k - 1`` others, the source itself and any joined
        candidates whose hub similarity exceeds their full similarity. This determines the search ``depth``.
        """
        pairs = materialize(pairs.where("similarity > 0 or hub_similarity > 0"))
        cutoffs = materialize(
            strongest(pairs, k)
            .where(f"rank = {k}")
            .selectExpr("id", "similarity as floor")
        )
        cutoff_expr = f"nvl(floor, {_SMALLEST_SIMILARITY})"
        candidate_pairs = materialize(
            join_lookup(pairs, cutoffs, ["id"], "left")
            .where(f"greatest(similarity, hub_similarity) >= {cutoff_expr}")
            .drop("floor")
        )
        overestimate_counts = (
            candidate_pairs.where("hub_similarity > similarity").groupBy("id").count()
        )
        queries = (
            filter_by_ids(self._hubs, self._sources, "id")
            .join(cutoffs, "id", "left")
            .join(overestimate_counts, "id", "left")
            .selectExpr(
                *self._hubs.columns,
                f"{k} + 1 + nvl(count, 0) as depth",
                f"{cutoff_expr} as floor",
            )
        )
        return candidate_pairs, queries

    def _sample_hubs(
        self, pairs: DataFrame, queries: DataFrame, candidate_vectors: DataFrame, k: int
    ) -> DataFrame:
        """Approximate the top pairs by hub similarity, scanning only a few tiles per source.

        Each hub's posting list is sorted by normalized weight. A source scans ``tile_budget`` tiles of
        its strongest hub, starting from the end that matches its weight's sign, half as many of its
        second strongest, and so on. The budget doubles until the sampled queries meet both quality goals.
        """
        postings = candidate_vectors.selectExpr(
            "id as other_id",
            "features",
            "weights",
            "squares",
            "inline(arrays_zip(features, weights)) as (shelf, weight)",
        )
        tiles = materialize(
            split_into_equal_tiles(postings, F.expr("-weight / sqrt(squares)"))
        )
        hubs_expr = "zip_with(features, weights, (f, w) -> (-abs(w) as pull, f as shelf, w >= 0 as likes))"

        def search(sources: DataFrame, tile_budget: int) -> DataFrame:
            top_hubs = sources.selectExpr(
                "*", f"posexplode(sort_array({hubs_expr})) as (i, hub)"
            ).where(f"i < {tile_budget}")
            with_tile_counts = join_lookup(
                top_hubs.select("*", "hub.shelf"),
                tiles.select("shelf", "tiles").distinct(),
                ["shelf"],
            )
            scan_ranges = with_tile_counts.selectExpr(
                *sources.columns,
                "shelf",
                f"{LENGTH} as reach",
                f"least(tiles, {tile_budget} div (i + 1)) as reads",
                "if(hub.likes, 0, tiles - reads) as first_tile",
                "first_tile + reads - 1 as last_tile",
            )
            hub_matches = scan_tiles(materialize(scan_ranges), tiles, self._min_overlap)
            return keep_top_matches(
                hub_matches.groupBy(*_PAIR, "depth", "overlap").agg(
                    F.expr("max(score) as score")
                )
            ).drop("depth")

        sample_queries = materialize(queries.orderBy(F.xxhash64("id")).limit(PROBES))
        sample_pairs = materialize(
            filter_by_ids(pairs, sample_queries.select("id"), "id")
        )

        def measure_quality(hub_matches: DataFrame) -> tuple[float, int]:
            neighbors = strongest(_add_hub_only_pairs(sample_pairs, hub_matches), k)
            return neighbors.selectExpr(
                "round(nvl(sum(similarity), 0d), 6)", "count_if(rank = 1)"
            ).first()

        (exact_total, exact_coverage), tile_budget = (
            measure_quality(
                PrefixIndex(candidate_vectors, self._min_overlap).search(sample_queries)
            ),
            1,
        )
        while True:
            total, coverage = measure_quality(search(sample_queries, tile_budget))
            if (
                total >= SIMILARITY_GOAL * exact_total
                and coverage >= COVERAGE_GOAL * exact_coverage
            ):
                return search(queries, tile_budget)
            tile_budget *= 2


def filter_positive_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs with a positive similarity, excluding self-pairs."""
    return pairs.where("similarity > 0 and id != other_id")


def strongest(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pairs per id by positive similarity, with their ``rank``."""
    return top_k_per_group(
        filter_positive_pairs(pairs), ["id"], [F.desc("similarity"), "other_id"], k
    )


def _add_hub_only_pairs(pairs: DataFrame, hub_matches: DataFrame) -> DataFrame:
    """Union the joined pairs with the hub matches that are not already among them."""
    hub_only_pairs = hub_matches.where("id != other_id").join(
        pairs, list(_PAIR), "anti"
    )
    return pairs.select(*_RESULT).unionByName(
        hub_only_pairs.withColumnRenamed("score", "similarity")
    )


def _plan_feature_split(feature_counts: DataFrame) -> tuple[int, int, int]:
    """Return the frequency above which a feature is a hub, the number of hubs and the join size."""
    bucket_bound = F.expr(
        f"shiftleft({CROWD}L, if(count > {CROWD}, length(bin((count - 1) div {CROWD})), 0))"
    )
    histogram = feature_counts.groupBy(bucket_bound).agg(
        F.count("*"), F.expr("sum(pow(count, 2))")
    )
    hub_threshold = CROWD
    num_hubs = 0
    join_size = 0.0
    max_join_size = 0.0
    for upper_bound, num_features, num_pairs in sorted(histogram.collect()):
        if upper_bound == CROWD:
            max_join_size = num_pairs * (1 + JOIN_SLACK)
        if not num_hubs and join_size + num_pairs <= max_join_size:
            hub_threshold = upper_bound
            join_size = join_size + num_pairs
        else:
            num_hubs += num_features
    return hub_threshold, num_hubs, int(join_size)


def _choose_hub_width(held: DataFrame) -> int:
    """Return the smallest hub array width that at most ``CROWD`` vectors exceed."""
    top_counts = (
        held.groupBy("id")
        .count()
        .orderBy(F.desc("count"))
        .select("count")
        .take(CROWD + 1)
    )
    return top_counts[CROWD][0] if len(top_counts) > CROWD else 0


def _build_hub_vectors(held: DataFrame, width: int) -> DataFrame:
    """Return each vector's most frequent hubs, sorted by hub index, as ``(id, features, weights, squares)``."""
    return (
        top_k_per_group(held, ["id"], ["hub"], width)
        .groupBy("id", "squares")
        .agg(F.expr("sort_array(collect_list(struct(hub, deviation))) as hubs"))
        .selectExpr(
            "id", "hubs.hub as features", "hubs.deviation as weights", "squares"
        )
    )


def _multiply(met: DataFrame, width: int) -> DataFrame:
    """Compute each co-rating's product, plus the dot product and overlap of the two hub arrays.

    The loop over narrow arrays is unrolled, because a lambda would disable whole-stage code generation.
    """
    other_weight = "get(other_weights, int(array_position(other_features, {})) - 1)"
    if width <= MAX_HUBS:
        terms = {
            f"hub_{i}": f"get(weights, {i}) * {other_weight.format(f'get(features, {i})')}"
            for i in range(width)
        }
        dot = " + ".join(["0d", *(f"nvl({name}, 0d)" for name in terms)])
        overlap = " + ".join(["0", *(f"nvl2({name}, 1, 0)" for name in terms)])
    else:
        terms = {"shared": "nvl(array_intersect(features, other_features), array())"}
        source_weight = "weights[int(array_position(features, f)) - 1]"
        dot = f"aggregate(shared, 0d, (s, f) -> s + {source_weight} * {other_weight.format('f')})"
        overlap = "size(shared)"
    return met.withColumns(
        {name: F.expr(term) for name, term in terms.items()}
    ).selectExpr(
        *_PAIR,
        "feature",
        "deviation * other_deviation as product",
        "squares * other_squares as squares",
        f"{dot} as hub_dot",
        f"{overlap} as hub_overlap",
    )


def _sample_products(met: DataFrame, granularity: float) -> DataFrame:
    min_product = f"{granularity} * sqrt(squares)"
    uniform_draw = "pmod(xxhash64(id, other_id, feature), 1073741824) / 1073741824"
    return met.where(
        f"id < other_id and abs(product) > {min_product} * {uniform_draw}"
    ).withColumn(
        "product", F.expr(f"sign(product) * greatest(abs(product), {min_product})")
    )
