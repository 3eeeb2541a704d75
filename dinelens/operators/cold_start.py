"""Content-based cold-start predictions for businesses with too few raters, using review terms."""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.functions.sparse import Tile, build_indicator_tiles, inner_products
from dinelens.operators import blocks
from dinelens.operators.corpus import filter_long_reviews
from dinelens.operators.lexicon import Lexicon
from dinelens.operators.predictions import get_top_predictions
from dinelens.operators.ranking import top_k_per_group
from dinelens.operators.ratings import RATING_KEYS
from dinelens.operators.skew import join_lookup, filter_by_ids
from dinelens.sources.storage import materialize, materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum size of a panel, the hash bucket of a target user's ratings compared together.
PANEL_RATINGS = 10_000

_CELLS_AT_ONCE = 1 << 20
_BYTES_PER_NEIGHBOR = 100
_BYTES = "nvl(sum(100 + 50 * size(features)), 0)"


def build_term_profiles(
    reviews: DataFrame, lexicon: Lexicon, min_chars: int
) -> DataFrame:
    """Build a sparse vector per business: terms as ``features``, distinct long review counts as ``weights``."""
    texts = (
        filter_long_reviews(reviews, min_chars)
        .where("business_id is not null")
        .select("business_id", "review_id", "text")
    )
    mentions = lexicon.find(texts).selectExpr(
        "business_id", "review_id", "explode(array_distinct(matches)) as term"
    )
    return (
        mentions.groupBy("business_id", "term")
        .agg(F.expr("double(count(distinct review_id)) as hits"))
        .groupBy("business_id")
        .agg(
            F.expr("collect_list(struct(term, hits)) as cells"),
            F.expr("sum(hits * hits) as squares"),
        )
        .selectExpr(
            "business_id", "cells.term as features", "cells.hits as weights", "squares"
        )
    )


def recommend_from_profiles(
    profiles: DataFrame,
    matrix: DataFrame,
    visits: DataFrame,
    target_users: DataFrame,
    k: int,
    min_support: int,
    n: int,
) -> DataFrame:
    """Return each target user's top ``n`` unvisited businesses outside the matrix, ranked by ``get_top_predictions``.

    A prediction is the mean of the user's stars for the ``k`` businesses with the most similar profiles,
    weighted by cosine similarity. The rated profiles of thousands of users fit in one block, and each
    cold-start profile is shuffled once per block. Tasks emit only candidates that can reach the top ``n``,
    unless the user has so many ratings that neighbors must be merged across several panels.
    """
    profiles = materialize(profiles)
    cold, cold_bytes, cold_count = materialize_with_metrics(
        profiles.join(matrix.select("business_id").distinct(), "business_id", "anti"),
        _BYTES,
        "count(*)",
    )
    visited = filter_by_ids(
        visits.select(*RATING_KEYS), target_users, "user_id"
    ).distinct()
    visited = materialize(
        filter_by_ids(visited, cold.select("business_id"), "business_id")
    )
    ratings = materialize(filter_by_ids(matrix, target_users, "user_id"))
    users = (
        ratings.groupBy("user_id")
        .agg(F.expr(f"ceil(count(*) / {PANEL_RATINGS}) as panels"))
        .join(visited.groupBy("user_id").count(), "user_id", "left")
        .selectExpr("user_id", "panels", f"{n} + nvl(count, 0) as depth")
    )
    rated = join_lookup(
        join_lookup(ratings, users, ["user_id"]), profiles, ["business_id"]
    ).selectExpr(
        "*", "concat(pmod(xxhash64(business_id), panels), ' ', user_id) as panel"
    )
    rated, rated_bytes, multi_panel_count = materialize_with_metrics(
        rated, _BYTES, "count_if(panels > 1)"
    )

    # Multi-panel users emit neighbors for every cold-start business, so both size estimates allow for that output.
    rated_side = blocks.JoinSide(
        rated,
        "panel",
        rated_bytes + multi_panel_count * blocks.BLOCK_BYTES // PANEL_RATINGS,
    )
    cold_side = blocks.JoinSide(
        cold,
        "business_id",
        cold_bytes + bool(multi_panel_count) * cold_count * k * _BYTES_PER_NEIGHBOR,
    )
    schema = rated.selectExpr(
        *RATING_KEYS, "business_id as other_id", "stars", "squares as similarity"
    ).schema
    neighbors = blocks.block_cross_join(
        rated_side, cold_side, partial(_neighbors_in_block, k, min_support), schema
    )
    predictions = (
        top_k_per_group(neighbors, RATING_KEYS, [F.desc("similarity"), "other_id"], k)
        .groupBy(*RATING_KEYS)
        .agg(
            F.expr("sum(similarity * stars) / sum(similarity) as prediction"),
            F.expr("count(*) as support"),
        )
        .where(f"support >= {min_support}")
    )
    return get_top_predictions(
        join_lookup(predictions, visited, RATING_KEYS, "anti"), n
    )


def _neighbors_in_block(
    k: int, min_support: int, rated: pa.Table, cold: pa.Table
) -> pa.Table:
    rated, cold = rated.sort_by(
        [("panel", "ascending"), ("business_id", "ascending")]
    ), cold.sort_by("business_id")
    indicator_tiles = build_indicator_tiles(
        *(side["features"].combine_chunks() for side in (cold, rated))
    )
    cold_tile, rated_tile = (
        tile._replace(values=side["weights"].combine_chunks().flatten().to_numpy())
        for tile, side in zip(indicator_tiles, (cold, rated))
    )
    stars, squares, depths, panel_counts = (
        rated[name].to_numpy() for name in ("stars", "squares", "depth", "panels")
    )
    panel_ids = rated["panel"].combine_chunks().dictionary_encode().indices.to_numpy()

    matches = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(panel_ids, prepend=-1)), len(rated)]
    ):
        batches = _iter_top_k_similar(
            cold_tile,
            cold["squares"].to_numpy(),
            rated_tile.between(start, end),
            squares[start:end],
            k,
        )
        if panel_counts[start] == 1:
            batches = _contenders(batches, stars[start:end], min_support, depths[start])
        for businesses, neighbors, similarities in batches:
            row_idx, col_idx = np.nonzero(similarities > 0)
            matches.append(
                (
                    businesses[row_idx],
                    start + neighbors[row_idx, col_idx],
                    similarities[row_idx, col_idx],
                )
            )

    businesses, neighbors, similarities = map(np.concatenate, zip(*matches))
    user_ids, neighbor_ids, neighbor_stars = (
        rated[name].take(neighbors) for name in ("user_id", "business_id", "stars")
    )
    columns = [
        user_ids,
        cold["business_id"].take(businesses),
        neighbor_ids,
        neighbor_stars,
        similarities,
    ]
    return pa.table(
        columns, ["user_id", "business_id", "other_id", "stars", "similarity"]
    )


def _iter_top_k_similar(
    candidates: Tile,
    candidate_squares: np.ndarray,
    rated_tile: Tile,
    squares: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of candidate indices, their ``k`` nearest neighbors in ``rated_tile`` and cosine similarities."""
    batch_size = _CELLS_AT_ONCE // max(rated_tile.size, 256) + 1
    for start, end in pairwise(
        [*range(0, candidates.size, batch_size), candidates.size]
    ):
        dot_products = inner_products(candidates.between(start, end), rated_tile)
        similarities = (
            np.floor(
                dot_products
                / np.sqrt(np.outer(candidate_squares[start:end], squares))
                * 1e12
                + 0.5
            )
            / 1e12
        )
        nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :k]
        yield np.arange(start, end), nearest, np.take_along_axis(
            similarities, nearest, axis=1
        )


def _contenders(
    batches: Iterator[tuple[np.ndarray, ...]],
    stars: np.ndarray,
    min_support: int,
    depth: int,
) -> list[tuple[np.ndarray, ...]]:
    """Return the top ``depth`` candidates by predicted rating across all batches, subject to ``min_support``."""
    top_candidates = []
    for batch in batches:
        businesses, neighbors, similarities = map(
            np.concatenate, zip(*top_candidates, batch)
        )
        support = (similarities > 0).sum(axis=1)
        predictions = (similarities * stars[neighbors]).sum(axis=1) / np.where(
            support, similarities.sum(axis=1), 1
        )
        order = np.lexsort((businesses, -support, -np.rint(predictions * 1e9)))
        top_idx = order[support[order] >= min_support][:depth]
        top_candidates = [
            (businesses[top_idx], neighbors[top_idx], similarities[top_idx])
        ]
    return top_candidates
