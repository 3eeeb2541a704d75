"""Task-level kernel for tiled top-k search: score a chunk of queries against consecutive tiles of one bucket."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from dinelens.functions.sparse import build_indicator_tiles, inner_products

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUERIES_AT_ONCE = 512

# Scores are rounded to 12 decimals, so a bound or estimate within this relative tolerance may still meet a threshold.
_MARGIN = 6e-13


class _Matches(NamedTuple):
    """Scored pairs. ``query`` indexes the queries, and ``other`` indexes the candidates sorted by id."""

    query: np.ndarray
    other: np.ndarray
    overlap: np.ndarray
    score: np.ndarray

    def best(self, limits: np.ndarray) -> "_Matches":
        """Return each query's top matches in rank order, up to its limit."""
        order = np.lexsort((self.other, -self.score, self.query))
        query_idx = self.query[order]
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            < limits[query_idx]
        ]
        return _Matches(*(column[top_idx] for column in self))


def scan_span(queries: pa.Table, stock: pa.Table, min_overlap: int) -> pa.Table:
    """Return each query's top ``(id, other_id, depth, overlap, score)`` rows from its range of candidate tiles.

    After each tile, a query with ``depth`` matches raises its threshold to the lowest of their scores. It then
    prunes any tile whose upper bound, based on the tile's largest vector norm, is below that threshold.
    """
    first_tile, last_tile, unit_bounds, limits = (
        queries[name].to_numpy()
        for name in ("first_tile", "last_tile", "reach", "depth")
    )
    thresholds = queries["floor"].to_numpy().copy()
    id_order = pc.sort_indices(stock["other_id"]).to_numpy()
    tile_ids = stock["tile"].to_numpy()[id_order]

    top_k = _Matches(*np.empty((3, 0), np.int64), np.empty(0))
    for tile_id in np.unique(tile_ids):
        candidate_idx = np.flatnonzero(tile_ids == tile_id)
        tile = stock.take(id_order[candidate_idx])
        can_qualify = _can_reach_threshold(
            unit_bounds * pc.max(tile["length"]).as_py(), thresholds
        )
        active_queries = np.flatnonzero(
            (first_tile <= tile_id) & (tile_id <= last_tile) & can_qualify
        )
        match_batches = [top_k]
        for start in range(0, len(active_queries), _QUERIES_AT_ONCE):
            query_idx = active_queries[start : start + _QUERIES_AT_ONCE]
            matches = _find_tile_matches(
                queries.take(query_idx), tile, thresholds[query_idx], min_overlap
            )
            match_batches.append(
                matches._replace(
                    query=query_idx[matches.query], other=candidate_idx[matches.other]
                ).best(limits)
            )
        top_k = _Matches(*map(np.concatenate, zip(*match_batches))).best(limits)
        match_counts = np.bincount(top_k.query, minlength=len(limits))
        thresholds[match_counts == limits] = top_k.score[
            np.cumsum(match_counts)[match_counts == limits] - 1
        ]

    columns = (
        queries["id"].take(top_k.query),
        stock["other_id"].take(id_order[top_k.other]),
        limits[top_k.query],
    )
    return pa.table(
        [*columns, top_k.overlap, top_k.score],
        ["id", "other_id", "depth", "overlap", "score"],
    )


def _find_tile_matches(
    queries: pa.Table, tile: pa.Table, thresholds: np.ndarray, min_overlap: int
) -> _Matches:
    """Find the pairs that meet their query's threshold and could rank in its top k for this tile."""

    def get_column_pair(name: str) -> list[pa.Array]:
        return [side[name].combine_chunks() for side in (queries, tile)]

    indicators = build_indicator_tiles(*get_column_pair("features"))
    overlaps = inner_products(*indicators)
    eligible = overlaps >= min_overlap
    pair_mask = None
    if (
        "elsewhere" in tile.column_names
        and (
            scored_elsewhere := inner_products(
                *build_indicator_tiles(*get_column_pair("elsewhere"))
            )
            > 0
        ).any()
    ):
        upper_bounds = np.outer(queries["reach"].to_numpy(), tile["length"].to_numpy())
        eligible = pair_mask = (
            eligible
            & ~scored_elsewhere
            & _can_reach_threshold(upper_bounds, thresholds[:, None])
        )
    weighted = (
        side._replace(values=weights.flatten().to_numpy())
        for side, weights in zip(indicators, get_column_pair("weights"))
    )
    dots = inner_products(*weighted, pair_mask)

    query_squares, candidate_squares = (
        squares.to_numpy() for squares in get_column_pair("squares")
    )
    estimates = np.where(eligible, dots, -np.inf)
    estimates *= query_squares[:, None] ** -0.5
    estimates *= candidate_squares**-0.5
    max_k = min(pc.max(queries["depth"]).as_py(), len(tile))
    cutoffs = np.maximum(np.partition(estimates, -max_k, axis=1)[:, -max_k], thresholds)
    rows, columns = np.nonzero(
        estimates > (cutoffs - 2 * _MARGIN * (1 + np.abs(cutoffs)))[:, None]
    )
    scores = (
        np.floor(
            dots[rows, columns]
            / np.sqrt(query_squares[rows] * candidate_squares[columns])
            * 1e12
            + 0.5
        )
        / 1e12
    )
    keep_mask = scores >= thresholds[rows]
    return _Matches(
        rows[keep_mask],
        columns[keep_mask],
        overlaps[rows, columns][keep_mask].astype(np.int64),
        scores[keep_mask],
    )


def _can_reach_threshold(
    upper_bounds: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return upper_bounds + _MARGIN * (1 + upper_bounds) >= thresholds
