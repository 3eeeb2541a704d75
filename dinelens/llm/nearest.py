"""Nearest neighbors by inner product: a block matrix join over vectors quantized to 8 bits.

Each task holds a block of queries in memory, streams the candidates, and multiplies their 8-bit codes
tile by tile. The quantization error bounds the error of each estimate, so a pair is pruned as soon as
its upper bound is below ``k`` lower bounds or known scores. The few remaining pairs are rescored in
double precision and pushed onto the query's top-k heap, whose score threshold rises from tile to tile.
A final heap merge combines the per-task neighbor lists.

The codes cannot distinguish duplicates, so a large group of them would never be pruned. Identical
vectors always tie, so only those with the smallest ids are considered. Near-identical vectors are
rescored with one matrix product, which keeps only the pairs within its rounding error of the best.

No true neighbor is ever pruned, so the recall is 1.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.llm.batches import counts_to_offsets
from dinelens.llm.vectors import (
    Block,
    by_length,
    estimate_vector_bytes,
    is_valid_vector,
    deduplicate_by_id,
    iter_slices,
)
from dinelens.operators.blocks import JoinSide, streaming_block_cross_join

TILE_QUERIES = 64
TILE_CANDIDATES = 4096

_LARGEST_CODE = 127
# Fraction of a vector's norm added to its error to cover rounding in the bounds themselves.
_SLACK = 1e-9
# Above this many remaining candidates per requested neighbor, a matrix product is cheaper than pairwise rescoring.
_CROWDED = 4
_CELLS_AT_ONCE = 1 << 19
_LISTS_AT_ONCE = 4096
_ENTRY = np.dtype([("score", float), ("inverted_id", np.int64)])
_LISTS = "query_id long, vec_ids array<long>, scores array<double>"

# A query's id and its neighbors as (negated score, id), so that ascending order is nearest first.
_NeighborList = tuple[int, list[tuple[float, int]]]


class QuantizedVectors(NamedTuple):
    """Vectors approximated as 8-bit ``codes`` times ``scales``, with their ``norms`` and quantization error norms (``errors``)."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def find_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and a vector column. Scores are summed in double precision over
    the original components, in order. Ties go to the smaller id, and a query never matches its own id.

    A row is excluded if its id or vector is null, or its vector is empty, zero, or has a null or
    non-finite component. Vectors of different dimensions are not compared. Rows are deduplicated by id,
    keeping the vector that sorts first. Other columns are ignored, and empty input gives empty output.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_side = JoinSide(
        _filter_valid_vectors(queries, vector_col),
        "vec_id",
        estimate_vector_bytes(queries, vector_col, k * _ENTRY.itemsize),
    )
    candidate_side = JoinSide(
        _filter_valid_vectors(candidates, vector_col),
        "vec_id",
        estimate_vector_bytes(candidates, vector_col),
    )

    def search_block(
        query_table: pa.Table, candidate_tables: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        searches = {
            dim: _TopKSearch(block, k) for dim, block in by_length(query_table).items()
        }
        for blocks in map(by_length, candidate_tables):
            for dim in blocks.keys() & searches.keys():
                searches[dim].offer(blocks[dim])
        neighbor_lists = (
            neighbor_list
            for search in searches.values()
            for neighbor_list in search.listings()
        )
        return map(_to_record_batch, batched(neighbor_lists, _LISTS_AT_ONCE))

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _to_record_batch,
            batched(
                _merge_neighbor_lists(_iter_neighbor_lists(batches), k), _LISTS_AT_ONCE
            ),
        )

    partial_lists = streaming_block_cross_join(
        query_side, candidate_side, search_block, _LISTS
    )
    lists_by_query = partial_lists.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    neighbors = lists_by_query.mapInArrow(merge_partition, _LISTS).select(
        "query_id", F.posexplode(F.arrays_zip("vec_ids", "scores"))
    )
    return neighbors.selectExpr(
        "query_id", "pos + 1 as rank", "col.vec_ids as vec_id", "col.scores as score"
    )


def quantize(vectors: np.ndarray) -> QuantizedVectors:
    """Quantize non-zero vectors to int8, mapping each vector's largest absolute component to the largest code."""
    scales = np.abs(vectors, dtype=float).max(axis=1) / _LARGEST_CODE
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled).astype(np.int8)
    norms, errors = (
        scales * np.linalg.norm(matrix, axis=1) for matrix in (scaled, scaled - codes)
    )
    return QuantizedVectors(codes, scales, norms, errors + _SLACK * norms)


class ProductBounds:
    """Bounds on the inner products with one tile of candidates, computed from the quantized codes.

    An estimate is off by at most each side's error times the other side's norm. Those factors are
    rounded up to integer codes and appended to the vectors, so that one integer product gives a bound.
    """

    def __init__(self, candidates: QuantizedVectors) -> None:
        # NumPy multiplies floats much faster than integers, and this dtype represents every sum of code products exactly.
        self._carrier = (
            np.float32
            if candidates.codes.shape[1] * (_LARGEST_CODE + 3) ** 2 < 1 << 24
            else np.float64
        )
        self._columns = self._extend(
            candidates, 1, candidates.norms, candidates.errors
        ).T
        self._scales = candidates.scales

    def lower(self, queries: QuantizedVectors) -> np.ndarray:
        """Return a lower bound on the score of each query-candidate pair."""
        return self._bound(queries, -1)

    def upper(self, queries: QuantizedVectors) -> np.ndarray:
        """Return an upper bound on the score of each query-candidate pair."""
        return self._bound(queries, 1)

    def _bound(self, queries: QuantizedVectors, sign: int) -> np.ndarray:
        rows = self._extend(
            queries, sign, queries.errors, queries.norms + queries.errors
        )
        bounds = (rows @ self._columns) * self._scales
        return np.multiply(bounds, queries.scales[:, None], out=bounds)

    def _extend(
        self, vectors: QuantizedVectors, sign: int, *factors: np.ndarray
    ) -> np.ndarray:
        factor_codes = sign * np.ceil(
            np.column_stack(factors) / vectors.scales[:, None]
        )
        return np.hstack([vectors.codes, factor_codes], dtype=self._carrier)


def _filter_valid_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    vectors = rows.select(
        F.col("vec_id").cast("long"), F.col(vector_col).alias("vector")
    )
    return deduplicate_by_id(
        vectors.where(is_valid_vector("vector") & F.exists("vector", lambda x: x != 0))
    )


class _TopKSearch:
    """Search state for queries of the same dimension, with a min-heap of the current top ``k`` per query.

    The heaps are the rows of one array. Ids are bitwise inverted, so the largest id is evicted first on a tie.
    """

    def __init__(self, queries: Block, k: int) -> None:
        self.queries, self.k = queries, k
        self.tiles = [
            (query_slice, quantize(queries.vectors[query_slice]))
            for query_slice in iter_slices(len(queries.ids), TILE_QUERIES)
        ]
        self.heaps = np.zeros((len(queries.ids), k), _ENTRY)
        self.sizes = np.zeros(len(queries.ids), np.intp)

    def offer(self, candidates: Block) -> None:
        """Update every query's heap with a block of candidates."""
        candidates = candidates.first_copies(self.k + 1)
        for tile in map(
            candidates.take, iter_slices(len(candidates.ids), TILE_CANDIDATES)
        ):
            bounds = ProductBounds(quantize(tile.vectors))
            for query_slice, quantized_queries in self.tiles:
                query_tile = self.queries.take(query_slice)
                thresholds = np.where(
                    self.sizes[query_slice] == self.k,
                    self.heaps["score"][query_slice, 0],
                    -np.inf,
                )
                rows, columns = _prune_candidates(
                    bounds, quantized_queries, thresholds, self.k
                )
                rows, columns = _refine_candidates(
                    query_tile.vectors, tile.vectors, rows, columns, thresholds, self.k
                )
                scored_pairs = _recompute(query_tile, tile, rows, columns, self.k)
                for row, pairs in groupby(scored_pairs, itemgetter(0)):
                    self._push(
                        query_slice.start + row,
                        ((score, ~vec_id) for _, score, vec_id in pairs),
                    )

    def listings(self) -> Iterator[_NeighborList]:
        """Yield each query id with its current neighbors, nearest first."""
        for query_id, heap, size in zip(
            self.queries.ids.tolist(), self.heaps, self.sizes
        ):
            yield query_id, sorted(
                (-score, ~inverted_id) for score, inverted_id in heap[:size].tolist()
            )

    def _push(self, query: int, entries: Iterable[tuple[float, int]]) -> None:
        heap = self.heaps[query, : self.sizes[query]].tolist()
        for entry in entries:
            (heapq.heappush if len(heap) < self.k else heapq.heappushpop)(heap, entry)
        self.heaps[query, : len(heap)], self.sizes[query] = heap, len(heap)


def _prune_candidates(
    bounds: ProductBounds, queries: QuantizedVectors, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that could reach their query's threshold and the tile's top ``k``, allowing for a self-match."""
    upper = bounds.upper(queries)
    keep_mask = ~(upper < thresholds[:, None])
    if np.count_nonzero(keep_mask) > k * len(thresholds):
        lower = bounds.lower(queries)
        lower.partition(-k - 1, axis=1)
        keep_mask &= ~(upper < lower[:, -k - 1, None])
    return np.divmod(np.flatnonzero(keep_mask), upper.shape[1])


def _refine_candidates(
    queries: np.ndarray,
    tile: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Repeat the ``_prune_candidates`` check in double precision for queries with many remaining candidates."""
    needs_refinement = np.bincount(rows, minlength=len(queries)) > _CROWDED * k
    if not needs_refinement.any():
        return rows, columns
    pair_indices = np.flatnonzero(needs_refinement[rows])
    candidate_mask = np.bincount(columns[pair_indices], minlength=len(tile)) > 0
    left = queries[needs_refinement].astype(float)
    right = tile[candidate_mask].astype(float)
    scores = left @ right.T
    float_info = np.finfo(float)
    # Upper bound on the difference caused by summing the same products in another order.
    tolerance = np.outer(
        2 * tile.shape[1] * float_info.eps * np.abs(left).sum(axis=1),
        np.abs(right).max(axis=1),
    )
    tolerance += float_info.tiny
    tile_thresholds = np.partition(scores - tolerance, -k - 1, axis=1)[:, -k - 1]
    prune_mask = (
        scores + tolerance
        < np.maximum(tile_thresholds, thresholds[needs_refinement])[:, None]
    )
    pruned_indices = pair_indices[
        prune_mask[
            needs_refinement.cumsum()[rows[pair_indices]] - 1,
            candidate_mask.cumsum()[columns[pair_indices]] - 1,
        ]
    ]
    return np.delete(rows, pruned_indices), np.delete(columns, pruned_indices)


def _recompute(
    queries: Block, tile: Block, rows: np.ndarray, columns: np.ndarray, k: int
) -> Iterator[tuple[int, float, int]]:
    """Rescore the pairs and return the row, exact score and candidate id of each query's top ``k``."""
    non_self_mask = queries.ids[rows] != tile.ids[columns]
    rows = rows[non_self_mask]
    columns = columns[non_self_mask]
    scores = np.empty(len(rows))
    for batch in iter_slices(len(rows), _CELLS_AT_ONCE // tile.vectors.shape[1] + 1):
        products = np.multiply(
            queries.vectors[rows[batch]], tile.vectors[columns[batch]], dtype=float
        )
        scores[batch] = products.cumsum(axis=1)[:, -1] + 0.0
    order = np.lexsort((-scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return zip(
        rows[top_k].tolist(), scores[top_k].tolist(), tile.ids[columns[top_k]].tolist()
    )


def _merge_neighbor_lists(
    listings: Iterable[_NeighborList], k: int
) -> Iterator[_NeighborList]:
    """Merge each query's consecutive neighbor lists into its top ``k``, holding two lists in memory at a time."""
    for query_id, partial_lists in groupby(listings, itemgetter(0)):
        top_k = []
        for _, neighbors in partial_lists:
            top_k = list(islice(heapq.merge(top_k, neighbors), k))
        yield query_id, top_k


def _iter_neighbor_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[_NeighborList]:
    for batch in batches:
        ids, scores = (
            batch[name].flatten().to_numpy() for name in ("vec_ids", "scores")
        )
        entries = list(zip((-scores).tolist(), ids.tolist()))
        offsets = counts_to_offsets(
            batch["vec_ids"].value_lengths().to_numpy()
        ).tolist()
        yield from zip(
            batch["query_id"].to_numpy().tolist(),
            (entries[start:end] for start, end in pairwise(offsets)),
        )


def _to_record_batch(listings: tuple[_NeighborList, ...]) -> pa.RecordBatch:
    offsets = counts_to_offsets([len(entries) for _, entries in listings])
    flat_entries = np.array(
        [entry for _, entries in listings for entry in entries],
        [("negated", float), ("id", np.int64)],
    )
    return pa.record_batch(
        {
            "query_id": pa.array([query_id for query_id, _ in listings], pa.int64()),
            "vec_ids": pa.ListArray.from_arrays(offsets, flat_entries["id"]),
            "scores": pa.ListArray.from_arrays(offsets, -flat_entries["negated"]),
        }
    )
