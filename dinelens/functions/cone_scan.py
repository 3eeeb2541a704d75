"""Task-level kernel for cone-pruned inner product search: score in-memory queries against streamed candidates."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUERIES_AT_ONCE = 2048
_STOCK_AT_ONCE = 256
_UNSORTED_MATCHES = 100_000

# Scores are rounded to 12 decimals, so a bound or product within this tolerance of a threshold may still meet it.
_MARGIN = 1e-9


class Cones(NamedTuple):
    """The bucket id (``shelf``), unit axis and opening angle of each cone."""

    shelves: np.ndarray
    axes: np.ndarray
    openings: np.ndarray

    def angles(self, vectors: np.ndarray) -> np.ndarray:
        """Return the angle between each vector and each cone axis."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.arccos(
            (vectors @ self.axes.T / np.maximum(norms, 1e-300)).clip(-1, 1)
        )

    def reach(self, vectors: np.ndarray, angles: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's score against any unit vector in each cone."""
        return np.linalg.norm(vectors, axis=1, keepdims=True) * np.cos(
            (angles - self.openings).clip(0, np.pi / 2)
        )


def scan_cones(
    queries: pa.Table, parts: Iterator[pa.Table], cones: Cones
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``(id, other_id, depth, score)`` rows, pruning cones below its running threshold."""
    query_batches = [
        _TopMatches(queries.slice(start, _QUERIES_AT_ONCE))
        for start in range(0, len(queries), _QUERIES_AT_ONCE)
    ]
    for part in parts:
        buckets, ids, vectors = (
            part["shelf"].to_numpy(),
            part["other_id"].combine_chunks(),
            _to_weight_matrix(part),
        )
        active_cones = Cones(
            *(values[np.isin(cones.shelves, buckets)] for values in cones)
        )
        norms, tiles = np.linalg.norm(vectors, axis=1), []
        by_norm_desc = np.argsort(-norms)
        for cone_idx, bucket in enumerate(active_cones.shelves):
            members = by_norm_desc[buckets[by_norm_desc] == bucket]
            for tile in np.split(
                members, range(_STOCK_AT_ONCE, len(members), _STOCK_AT_ONCE)
            ):
                tiles.append((norms[tile[0]], cone_idx, ids.take(tile), vectors[tile]))
        tiles.sort(key=lambda tile: -tile[0])
        for batch in query_batches:
            unit_bounds = active_cones.reach(
                batch.vectors, active_cones.angles(batch.vectors)
            )
            for max_norm, cone_idx, *tile in tiles:
                batch.offer(unit_bounds[:, cone_idx] * max_norm, *tile)
            batch.trim()
    for batch in query_batches:
        yield from batch.rows().to_batches()


def dense_products(queries: np.ndarray, stock: np.ndarray) -> np.ndarray:
    """Compute the inner product of each query with each candidate vector in ``stock``."""
    return queries @ stock.T


class _TopMatches:
    """Running top-k matches for a batch of queries."""

    def __init__(self, queries: pa.Table) -> None:
        self.vectors = _to_weight_matrix(queries)
        self._ids = queries["id"]
        self._depths = queries["depth"].to_numpy()
        self._floors = _relax_thresholds(queries["floor"].to_numpy())
        self._found, self._unsorted = [], 0

    def offer(self, upper_bounds: np.ndarray, ids: pa.Array, stock: np.ndarray) -> None:
        """Score a tile of candidates against the queries whose upper bound meets their threshold."""
        active_queries = np.flatnonzero(upper_bounds >= self._floors)
        products = dense_products(self.vectors[active_queries], stock)
        rows, columns = np.divmod(
            np.flatnonzero(products >= self._floors[active_queries, None]), len(stock)
        )
        scores = np.floor(products[rows, columns] * 1e12 + 0.5) / 1e12
        self._found.append(
            pa.record_batch(
                {
                    "query": active_queries[rows],
                    "other_id": ids.take(columns),
                    "score": scores,
                }
            )
        )
        self._unsorted += len(rows)
        if self._unsorted > _UNSORTED_MATCHES:
            self.trim()

    def trim(self) -> None:
        """Keep each query's top ``depth`` matches, breaking ties by lowest id, and raise its threshold once full."""
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("other_id", "ascending"),
        ]
        matches = pa.Table.from_batches(self._found).combine_chunks().sort_by(sort_keys)
        query_idx = matches["query"].to_numpy()
        slots_left = (
            self._depths[query_idx]
            - 1
            - np.arange(len(query_idx))
            + np.searchsorted(query_idx, query_idx)
        )
        self._floors[query_idx[slots_left == 0]] = _relax_thresholds(
            matches["score"].to_numpy()[slots_left == 0]
        )
        self._found, self._unsorted = (
            matches.filter(slots_left >= 0).to_batches() or [self._found[0][:0]],
            0,
        )

    def rows(self) -> pa.Table:
        """Return the current matches as a table. Call ``trim`` first."""
        matches = pa.Table.from_batches(self._found)
        query_idx = matches["query"].to_numpy()
        columns = (
            self._ids.take(query_idx),
            matches["other_id"],
            self._depths[query_idx],
            matches["score"],
        )
        return pa.table(list(columns), ["id", "other_id", "depth", "score"])


def _to_weight_matrix(rows: pa.Table) -> np.ndarray:
    return rows["weights"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _relax_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return thresholds - _MARGIN * (1 + np.abs(thresholds))
