"""Inner products between two tiles of sparse vectors, with memory use independent of the feature count.

Each feature uses the cheaper of two strategies. Features shared by many pairs use dense matrix
multiplication in column batches. For the rest, only the stored entries are paired and multiplied.
"""

import sys
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMNS_AT_ONCE = 256
_MEETINGS_AT_ONCE = 1 << 19

# Approximate cost of multiplying one pair of sparse entries, measured in cells of a full dense
# product and of a masked dense product, respectively.
_CELLS_PER_MEETING = 256
_PICKED_CELLS_PER_MEETING = 16


class Tile(NamedTuple):
    """A block of ``size`` sparse vectors in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "Tile":
        """Return a tile of the same size with only the selected entries."""
        return Tile(
            self.size,
            self.rows[selector],
            self.columns[selector],
            self.values[selector],
        )

    def between(self, start: int, stop: int) -> "Tile":
        """Return the vectors in the range ``[start, stop)``. Entries must be sorted by row."""
        sliced = self.where(slice(*np.searchsorted(self.rows, [start, stop])))
        return sliced._replace(size=stop - start, rows=sliced.rows - start)


def build_indicator_tiles(left: pa.ListArray, right: pa.ListArray) -> tuple[Tile, Tile]:
    """Convert two arrays of feature lists to binary indicator tiles over the union of their features."""
    codes = (
        pa.concat_arrays([left.flatten(), right.flatten()])
        .dictionary_encode()
        .indices.to_numpy()
    )

    def build_tile(feature_lists: pa.ListArray, columns: np.ndarray) -> Tile:
        rows = np.repeat(
            np.arange(len(feature_lists)), feature_lists.value_lengths().to_numpy()
        )
        return Tile(len(feature_lists), rows, columns, np.ones(len(rows), np.float32))

    return tuple(map(build_tile, (left, right), np.split(codes, [len(left.flatten())])))


def inner_products(
    left: Tile, right: Tile, wanted: np.ndarray | None = None
) -> np.ndarray:
    """Compute the inner product of every left and right vector, skipping pairs outside the ``wanted`` mask."""
    products = np.zeros((left.size, right.size), left.values.dtype)
    num_columns = max(left.columns.max(initial=0), right.columns.max(initial=0)) + 1
    pair_counts = np.bincount(left.columns, minlength=num_columns) * np.bincount(
        right.columns, minlength=num_columns
    )
    dense_threshold = (
        products.size / _CELLS_PER_MEETING
        if wanted is None
        else wanted.sum() / _PICKED_CELLS_PER_MEETING
    )
    is_dense = pair_counts > dense_threshold
    is_sparse = (pair_counts > 0) & ~is_dense
    _add_dense_products(
        products,
        *(side.where(is_dense[side.columns]) for side in (left, right)),
        wanted
    )
    _add_sparse_products(
        products,
        *(side.where(is_sparse[side.columns]) for side in (left, right)),
        wanted
    )
    return products


def _add_dense_products(
    products: np.ndarray, left: Tile, right: Tile, wanted: np.ndarray | None
) -> None:
    shared_columns = np.flatnonzero(np.bincount(left.columns))
    for start in range(0, len(shared_columns), _COLUMNS_AT_ONCE):
        a, b = (
            _to_dense(side, shared_columns[start : start + _COLUMNS_AT_ONCE])
            for side in (left, right)
        )
        if wanted is None:
            products += a @ b.T
            continue
        for row in np.flatnonzero(wanted.any(axis=1)):
            right_rows = np.flatnonzero(wanted[row])
            products[row, right_rows] += b.take(right_rows, axis=0) @ a[row]


def _to_dense(tile: Tile, columns: np.ndarray) -> np.ndarray:
    """Convert a consecutive range of a tile's columns to a dense matrix."""
    sliced = tile.where((tile.columns >= columns[0]) & (tile.columns <= columns[-1]))
    matrix = np.zeros((tile.size, len(columns)), tile.values.dtype)
    matrix[sliced.rows, np.searchsorted(columns, sliced.columns)] = sliced.values
    return matrix


def _add_sparse_products(
    products: np.ndarray, left: Tile, right: Tile, wanted: np.ndarray | None
) -> None:
    right = right.where(np.argsort(right.columns))
    column_counts = np.bincount(right.columns)
    match_starts = (np.cumsum(column_counts) - column_counts)[left.columns]
    match_counts = column_counts[left.columns]
    offsets = np.cumsum(match_counts) - match_counts
    chunk_starts = np.flatnonzero(np.diff(offsets // _MEETINGS_AT_ONCE, prepend=-1))
    for low, high in pairwise([*chunk_starts, len(match_counts)]):
        left_idx = np.repeat(np.arange(low, high), match_counts[low:high])
        right_idx = (
            match_starts[left_idx]
            + np.arange(offsets[low], offsets[low] + len(left_idx))
            - offsets[left_idx]
        )
        flat_idx = left.rows[left_idx] * right.size + right.rows[right_idx]
        if wanted is not None:
            keep_mask = wanted.reshape(-1)[flat_idx]
            left_idx = left_idx[keep_mask]
            right_idx = right_idx[keep_mask]
            flat_idx = flat_idx[keep_mask]
        np.add.at(
            products.reshape(-1),
            flat_idx,
            left.values[left_idx] * right.values[right_idx],
        )
