"""Task-level kernels for a block join: join one block in chunks and aggregate the rows per id pair."""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEETINGS_AT_ONCE = 200_000


class JoinChunk(NamedTuple):
    """All joined rows for a subset of left ids, grouped and sorted by (left id, right id).

    Attributes:
        left, right: Index of each joined row in the left and right table.
        starts: Start offset of each group in the joined rows.
        owners: Ordinal-encoded left id of each group.
    """

    left: np.ndarray
    right: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given one per joined row, within each group."""
        return np.add.reduceat(values, self.starts)

    def count(self) -> np.ndarray:
        """Count the joined rows in each group."""
        return np.diff(self.starts, append=len(self.left))

    def first(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right table indices of each group's first row."""
        return self.left[self.starts], self.right[self.starts]


def unpack(packed: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Explode the parallel array columns into one row per element, repeating the ``keys`` columns."""
    exploded = {}
    for name in packed.drop_columns(keys).column_names:
        column = packed[name].combine_chunks()
        if pa.types.is_struct(column.type):
            column, elements = column.field("sizes"), column.field("values").flatten()
            offsets = pa.array(
                np.append(0, np.cumsum(column.flatten().to_numpy())), pa.int32()
            )
            exploded[name] = pa.ListArray.from_arrays(offsets, elements)
        else:
            exploded[name] = column.flatten()
    repeated_keys = packed.select(keys).take(pc.list_parent_indices(column))
    return pa.table(dict(zip(keys, repeated_keys.columns)) | exploded)


def iter_join_chunks(
    left: pa.Table,
    right: pa.Table,
    keys: Sequence[str],
    left_id_col: str,
    right_id_col: str,
) -> Iterator[JoinChunk]:
    """Join two tables on ``keys`` and yield the result in chunks of bounded size."""
    if not len(left) or not len(right):
        return
    join_key = np.zeros(len(left) + len(right), np.int64)
    for name in keys:
        codes = _ordinal_encode_jointly(left[name], right[name])
        join_key = join_key * (codes.max() + 1) + codes
    left_ids = _ordinal_encode(left[left_id_col])
    right_ids = _ordinal_encode(right[right_id_col])
    left_order = np.argsort(left_ids)
    right_order = np.argsort(join_key[len(left) :])
    left_keys = join_key[left_order]
    right_keys = join_key[len(left) :][right_order]
    match_starts = np.searchsorted(right_keys, left_keys)
    match_counts = np.searchsorted(right_keys, left_keys, "right") - match_starts

    id_starts = _run_starts(left_ids[left_order])
    chunk_starts = id_starts[
        _run_starts(
            (np.cumsum(match_counts) - match_counts)[id_starts] // _MEETINGS_AT_ONCE
        )
    ]
    for low, high in pairwise([*chunk_starts, len(left)]):
        counts = match_counts[low:high]
        left_idx = np.repeat(left_order[low:high], counts)
        right_idx = right_order[
            np.repeat(match_starts[low:high] - np.cumsum(counts) + counts, counts)
            + np.arange(len(left_idx))
        ]
        pair_keys = left_ids[left_idx] * len(right) + right_ids[right_idx]
        order = np.argsort(pair_keys)
        group_starts = _run_starts(pair_keys[order])
        yield JoinChunk(
            left_idx[order],
            right_idx[order],
            group_starts,
            left_ids[left_idx[order[group_starts]]],
        )


def nearest_pairs(
    left: pa.Table,
    right: pa.Table,
    parts: Iterator[JoinChunk],
    k: int,
    min_overlap: int,
    contenders: bool,
) -> Iterator[dict]:
    """Yield the ``k`` nearest neighbors of each id, from mean-centered entries with optional hub feature arrays.

    If ``contenders`` is set, keep every pair whose full or hub-only similarity is at least the k-th best similarity.
    """
    deviation, squares = (left[name].to_numpy() for name in ("deviation", "squares"))
    other_deviation, other_squares = (
        right[name].to_numpy() for name in ("other_deviation", "other_squares")
    )
    ids, other_ids = np.split(
        _ordinal_encode_jointly(left["id"], right["other_id"]), [len(left)]
    )
    hub_index = _HubIndex(left, right) if "features" in left.column_names else None
    for chunk in parts:
        left_idx, right_idx = chunk.first()
        hub_overlap, hub_dot = (
            hub_index.shared(left_idx, right_idx)
            if hub_index
            else np.zeros((2, len(left_idx)), np.int64)
        )
        overlap = chunk.count() + hub_overlap
        dot = chunk.sum(deviation[chunk.left] * other_deviation[chunk.right]) + hub_dot
        eligible = np.flatnonzero(overlap >= min_overlap)
        left_idx = left_idx[eligible]
        right_idx = right_idx[eligible]
        overlap = overlap[eligible]
        left_ids = chunk.owners[eligible]
        norms = np.sqrt(squares[left_idx] * other_squares[right_idx])
        similarity = _round_coefficients(dot[eligible] / norms)
        hub_similarity = _round_coefficients(
            np.where(hub_overlap[eligible] >= min_overlap, hub_dot[eligible], 0) / norms
        )
        max_similarity = np.maximum(similarity, hub_similarity)

        order = np.flatnonzero(
            (max_similarity > 0) & (ids[left_idx] != other_ids[right_idx])
        )
        order = order[np.lexsort((-similarity[order], left_ids[order]))]
        left_ids = left_ids[order]
        id_starts = np.searchsorted(left_ids, left_ids)
        rank = np.arange(len(order)) - id_starts + 1
        keep_mask = rank <= k
        if contenders:
            kth = np.minimum(id_starts + k - 1, len(order) - 1)
            keep_mask = (
                (kth - id_starts < k - 1)
                | (left_ids[kth] != left_ids)
                | (max_similarity[order] >= similarity[order[kth]])
            )
        selected = order[keep_mask]
        yield {
            "id": left["id"].take(left_idx[selected]),
            "other_id": right["other_id"].take(right_idx[selected]),
            "overlap": overlap[selected],
            "similarity": similarity[selected],
            "hub_similarity": hub_similarity[selected],
            "rank": rank[keep_mask],
        }


def vote_sums(
    left: pa.Table, right: pa.Table, parts: Iterator[JoinChunk], min_support: int
) -> Iterator[dict]:
    """Sum similarity-weighted ratings for unrated pairs that can reach ``min_support``, counting ``late`` neighbors.

    One table holds the neighbors and the other their ratings. A null similarity marks a pair as already rated.
    """
    direction = 1 if "similarity" in left.column_names else -1
    neighbors, ratings = (left, right)[::direction]
    similarities = neighbors["similarity"].to_numpy()
    stars = ratings["stars"].to_numpy()
    passthrough = neighbors.drop_columns(["other_id", "similarity"])
    has_late = "late" in passthrough.column_names
    late_counts = (
        pc.list_value_length(neighbors["late"]).to_numpy()
        if has_late
        else np.zeros(len(neighbors), np.int64)
    )
    for chunk in parts:
        (neighbor_idx, rating_idx), (first_neighbor, first_rating) = (
            chunk.left,
            chunk.right,
        )[::direction], chunk.first()[::direction]
        weight = chunk.sum(similarities[neighbor_idx])
        support = chunk.count()
        keep_mask = ~np.isnan(weight) & (
            support + late_counts[first_neighbor] >= min_support
        )
        yield {
            **dict(
                zip(
                    passthrough.column_names,
                    passthrough.take(first_neighbor[keep_mask]).columns,
                )
            ),
            "feature": ratings["feature"].take(first_rating[keep_mask]),
            "weighted": chunk.sum(similarities[neighbor_idx] * stars[rating_idx])[
                keep_mask
            ],
            "weight": weight[keep_mask],
            "support": support[keep_mask],
        }


def word_cosines(
    words: pa.Table, terms: pa.Table, parts: Iterator[JoinChunk]
) -> Iterator[dict]:
    """Compute the inner product of each word's weights ``y`` with each term's weights ``x``."""
    x = terms["x"].to_numpy()
    y = words["y"].to_numpy()
    for chunk in parts:
        word_idx, term_idx = chunk.first()
        cosine = chunk.sum(x[chunk.right] * y[chunk.left])
        yield {
            "word": words["word"].take(word_idx),
            "term": terms["term"].take(term_idx),
            "cosine": cosine,
        }


class _HubIndex:
    """Index over the sorted hub feature arrays of both tables, flattened for binary search by (row, hub)."""

    def __init__(self, left: pa.Table, right: pa.Table) -> None:
        self._widths, self._other_widths = (
            pc.list_value_length(arrays).fill_null(0).to_numpy()
            for arrays in (left["features"], right["other_features"])
        )
        self._starts = np.cumsum(self._widths) - self._widths
        self._hubs, self._weights, other_hubs, self._other_weights = (
            pc.list_flatten(arrays).to_numpy()
            for arrays in (
                left["features"],
                left["weights"],
                right["other_features"],
                right["other_weights"],
            )
        )
        self._stride = max(self._hubs.max(initial=0), other_hubs.max(initial=0)) + 1
        flat_keys = (
            np.repeat(np.arange(len(right)), self._other_widths) * self._stride
            + other_hubs
        )
        self._cells = np.append(flat_keys, len(right) * self._stride)

    def shared(
        self, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the overlap and dot product of the hub features for each pair of rows."""
        overlap = np.zeros(len(left_idx), np.int64)
        dot = np.zeros(len(left_idx))
        hub_counts = self._widths[left_idx] * (self._other_widths[right_idx] > 0)
        for i in range(hub_counts.max(initial=0)):
            pairs = np.flatnonzero(hub_counts > i)
            left_pos = self._starts[left_idx[pairs]] + i
            lookup_keys = right_idx[pairs] * self._stride + self._hubs[left_pos]
            right_pos = np.searchsorted(self._cells, lookup_keys)
            is_match = self._cells[right_pos] == lookup_keys
            overlap[pairs[is_match]] += 1
            dot[pairs[is_match]] += (
                self._weights[left_pos[is_match]]
                * self._other_weights[right_pos[is_match]]
            )
        return overlap, dot


def _ordinal_encode(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as integers that preserve their sort order."""
    encoded = values.combine_chunks().dictionary_encode()
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
    )


def _ordinal_encode_jointly(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    return _ordinal_encode(
        pa.chunked_array([*left.chunks, *right.cast(left.type).chunks], left.type)
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _round_coefficients(values: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.floor(np.abs(values) * 1e12 + 0.5) / 1e12 + 0.0
