"""Utilities for validating and deduplicating embedding tables and converting them to matrix blocks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.functions.numbers import is_finite

_ROW_BYTES = 32


class Block(NamedTuple):
    """Equal-length vectors sorted by ``ids``, with their source table indices in ``rows``."""

    rows: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Block":
        """Return a block containing the selected vectors."""
        return Block(*(column[indices] for column in self))

    def first_copies(self, limit: int) -> "Block":
        """Keep at most ``limit`` copies of each vector, preferring the lowest ids. Vectors must be non-empty."""
        keys = (
            np.ascontiguousarray(self.vectors)
            .view(f"V{self.vectors.itemsize * self.vectors.shape[1]}")
            .ravel()
        )
        order = np.argsort(keys, kind="stable")
        sorted_keys = keys[order]
        drop_indices = order[limit:][sorted_keys[limit:] == sorted_keys[:-limit]]
        return (
            self.take(np.delete(np.arange(len(keys)), drop_indices))
            if len(drop_indices)
            else self
        )


def is_valid_vector(vector_col: str) -> Column:
    """Return true if the vector is non-null and all its components are finite, otherwise false or null."""
    return F.forall(vector_col, is_finite)


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the minimum row per ``vec_id``, ordered by the remaining columns. Rows with a null id are dropped."""
    min_row = F.min(F.struct(*vectors.drop("vec_id").columns)).alias("least")
    return (
        vectors.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(min_row)
        .select("vec_id", "least.*")
    )


def estimate_vector_bytes(df: DataFrame, vector_col: str, state_bytes: int = 0) -> int:
    """Estimate an upper bound on the task memory the vectors need, including ``state_bytes`` per vector."""
    return (
        df.agg(
            F.sum(F.array_size(vector_col).cast("long") * 8 + _ROW_BYTES + state_bytes)
        ).first()[0]
        or 0
    )


def by_length(table: pa.Table) -> dict[int, Block]:
    """Group a table into one block per ``vector`` length."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    return {
        length: _block(table, row_indices, length)
        for length, row_indices in group_indices_by_value(lengths)
    }


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


def iter_slices(count: int, step: int) -> Iterator[slice]:
    """Split ``count`` items into consecutive slices of at most ``step`` items."""
    return (slice(start, start + step) for start in range(0, count, step))


def _block(table: pa.Table, row_indices: np.ndarray, length: int) -> Block:
    ids = table["vec_id"].to_numpy()
    row_indices = row_indices[np.argsort(ids[row_indices])]
    components = pc.list_flatten(table["vector"].take(row_indices)).to_numpy()
    return Block(
        row_indices, ids[row_indices], components.reshape(len(row_indices), length)
    )
