"""Helpers for running NumPy code over a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19

# Fixed overhead added to each row's text size, which also caps the number of rows per chunk.
_ROW_BYTES = 128

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    Document batches reach Spark's 64 MB default, and each task keeps several copies off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` of text each. A slice may exceed this by one long text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // chunk_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a non-null text column. It must return one value per text."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(result_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunk_slices(texts, chunk_bytes):
                yield func(texts[row_slice])

    return process_chunks(text)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine named arrays of equal length into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]
