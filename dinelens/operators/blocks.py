"""Block cross joins of queries and candidates, processing one bounded block from each side at a time.

Spark never materializes the row pairs. Each row is shuffled once per block of the other side, and a
task emits only the results it selects from its two blocks.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinelens.operators.skew import task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 32 << 20

# A streaming task buffers HELD_BLOCKS blocks of queries and scans STREAMED_BLOCKS blocks of
# candidates. The latter does not bound memory, only the work to redo if an executor is lost.
HELD_BLOCKS = 2
STREAMED_BLOCKS = 16

_ROLES = ("query", "candidate")


class JoinSide(NamedTuple):
    """One join input: its rows, the ``key`` hashed to assign blocks, and its estimated in-memory size in bytes."""

    rows: DataFrame
    key: str
    size: int


def block_cross_join(
    queries: JoinSide,
    candidates: JoinSide,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``compare`` to every pair of query and candidate blocks and return the combined results.

    Either block may be empty. Keys should be distinct, since equal keys hash to the same block. If there
    are fewer block pairs than cores, the candidates are split into smaller blocks.
    """
    num_tasks, *replicated = _partition_into_grid(
        queries, candidates, BLOCK_BYTES, BLOCK_BYTES
    )
    query_groups, candidate_groups = (
        df.repartitionById(num_tasks, "_task").groupBy("_task", "_cell")
        for df in replicated
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: compare(left, right), schema
    )


def streaming_block_cross_join(
    queries: JoinSide,
    candidates: JoinSide,
    search: Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``block_cross_join``, but buffer the queries and stream the candidates to ``search`` in chunks.

    Chunks arrive in key order, and both sides must have the same key type. Streaming lets a task process
    far more candidates than fit in memory, so each query is shuffled and evaluated correspondingly fewer
    times. ``search`` is only called when both sides have rows.
    """
    num_tasks, *replicated = _partition_into_grid(
        queries, candidates, HELD_BLOCKS * BLOCK_BYTES, STREAMED_BLOCKS * BLOCK_BYTES
    )
    chunk_bytes = BLOCK_BYTES // 2

    def tag_side(side_index: int, side: JoinSide) -> DataFrame:
        row_struct = F.struct(*side.rows.columns).alias(_ROLES[side_index])
        return replicated[side_index].select(
            "_task",
            (2 * F.col("_cell") + side_index).alias("turn"),
            F.col(side.key).alias("key"),
            row_struct,
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_queries = query_tag = None
        for tag, group in groupby(_iter_side_batches(batches), itemgetter(0)):
            side_batches = map(itemgetter(1), group)
            if tag % 2 == 0:
                buffered_queries = pa.Table.from_batches(side_batches)
                query_tag = tag
            elif query_tag == tag - 1:
                yield from search(
                    buffered_queries, _coalesce_batches(side_batches, chunk_bytes)
                )

    combined = tag_side(0, queries).unionByName(
        tag_side(1, candidates), allowMissingColumns=True
    )
    ordered = combined.repartitionById(num_tasks, "_task").sortWithinPartitions(
        "turn", "key"
    )
    return ordered.select("turn", *_ROLES).mapInArrow(search_partition, schema)


def _partition_into_grid(
    queries: JoinSide, candidates: JoinSide, query_bytes: int, candidate_bytes: int
) -> tuple[int, DataFrame, DataFrame]:
    """Return the task count and both sides, with rows replicated per grid ``_cell`` and assigned a ``_task``."""
    spark = queries.rows.sparkSession
    height, width = (
        queries.size // query_bytes + 1,
        candidates.size // candidate_bytes + 1,
    )
    width = max(width, -(-spark.sparkContext.defaultParallelism // height))
    num_tasks = min(height * width, task_count(spark))

    def replicate_to_cells(
        side: JoinSide,
        num_blocks: int,
        num_copies: int,
        get_cell_id: Callable[[Column, Column], Column],
    ) -> DataFrame:
        replicated = side.rows.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_copies - 1)))
        )
        cell_id = get_cell_id(
            F.pmod(F.xxhash64(side.key), F.lit(num_blocks)), F.col("_copy")
        )
        assigned = replicated.select(
            *side.rows.columns, cell_id, (cell_id % num_tasks).cast("int")
        )
        return assigned.toDF(*side.rows.columns, "_cell", "_task")

    replicated_queries = replicate_to_cells(
        queries, height, width, lambda row, col: row * width + col
    )
    return (
        num_tasks,
        replicated_queries,
        replicate_to_cells(
            candidates, width, height, lambda col, row: row * width + col
        ),
    )


def _iter_side_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches by their ``turn`` tag. An even tag marks a cell's queries, and the next tag its candidates."""
    for batch in filter(len, batches):
        tags = batch["turn"].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(tags)) + 1), len(tags)]
        ):
            tag = int(tags[start])
            yield tag, pa.RecordBatch.from_struct_array(
                batch[_ROLES[tag % 2]][start:end]
            )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= chunk_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
