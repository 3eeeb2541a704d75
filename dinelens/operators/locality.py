"""Run and aggregate high-fan-out joins within tasks, so joined rows are never shuffled.

Left rows are grouped by an *owner* column, and owners are assigned to blocks of bounded load. Each right
row is replicated once to every block that contains its join key. Users mostly rate businesses near each
other, so co-locating owners that share keys keeps replication low. Without such locality, the worst case is
one copy per joined row. Block assignment affects only the shuffle, never the result, so short hashes suffice.

Replicated right rows dominate the shuffle. To reduce it, each key's rows are *packed* into one row of
arrays, and consecutive blocks are merged as long as each task stays within the row limit of a single block.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from dinelens.functions.block_sums import JoinChunk, iter_join_chunks, unpack
from dinelens.functions.literals import array_literal
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
    release,
)

# Limit on joined rows per block, which also bounds the input rows held by its task.
BLOCK_LOAD = 4_000_000

# A key with more rows than this is split across several packed rows.
PACK_ROWS = 2000

# Candidate numbers of blocks to merge into one task. The largest bounds task duration.
_MERGES = (2, 4, 8)

# A key with more owners than this is too common to indicate locality.
_WIDESPREAD = 2000

_PLACE = ("_region", "_home")


def compute_locality_keys(rows: DataFrame, owner_col: str, key: str) -> DataFrame:
    """Return ``_region`` and ``_home`` labels per owner hash, used to co-locate owners that share keys.

    ``_home`` is the owner's most popular key. ``_region`` comes from one step of label propagation: each key
    takes the most frequent ``_home`` of its owners, and each owner takes the most frequent label of its keys.
    """

    def get_most_frequent_label(labeled_rows: DataFrame, by: str) -> DataFrame:
        return (
            labeled_rows.groupBy(by, "_home")
            .count()
            .groupBy(by)
            .agg(F.expr("max(struct(count, _home))._home as _home"))
        )

    def propagate_labels() -> DataFrame:
        edges = rows.select(
            F.hash(owner_col).alias("_owner"), F.hash(key).alias("_key")
        )
        key_counts = materialize(
            edges.groupBy("_key").count().where(f"count <= {_WIDESPREAD}")
        )
        edges_with_counts = join_lookup(edges, key_counts, ["_key"])
        owner_labels = materialize(
            edges_with_counts.groupBy("_owner").agg(
                F.expr("max(struct(count, _key))._key as _home")
            )
        )
        key_labels = materialize(
            get_most_frequent_label(
                join_lookup(edges_with_counts, owner_labels, ["_owner"]), "_key"
            )
        )
        regions = get_most_frequent_label(
            join_lookup(edges, key_labels, ["_key"]), "_owner"
        )
        return regions.toDF("_owner", "_region").join(owner_labels, "_owner")

    return materialize_with_cleanup(propagate_labels)


def assign_blocks(
    loads: DataFrame, locality_keys: DataFrame, max_load: int
) -> tuple[DataFrame, int]:
    """Return materialized ``(_owner, _load)`` rows with ``_block`` replacing ``_load``, and the block count.

    A block is a contiguous range of owners sorted by ``locality_keys``, and exceeds ``max_load`` by less than its
    last owner's load. Blocks shrink to avoid idle cores. One sum per range partition is collected to the driver.
    """
    sort_cols = [*_PLACE, *loads.columns]
    partitioned = loads.join(locality_keys, "_owner", "left").repartitionByRange(
        *sort_cols
    )
    ranges = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    partition_loads = dict(ranges.groupBy("_range").sum("_load").collect())
    offsets = list(
        accumulate(
            (
                partition_loads.get(i, 0)
                for i in range(max(partition_loads, default=0) + 1)
            ),
            initial=0,
        )
    )
    block_size = min(
        max_load, offsets[-1] // loads.sparkSession.sparkContext.defaultParallelism + 1
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_load = (
        F.get(array_literal(offsets, "bigint"), "_range")
        + F.sum("_load").over(cumulative_window)
        - F.col("_load")
    )
    with_offsets = ranges.withColumn("_before", preceding_load)
    blocks = materialize(
        with_offsets.selectExpr(
            *loads.drop("_load").columns, f"int(_before div {block_size}) as _block"
        )
    )
    release(ranges)
    return blocks, offsets[-1] // block_size + 1


def join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    by: tuple[str, str],
    locality_keys: DataFrame,
    aggregate: Callable[[pa.Table, pa.Table, Iterator[JoinChunk]], Iterable[dict]],
    spread: Callable[[DataFrame], DataFrame],
    schema: StructType,
) -> DataFrame:
    """Join two materialized DataFrames on ``keys`` and aggregate by a pair of left and right columns.

    Args:
        by: The left (owner) and right grouping columns. Like the join keys, they must not contain nulls.
        locality_keys: The output of ``compute_locality_keys`` for the owners.
        aggregate: Maps a block's two tables and their join chunks to result batches, keyed by column name.
        spread: Computes the same result for a subset of left rows with a distributed join. Used as
            the fallback for the few skewed owners whose load is too large for a block.
        schema: The result columns that follow the ``by`` columns.
    """
    owner_hash = F.hash(by[0]).alias("_owner")
    key_hash = F.hash(*keys).alias("_key")
    key_counts, max_key_count = materialize_with_metrics(
        right.groupBy(key_hash).count(), "nvl(max(count), 0)"
    )
    by_owner = join_lookup(
        left.select(owner_hash, key_hash), key_counts, ["_key"], "left"
    ).groupBy("_owner")
    owner_totals = by_owner.agg(
        F.expr("count(*) as _rows"), F.expr("sum(count) as _load")
    )
    loads, num_skewed = materialize_with_metrics(
        owner_totals, f"count_if(_load > {BLOCK_LOAD})"
    )
    blocks, num_blocks = assign_blocks(
        loads.where(f"_load <= {BLOCK_LOAD}"), locality_keys, BLOCK_LOAD
    )

    by_key = join_lookup(left.select(owner_hash, key_hash), blocks, ["_owner"]).groupBy(
        "_key"
    )
    key_blocks = materialize(
        by_key.agg(F.expr("collect_set(_block) as _blocks")).join(key_counts, "_key")
    )
    merge_factor = _blocks_per_task(blocks, key_blocks, num_blocks)
    packed_right = _pack(
        right,
        keys,
        by[1],
        (
            materialize(key_counts.where(f"count > {PACK_ROWS}"))
            if max_key_count > PACK_ROWS
            else None
        ),
    )
    release(key_counts)

    hashed_left = left.select("*", owner_hash)
    task_expr = f"int(_block div {merge_factor})"
    left_input = join_lookup(hashed_left, blocks, ["_owner"]).select(
        F.expr(task_expr),
        F.lit(False),
        F.struct(*left.columns),
        _placeholder_value(packed_right.schema),
    )
    task_ids = F.expr(
        f"explode(array_distinct(transform(_blocks, _block -> {task_expr})))"
    )
    right_input = join_lookup(
        packed_right.select("*", key_hash), key_blocks, ["_key"]
    ).select(
        task_ids,
        F.lit(True),
        _placeholder_value(left.schema),
        F.struct(*packed_right.columns),
    )
    schema = StructType([left.schema[by[0]], right.schema[by[1]], *schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        left_rows, right_rows = [], []
        for batch in batches:
            left_rows.append(
                pa.Table.from_struct_array(
                    batch["_row"].filter(pc.invert(batch["_packed"]))
                )
            )
            right_rows.append(
                unpack(
                    pa.Table.from_struct_array(batch["_pack"].filter(batch["_packed"])),
                    keys,
                )
            )
        if not left_rows:
            return
        left_rows, right_rows = (
            pa.concat_tables(tables).combine_chunks()
            for tables in (left_rows, right_rows)
        )
        for result_batch in aggregate(
            left_rows, right_rows, iter_join_chunks(left_rows, right_rows, keys, *by)
        ):
            yield from pa.table(result_batch).select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    # Each partition holds exactly one task's rows, so no sort is needed and results are streamed in batches.
    combined = left_input.union(right_input).toDF("_task", "_packed", "_row", "_pack")
    result = combined.repartitionById(
        -(-num_blocks // merge_factor), "_task"
    ).mapInArrow(process_partition, schema)
    if not num_skewed:
        return result
    skewed_owners = materialize(loads.where(f"_load > {BLOCK_LOAD}"))
    return result.unionByName(
        spread(
            materialize(
                join_lookup(hashed_left, skewed_owners, ["_owner"], "semi").drop(
                    "_owner"
                )
            )
        )
    )


def cogroup_by_block(
    left: DataFrame, right: DataFrame, count: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``_block``, with one partition for each of the ``count`` blocks."""
    left_groups, right_groups = (
        df.repartitionById(count, "_block").groupBy("_block") for df in (left, right)
    )
    return left_groups.cogroup(right_groups)


def _blocks_per_task(blocks: DataFrame, key_blocks: DataFrame, count: int) -> int:
    """Return the largest merge factor that keeps all cores busy and every task within ``BLOCK_LOAD`` rows."""
    merge_factors = [
        factor
        for factor in _MERGES
        if count >= factor * blocks.sparkSession.sparkContext.defaultParallelism
    ]
    if not merge_factors:
        return 1
    task_sizes = (
        key_blocks.select("_blocks", "count")
        .union(blocks.select(F.array("_block"), "_rows"))
        .withColumn("_merge", F.explode(array_literal(merge_factors, "int")))
        .selectExpr(
            "_merge",
            "count",
            "explode(array_distinct(transform(_blocks, b -> b div _merge))) as _task",
        )
        .groupBy("_merge", "_task")
        .agg(F.expr("sum(count) as _rows"))
    )
    valid_factors = (
        task_sizes.groupBy("_merge")
        .agg(F.expr("max(_rows) as _rows"))
        .where(f"_rows <= {BLOCK_LOAD}")
    )
    return valid_factors.selectExpr("nvl(max(_merge), 1)").first()[0]


def _pack(
    rows: DataFrame, keys: Sequence[str], salt_col: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Group by ``keys`` and collect other columns into arrays, flattening array columns to ``sizes`` and ``values``.

    Keys in ``hot_keys`` are salted into a number of buckets based on their ``count``.
    """
    value_cols, salt = rows.drop(*keys).columns, []
    if hot_keys is not None:
        rows = join_lookup(
            rows.withColumn("_key", F.hash(*keys)),
            hot_keys.toDF("_key", "_rows"),
            ["_key"],
            "left",
        )
        salt = [F.pmod(F.xxhash64(salt_col), F.ceil(F.col("_rows") / PACK_ROWS))]
    collected = rows.groupBy(*keys, *salt).agg(
        F.collect_list(F.struct(*value_cols)).alias("_pack")
    )

    def pack_column(name: str) -> Column:
        values = F.col("_pack")[name]
        if not isinstance(rows.schema[name].dataType, ArrayType):
            return values
        sizes = F.transform(values, lambda arr: F.nvl(F.array_size(arr), F.lit(0)))
        return F.struct(
            sizes.alias("sizes"), F.flatten(F.array_compact(values)).alias("values")
        )

    return collected.select(
        *keys, *(pack_column(name).alias(name) for name in value_cols)
    )


def _placeholder_value(kind: DataType) -> Column:
    """Return a typed placeholder. Arrays are empty rather than null, as long runs of null arrays are slow to convert."""
    if isinstance(kind, StructType):
        return F.struct(
            *(_placeholder_value(field.dataType).alias(field.name) for field in kind)
        )
    return (F.array() if isinstance(kind, ArrayType) else F.lit(None)).cast(kind)
