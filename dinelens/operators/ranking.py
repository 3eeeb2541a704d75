"""Ranking operators that avoid sorting an entire table or a skewed group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelens.functions.literals import array_literal
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize

# monotonically_increasing_id() stores the row index in the lower bits and the partition id in the upper bits.
_ROW_BITS = 33

_MAX_SINGLE_TASK_ROWS = 100_000


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each group to
    ``k`` rows per task before the shuffle, so skewed groups are reduced on the map side.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.where(f"rank <= {int(k)}").withColumn("rank", F.expr("bigint(rank)"))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], row_count: int | None = None
) -> DataFrame:
    """Add a ``position`` column with each row's 1-based number in the global sort order.

    Range partitions are numbered in parallel, then offset by the sizes of the preceding partitions.
    One count per partition is collected to the driver. If ``row_count`` is given and small, a single
    task numbers the rows and nothing is materialized; ``order_by`` must then have no ties.
    """
    if row_count is not None and row_count <= _MAX_SINGLE_TASK_ROWS:
        ordered = df.repartition(1).sortWithinPartitions(*order_by)
        return ordered.withColumn("position", F.monotonically_increasing_id() + 1)
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumn("_index", F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"int(shiftright(_index, {_ROW_BITS}))")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    local_index = F.expr(f"_index % {1 << _ROW_BITS}")
    position = F.get(array_literal(list(offsets), "bigint"), partition_id) + local_index
    return indexed.withColumn("position", position).drop("_index")


def with_average_rank(
    df: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``rank`` of ``value_col`` within each group, along with the ``group_size``.

    Ranks are 1-based and ascending. Tied values receive their average rank.
    """
    group_keys = ["_all", *group_by]
    numbered = with_global_row_number(df, [*group_by, value_col]).withColumn(
        "_all", F.expr("position > 0")
    )
    group_stats = numbered.groupBy(*group_keys).agg(
        F.expr("min(position) - 1 as _before"), F.expr("count(*) as group_size")
    )
    avg_positions = numbered.groupBy(*group_keys, value_col).agg(
        F.expr("avg(position) as _middle")
    )
    ranked = join_lookup(
        join_lookup(numbered, avg_positions, [*group_keys, value_col]),
        group_stats,
        group_keys,
    )
    return ranked.selectExpr(*df.columns, "_middle - _before as rank", "group_size")
