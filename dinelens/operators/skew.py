"""Skew-resistant joins for data in which one key holds a large share of the rows.

A side that passes the size check is broadcast. Otherwise a lookup join is planned so that adaptive
query execution (AQE) can split its skewed partitions, which needs no extra pass. When a join fans
out, input size does not reveal the skew, so the hot keys are counted and salted instead.

The size check uses the bytes a side reads. Materialize a side first if it is larger than its input.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from dinelens.sources.buckets import prune_buckets
from dinelens.sources.storage import input_bytes, is_broadcastable

_BYTES_PER_SPLIT = 4 << 20

# A hash aggregation runs about twice as fast when its hash table stays within this size.
_GROUPS_PER_TASK = 300_000
_MAX_EXTRA_TASKS = 2000


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use, which is at least the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


class HotKeys:
    """Detect keys with more than one task's share of the rows and salt them into buckets of that size.

    Fewer than ``task_count`` keys can be hot, which bounds the data collected and broadcast.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], salt_col: str = "_salt"
    ) -> None:
        self.salt = salt_col
        self._key = F.xxhash64(*keys)
        num_tasks = task_count(rows.sparkSession)
        # The rollup returns the grand total, under a null key, in the same pass as the top counts.
        counts = rows.select(self._key.alias("_key")).rollup("_key").count()
        top_counts = dict(counts.orderBy(F.desc("count")).take(num_tasks + 1))
        total = top_counts.pop(None, 0)
        salts_per_key = {
            key: -(-count * num_tasks // total)
            for key, count in top_counts.items()
            if count * num_tasks > total
        }
        hot_keys = pa.table(
            {"_key": list(salts_per_key), "_slices": list(salts_per_key.values())}
        )
        self._hot = (
            rows.sparkSession.createDataFrame(hot_keys) if salts_per_key else None
        )

    def scatter(self, rows: DataFrame, hash_cols: Sequence[str] = ()) -> DataFrame:
        """Assign each row one of its key's salt values, using a hash so that task retries are deterministic.

        Rows with equal ``hash_cols`` stay together. Without ``hash_cols``, even exact duplicates are spread out.
        """
        salt = F.pmod(
            F.xxhash64(*(hash_cols or [*rows.columns, F.spark_partition_id()])),
            F.col("_slices"),
        )
        return self._with_slices(rows).withColumn(self.salt, salt).drop("_slices")

    def replicate(self, other_side: DataFrame) -> DataFrame:
        """Replicate each row of the other join side once per salt value of its key."""
        salt = F.expr("explode(sequence(0L, _slices - 1))")
        return self._with_slices(other_side).withColumn(self.salt, salt).drop("_slices")

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        if self._hot is None:
            return rows.selectExpr("*", "1L as _slices")
        joined = rows.withColumn("_key", self._key).join(
            F.broadcast(self._hot), "_key", "left"
        )
        return joined.drop("_key").fillna({"_slices": 1})


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    if is_broadcastable(rows):
        return rows.join(lookup, list(keys), how)
    if _is_aqe_skew_join_enabled(rows.sparkSession):
        return join_splittable(rows, lookup, keys, how)
    hot_keys = HotKeys(rows, keys)
    return (
        hot_keys.scatter(rows)
        .join(hot_keys.replicate(lookup), [*keys, hot_keys.salt], how)
        .drop(hot_keys.salt)
    )


def join_splittable(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a plan that allows AQE to split skewed partitions.

    Spark splits a partition only if both sides come directly from a shuffle and nothing relies on
    the output partitioning. That rules out a table joined with its own aggregate, or a join followed
    by a grouping on the same key. A dummy join key, which is always 0 but opaque to the optimizer,
    prevents the partitioning from being reused in both cases.
    """
    dummy_key = "_lane"
    zero = F.pmod(F.hash(*keys), F.lit(1))
    while dummy_key in map(str.lower, [*rows.columns, *lookup.columns]):
        dummy_key += "_"
    return (
        rows.withColumn(dummy_key, zero)
        .join(lookup.withColumn(dummy_key, zero), [*keys, dummy_key], how)
        .drop(dummy_key)
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, either of which may have hot keys."""
    if is_broadcastable(right):
        return left.join(F.broadcast(right), list(keys))
    if is_broadcastable(left):
        return F.broadcast(left).join(right, list(keys))
    left_hot_keys = HotKeys(left, keys, "_row")
    right_hot_keys = HotKeys(right, keys, "_column")
    joined = right_hot_keys.replicate(left_hot_keys.scatter(left)).join(
        left_hot_keys.replicate(right_hot_keys.scatter(right)),
        [*keys, "_row", "_column"],
    )
    return joined.drop("_row", "_column")


def join_and_group(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    expected_rows: int = 0,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> GroupedData:
    """Apply ``join_many_to_many``, then ``transform``, then ``groupBy``, for a join that fans out.

    If one side is small, it is broadcast and only partial aggregates are shuffled. Otherwise the
    joined rows are repartitioned by the first of ``group_cols``, which must be a column of ``left``,
    with hot keys salted. If both sides are small but ``expected_rows`` is large, ``left`` is
    repartitioned by that column before the join, so that the joined rows are never shuffled.
    """
    spark = left.sparkSession
    partition_key = group_cols[0]
    target_tasks = min(expected_rows // _GROUPS_PER_TASK, _MAX_EXTRA_TASKS)
    broadcastable = [is_broadcastable(left), is_broadcastable(right)]
    if all(broadcastable) and target_tasks:
        left = left.repartition(
            max(spark.sparkContext.defaultParallelism, target_tasks), partition_key
        ).sortWithinPartitions(partition_key)
    if any(broadcastable):
        return transform(join_many_to_many(left, right, keys)).groupBy(*group_cols)
    hot_keys = HotKeys(left, [partition_key], "_slice")
    salted = hot_keys.scatter(
        transform(join_many_to_many(left, right, keys)), group_cols
    )
    return salted.repartition(
        max(task_count(spark), target_tasks), partition_key, hot_keys.salt
    ).groupBy(*group_cols, hot_keys.salt)


def filter_by_ids(
    rows: DataFrame, allowed_ids: DataFrame | None, column: str
) -> DataFrame:
    """Keep rows whose ``column`` is in the single-column ``allowed_ids``, or all rows if it is ``None``.

    If the table is bucketed by that column, only the buckets containing those ids are read.
    """
    if allowed_ids is None:
        return rows
    ids = allowed_ids.toDF(column)
    rows = prune_buckets(rows, ids, column)
    return join_lookup(
        rows, ids if is_broadcastable(ids) else ids.distinct(), [column], "semi"
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give each core a split, ahead of expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or input_bytes(rows) >= num_cores * _BYTES_PER_SPLIT // 2:
        return rows
    return rows.repartition(num_cores)


def _is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(key).lower() == "true" for key in config_keys)
