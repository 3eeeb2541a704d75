"""Utilities for directories, size estimates and intermediate results on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dinelens.sources.buckets import Buckets

_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_UNKNOWN_SIZE = 1 << 62

# Directories created by ``write_new`` and ``materialize``. Only these are eligible for cleanup.
_WRITTEN_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_STEP_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_STEPS: ContextVar[list[DataFrame]] = ContextVar("scratch_steps")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dinelens-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/dinelens-{purpose}-{uuid.uuid4().hex}"


def write_new(
    rows: DataFrame,
    path: str,
    compression: str | None = None,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Write rows as Parquet and read them back. The path must not already exist."""
    spark = rows.sparkSession
    options = _MARK_SUCCESS | ({"compression": compression} if compression else {})
    if buckets:
        buckets.write(rows, qualify_path(spark, path), **options)
        written_df = buckets.read(spark, qualify_path(spark, path), rows.schema)
    else:
        rows.write.options(**options).parquet(path)
        written_df = spark.read.schema(rows.schema).parquet(path)
    _WRITTEN_FOLDERS[written_df] = path
    return written_df


def choose_buckets(rows: DataFrame, keys: tuple[str, ...]) -> Buckets | None:
    """Return a bucket spec sized for the input, or ``None`` without keys. Unknown sizes get the minimum bucket count."""
    if not keys:
        return None
    size_bytes = input_bytes(rows)
    return Buckets.for_size(keys, size_bytes if size_bytes < _UNKNOWN_SIZE else 0)


def materialize(
    rows: DataFrame, compression: str | None = None, bucket_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write rows to shared storage to truncate their lineage. The result survives executor loss.

    This also provides size statistics, which downstream joins rely on. The data is written to a
    new directory that is deleted by ``release`` or on application exit.
    """
    temp_dir = new_temp_path(rows.sparkSession, "step")
    materialized_df = write_new(
        rows, temp_dir, compression, choose_buckets(rows, bucket_by)
    )
    file_system, path = _resolve_hadoop_path(rows.sparkSession, temp_dir)
    file_system.deleteOnExit(path)
    _STEP_FOLDERS[materialized_df] = temp_dir
    _SCRATCH_STEPS.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metrics(rows: DataFrame, *agg_exprs: str) -> tuple:
    """Materialize rows and return the DataFrame followed by the value of each aggregate expression.

    Metrics are observed during the write, so they require no extra job or scan.
    """
    observation = Observation()
    metrics = [
        F.expr(agg_expr).alias(f"metric_{i}") for i, agg_expr in enumerate(agg_exprs)
    ]
    materialized_df = materialize(rows.observe(observation, *metrics))
    return materialized_df, *observation.get.values()


def release(*steps: DataFrame) -> None:
    """Delete ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in steps:
        if temp_dir := _STEP_FOLDERS.pop(df, None):
            file_system, path = _resolve_hadoop_path(df.sparkSession, temp_dir)
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


@contextmanager
def scratch() -> Iterator[None]:
    """On exit, release all DataFrames materialized by the current thread within this context."""
    token = _SCRATCH_STEPS.set([])
    try:
        yield
    finally:
        release(*_SCRATCH_STEPS.get())
        _SCRATCH_STEPS.reset(token)


def materialize_with_cleanup(compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute_fn`` and release its intermediate results."""
    outer_scope_dfs = _SCRATCH_STEPS.get([])
    with scratch():
        materialized_df = materialize(compute_fn())
        outer_scope_dfs.append(_SCRATCH_STEPS.get().pop())
    return materialized_df


def delete_data_files(written_df: DataFrame) -> None:
    """Delete the data files of a ``write_new`` result, keeping its directory and ``_SUCCESS`` marker."""
    file_system, path = _resolve_hadoop_path(
        written_df.sparkSession, _WRITTEN_FOLDERS.pop(written_df)
    )
    for status in file_system.listStatus(path):
        if status.getPath().getName().startswith("part-"):
            file_system.delete(status.getPath(), False)


def share(rows: DataFrame) -> DataFrame:
    """Materialize rows for reuse, unless the input is small enough that recomputing is cheaper."""
    return rows if is_broadcastable(rows) else materialize(rows)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker from a completed write."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def file_version(spark: SparkSession, location: str) -> str | None:
    """Return a version string from a file's size and modification time, or ``None`` for a directory or glob."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.isFile(path):
        return None
    status = file_system.getFileStatus(path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def input_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's total input size in bytes. Sources of unknown size are treated as very large."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def has_known_size(rows: DataFrame) -> bool:
    """Return whether all of a DataFrame's inputs have a known size."""
    return input_bytes(rows) < _UNKNOWN_SIZE


def is_broadcastable(rows: DataFrame, factor: int = 1) -> bool:
    """Whether all that a DataFrame reads fits ``factor`` times ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return input_bytes(rows) <= factor * threshold


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
