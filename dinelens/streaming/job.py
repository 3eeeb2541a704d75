"""Shared streaming utilities for checkpointed writes and replaying stored tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dinelens.sources.storage import input_bytes, scratch
from dinelens.sources.tables import Table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_BYTES_PER_FILE = 1 << 20


class StreamJob(NamedTuple):
    """A configured stream writer and a function that reads its current result.

    Start ``writer`` with any trigger to run it continuously. A job restarted with the same
    output directory resumes from its checkpoint.
    """

    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    stateful: bool = False


def run_available_now(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Process all available data, stop the query, and return the job's result.

    A stateful query's partition count and state store provider are fixed on its first run. It uses the
    session's shuffle partition count and, unless another provider is configured, RocksDB so that the
    state does not have to fit in executor memory.
    """
    default_to_rocksdb = (
        job.stateful and spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    )
    if default_to_rocksdb:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        query = job.writer.trigger(availableNow=True).start()
    finally:
        if default_to_rocksdb:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
    query.awaitTermination()
    return job.result()


def write_batches(
    stream_df: DataFrame, table: Table, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new or updated rows and a commit label to ``process_batch``.

    A retried batch gets the same label, which makes ``Table.upsert`` idempotent.
    The checkpoint is stored under the table's path so that it stays with the data.
    DataFrames materialized during a batch are released when the batch ends.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch():
            process_batch(batch_df, f"batch-{batch_id}")

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/_progress"
    )
    return writer.foreachBatch(write_batch)


def upsert_stateful(table: Table, batch_df: DataFrame, label: str) -> None:
    """Upsert the output of a stateful operator into ``table``.

    Spark commits state as the batch is consumed, so an already committed batch is still fully
    consumed on retry, using the ``noop`` sink.
    """
    if label in table.labels():
        batch_df.write.format("noop").mode("append").save()
    else:
        table.upsert(batch_df, label)


def replay_as_stream(
    source_df: DataFrame, staging_table: Table, version: str, num_batches: int
) -> DataFrame:
    """Replay a single file's rows as about ``num_batches`` micro-batches to backfill a streaming job.

    The rows are repartitioned into staging files once, and a restarted job reuses those files. Raises
    ``ValueError`` if the file's ``version`` has changed, since new rows cannot be distinguished from old ones.
    """
    if staging_table.labels() not in ([], [version]):
        raise ValueError(
            "the stream's input file has changed; stream a folder and add new files to it instead"
        )
    parallelism = source_df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = min(
        input_bytes(source_df) // (num_batches * _BYTES_PER_FILE) + 1, parallelism
    )
    staged_df = staging_table.upsert(
        source_df.repartition(num_batches * files_per_batch), version
    )
    reader = staged_df.sparkSession.readStream.schema(staged_df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        staging_table.folders()[0]
    )
