"""Shared training utilities: bounded sampling of labelled rows and counting of hashed features."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.llm.batches import chunk_slices, limit_arrow_batch_size
from dinelens.llm.columns import text_or_empty
from dinelens.sources.storage import materialize

# Maps a batch of texts to the bucket and text index of every feature.
FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_CHUNK_BYTES = 1 << 17


def uniform(*columns: Column) -> Column:
    """Hash columns to a pseudorandom value strictly between 0 and 1 that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` distinct rows, with an equal quota per ``label``.

    Selects the rows with the lowest ``draw``, a column generated by ``uniform``. Labels below their
    quota keep all their rows. The sample does not depend on partitioning or row order.
    """
    label_counts = df.groupBy("label").count().limit(max_rows + 1).toArrow()
    if label_counts.num_rows > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
    priority = F.col("draw") * F.col("count")
    with_counts_df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(label_counts)), "label"
    )
    sample_df = with_counts_df.where(
        priority <= max_rows / max(label_counts.num_rows, 1)
    ).distinct()
    return (
        sample_df.orderBy(priority, *df.columns).limit(max_rows).drop("count", "draw")
    )


def filter_labels_by_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labels whose ``doc_id`` exists in ``docs``. Only the documents' ids are shuffled."""
    return labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a ``balanced_sample`` of at most ``max_rows`` labelled documents.

    The tables are joined on ``doc_id``. Ids are sampled first and then broadcast to avoid shuffling text.
    Null ids, null labels and labels without a matching document are dropped, labels are deduplicated,
    and null texts are treated as empty.
    """
    valid_df = (
        labels.select("doc_id", F.col(label_col).alias("label")).dropna().distinct()
    )
    matched_df = materialize(filter_labels_by_docs(docs, valid_df)).withColumn(
        "draw", uniform(F.col("doc_id"))
    )
    texts_df = docs.select("doc_id", text_or_empty("text").alias("text"))
    return texts_df.join(
        F.broadcast(balanced_sample(matched_df, max_rows)), "doc_id"
    ).drop("doc_id")


def count_buckets(
    df: DataFrame, extract_features: FeatureExtractor, buckets: int
) -> np.ndarray:
    """Count bucket occurrences in ``text`` by ``label`` (0 or 1), as an array of shape ``(2, buckets)``.

    Counts are pre-aggregated per partition, so each task emits at most two rows per bucket.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * buckets, np.int64)
        for batch in batches:
            label_offsets = batch["label"].to_numpy() * buckets
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                bucket_ids, text_indices = extract_features(batch["text"][chunk])
                np.add.at(counts, bucket_ids + label_offsets[chunk][text_indices], 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    limit_arrow_batch_size(df.sparkSession)
    partial_df = df.select("text", F.col("label").cast("long")).mapInArrow(
        count_partition, "cell long, count long"
    )
    cell_counts = (
        partial_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(2 * buckets, np.int64)
    totals[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return totals.reshape(2, buckets)
