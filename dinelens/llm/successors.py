"""Compare every document with the next one by id, and with an edited version of its own text.

Crawls and exports give related pages consecutive ids, so similarity to the next document detects runs of
duplicates. The texts are shuffled once, by id range, and each is fingerprinted once.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinelens.llm.batches import limit_arrow_batch_size
from dinelens.llm.columns import text_or_empty
from dinelens.llm.winnowing import (
    FINGERPRINT_SCHEMA,
    WinnowingConfig,
    jaccard_similarity,
)
from dinelens.operators.skew import task_count


def with_next_text(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return each integer ``doc_id`` with its ``text`` and ``next_text``, partitioned for ``compare_fingerprints``.

    The last document wraps around to the first. Null ids sort first, ties are broken by text, and a
    null text is treated as empty. Other input columns are dropped.

    Each id ``range`` stays within one partition, along with a replica of the next range's first
    document, which is flagged by the ``guest`` column.
    """
    partitioned_docs = _partition_by_id_range(
        docs.select("doc_id", text_or_empty(text_col).alias("text"))
    )
    return partitioned_docs.withColumn(
        "next_text",
        F.lag("text").over(Window.partitionBy("range").orderBy(*_descending_order())),
    )


def compare_fingerprints(
    paired_docs: DataFrame,
    edited_text: Column,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Fingerprint each row of ``with_next_text`` and its ``edited_text``, and compare the fingerprints.

    Returns:
        One row per document: ``doc_id``, ``n_chars``, ``edited_sha256``; the ``own`` and ``edited`` structs,
        each with ``hashes`` and ``positions``; and the ``jaccard_similarity`` of the document's fingerprint
        to that of the edited text (``near_edited``) and of the next document (``near_next``).
    """
    limit_arrow_batch_size(paired_docs.sparkSession)
    sorted_docs = paired_docs.sortWithinPartitions(
        "range", *_descending_order()
    ).withColumn("edited", F.coalesce(edited_text, F.lit("")))
    projected_docs = sorted_docs.selectExpr(
        "doc_id",
        "guest",
        "bigint(length(text)) as n_chars",
        "sha2(edited, 256) as edited_sha256",
        "text",
        "edited",
    )
    added_fields = StructType.fromDDL(
        f"own struct<{FINGERPRINT_SCHEMA}>, edited struct<{FINGERPRINT_SCHEMA}>, next_hashes array<long>"
    )

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Rows are sorted in descending order, so the next document's hashes come from the previous row.
        prev_row_hashes = pa.nulls(1, pa.list_(pa.int64()))
        for batch in batches:
            original, edited = (
                config.of_texts(batch[name]) for name in ("text", "edited")
            )
            next_hashes = pa.concat_arrays(
                [prev_row_hashes, original.field("hashes")[:-1]]
            )
            prev_row_hashes = original.field("hashes")[-1:]
            passthrough = batch.drop_columns(["text", "edited"])
            yield pa.record_batch(
                [*passthrough.columns, original, edited, next_hashes],
                [*passthrough.column_names, *added_fields.names],
            )

    fingerprints = projected_docs.mapInArrow(
        fingerprint_batches,
        StructType(
            [*projected_docs.drop("text", "edited").schema.toNullable(), *added_fields]
        ),
    )
    hashes = F.col("own.hashes")
    return fingerprints.where("not guest").select(
        *fingerprints.drop("guest", "next_hashes").columns,
        jaccard_similarity(hashes, F.col("edited.hashes")).alias("near_edited"),
        jaccard_similarity(hashes, F.col("next_hashes")).alias("near_next"),
    )


def _descending_order() -> list[Column]:
    return [F.desc(name) for name in ("guest", "doc_id", "text")]


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Partition by id ``range``, replicating each range's first document into the previous range as a ``guest`` row.

    This co-locates every document with its successor in a single shuffle of the texts.
    """
    n_tasks = task_count(docs.sparkSession)
    keyed_docs = docs.withColumn(
        "key", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    )
    quantiles = keyed_docs.approxQuantile(
        "key", [i / n_tasks for i in range(n_tasks)], 0.1 / n_tasks
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketed_docs = Bucketizer(
        splits=splits, inputCol="key", outputCol="home"
    ).transform(keyed_docs)
    bucketed_docs = bucketed_docs.withColumn("home", F.col("home").cast("int"))

    bucket_min_ids = sorted(
        bucketed_docs.groupBy("home").agg(F.min(F.struct("doc_id"))["doc_id"]).collect()
    )
    boundary_rows = [
        (bucket, min_id, bucket_min_ids[i - 1][0])
        for i, (bucket, min_id) in enumerate(bucket_min_ids)
    ]
    boundaries = docs.sparkSession.createDataFrame(
        boundary_rows, "home int, first long, host int"
    )
    replica_flags = F.when(
        F.col("doc_id").eqNullSafe(F.col("first")), F.lit([False, True])
    ).otherwise(F.lit([False]))
    docs_with_replicas = bucketed_docs.join(F.broadcast(boundaries), "home").withColumn(
        "guest", F.explode(replica_flags)
    )
    assigned_docs = docs_with_replicas.selectExpr(
        "doc_id", "text", "guest", "if(guest, host, home) as range"
    )
    return assigned_docs.repartitionById(len(splits), "range")
