"""Build packed training sequences from raw documents: filter by toxicity and quality, deduplicate, then pack.

The input directory contains the ``documents`` and ``labels`` tables; see ``dinelens.llm.queries``.
"""

from pyspark.sql import DataFrame, SparkSession

from dinelens.llm.columns import filter_documents
from dinelens.llm.near_duplicates import drop_near_duplicates
from dinelens.llm.packing import pack_pieces
from dinelens.llm.queries import (
    document_pieces,
    resample_by_quality,
    classify_toxicity,
    read_table,
)
from dinelens.operators.skew import repartition_small_input
from dinelens.sources.storage import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents flagged by the toxicity classifier.

    Texts are scored without truncation, null text is treated as empty, and a score equal to the threshold
    is flagged. Duplicate rows get the same prediction. If there are no labels, nothing is flagged.
    """
    labels = read_table(spark, sf_dir, "labels")
    return filter_documents(
        docs, lambda texts: classify_toxicity(texts, labels).where("predicted = 0")
    )


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, with the highly rated ones as the target distribution.

    Texts are weighted without truncation, and null or blank texts rank last. All rows tied at the cutoff are
    kept, so duplicates are kept or dropped together. If no document is highly rated, all rows are kept.
    """
    labels = read_table(spark, sf_dir, "labels")
    return filter_documents(
        docs, lambda texts: resample_by_quality(texts, labels).where("kept")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group.

    Texts are compared without truncation, and a similarity equal to the threshold is a match. Null and blank
    texts form one group. Rows with the same id are deduplicated; rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk with its token ``ids``, ``sequence_id`` and ``offset``.

    Text longer than a sequence is split into chunks, and null or empty text yields only the end-of-text token.
    Duplicate rows are packed separately. Chunks of equal length are placed in a deterministic order.
    """
    return pack_pieces(document_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_quality),
    ("near_dedup", drop_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next.

    Every stage except the last preserves its input columns, regardless of their names. Null text is
    treated as empty, text is never truncated, and each stage documents how it handles ties. Duplicate
    rows get the same filter results and are collapsed by deduplication. If there are no labels, both
    filters keep all rows. Every stage returns an empty result for empty input.
    """
    docs = repartition_small_input(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs
