"""Jobs that run each operator with its default parameters on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic; 0 or 1, for
a subset of the documents), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelens.llm.archive_reader import (
    header,
    read_index,
    read_records,
    resolve_revisits,
)
from dinelens.llm.archive_writer import PAGE_ID_HEADER, write_archives
from dinelens.llm.hard_negatives import mine_hard_negatives
from dinelens.llm.importance import fit_importance_model, resample
from dinelens.llm.infilling import fill_in_middle, restore_text
from dinelens.llm.language import fit_language_model, identify_languages
from dinelens.llm.line_rules import REMOVAL_REASONS, clean_lines
from dinelens.llm.near_duplicates import near_duplicate_report
from dinelens.llm.nearest import find_nearest_neighbors
from dinelens.llm.packing import pack_pieces
from dinelens.llm.piece_model import read_piece_model
from dinelens.llm.sentence_pieces import round_trip
from dinelens.llm.successors import compare_fingerprints, with_next_text
from dinelens.llm.tokens import tokenize_into_pieces
from dinelens.llm.toxicity import fit_toxicity_model, score_toxicity
from dinelens.llm.training import sample_labelled_texts, filter_labels_by_docs
from dinelens.llm.url_filter import apply_url_rules
from dinelens.llm.winnowing import format_hashes, find_copied_passages, fingerprint
from dinelens.operators.skew import repartition_small_input
from dinelens.sources.storage import new_temp_path

# The default URL policy, as (host, path, verdict) rules.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1

# The fraction of documents that quality resampling keeps when all labels are positive.
DEFAULT_QUALITY_SHARE = 0.85

# Embeddings whose id is a multiple of these serve as search queries and hard-negative anchors, respectively.
QUERY_EVERY = 20
ANCHOR_EVERY = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the one third of documents whose language and toxicity labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DataFrame:
    """Train on at most ``max_examples`` documents whose ``toxic`` label is not held out, then run ``score_toxicity``.

    Labels with no matching document are ignored. If the training labels all belong to one class, every
    document gets the same score: the smoothed fraction of toxic labels.
    """
    examples = sample_labelled_texts(
        docs, labels.where(~held_out()), "toxic", max_examples
    )
    return score_toxicity(docs, fit_toxicity_model(examples))


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    max_examples: int = 50_000,
) -> DataFrame:
    """Select a ``share`` of the documents by importance resampling, targeting those with ``quality`` 1.

    The target model is fitted on at most ``max_examples`` of them, and the raw model on all documents.
    ``share`` defaults to the positive rate among the labelled documents. If the labels table has no
    negative labels, that rate is uninformative and ``DEFAULT_QUALITY_SHARE`` is used instead.

    Resampling requires at least one target document. If there is none, an explicit ``share`` raises
    ``ValueError``; otherwise all documents are kept, with a warning.
    """
    quality_labels = (
        labels.select("doc_id", (F.col("quality") == 1).alias("is_good"))
        .dropna()
        .distinct()
    )
    n_positive, n_labelled = (
        filter_labels_by_docs(docs, quality_labels)
        .agg(F.count_if("is_good"), F.count("*"))
        .first()
    )
    if not n_positive and share is not None:
        raise ValueError(
            "no document has quality 1, so there is no target to resample towards"
        )
    if not n_positive:
        warnings.warn(
            "no document has quality 1, so all documents are kept", stacklevel=2
        )
        share = 1.0
    elif share is None:
        share = (
            DEFAULT_QUALITY_SHARE
            if n_positive == n_labelled
            and quality_labels.where("not is_good").isEmpty()
            else n_positive / n_labelled
        )
    target = sample_labelled_texts(
        docs, labels.where("quality = 1"), "quality", max_examples
    )
    return resample(docs, fit_importance_model(docs, target), share)


def fingerprint_report(docs: DataFrame, edited_text: Column) -> DataFrame:
    """Run ``compare_fingerprints`` and format the hashes as strings.

    ``edited_text`` may reference the ``text`` and ``next_text`` columns.
    """
    return compare_fingerprints(with_next_text(docs), edited_text).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        format_hashes(F.col("own.hashes")).alias("fingerprint"),
        format_hashes(F.col("edited.hashes")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        "own.positions",
        F.col("edited.positions").alias("edited_positions"),
    )


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``tokenize_into_pieces`` and add an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    pieces = tokenize_into_pieces(
        docs, _vocabulary_path(BYTE_VOCABULARY, tokenizer_dir), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def mine_training_triples(embeddings: DataFrame) -> DataFrame:
    """Run ``mine_hard_negatives`` over all rows, using ids that are multiples of ``ANCHOR_EVERY`` as anchors."""
    return mine_hard_negatives(
        embeddings.where(F.col("vec_id") % ANCHOR_EVERY == 0), embeddings
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on those that are not held out."""
    docs = _read_documents(spark, data_dir)
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's source and destination."""
    pieces = document_pieces(_read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, its sampling key and whether it was sampled."""
    scored_docs = resample_by_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return scored_docs.select("doc_id", "log_weight", "sample_key", "kept")


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the ids and decoded text."""
    model = read_piece_model(_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    return round_trip(_read_documents(spark, data_dir), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back and return each page's record metadata."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_temp_path(spark, "archives")
    )
    records = read_records(read_index(archives)).select(
        "record_type",
        "record_id",
        "refers_to",
        header(PAGE_ID_HEADER).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored_docs = classify_toxicity(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return scored_docs.select("doc_id", held_out(), "score", "predicted")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the minimum id among its exact and near duplicates, and a verified link to one."""
    return near_duplicate_report(_read_documents(spark, data_dir))


def passage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fingerprints to find passages that each document copies from an earlier one."""
    return find_copied_passages(fingerprint(_read_documents(spark, data_dir)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by matching its URL against ``URL_RULES``."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every document line by line, and report what was removed and whether it passes the quality filter."""
    return clean_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"{reason}_lines" for reason in REMOVAL_REASONS),
        "lost_share",
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of each query among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbors(
        embeddings.where(F.col("vec_id") % QUERY_EVERY == 0), embeddings
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine (anchor, positive, hard negative) triples for contrastive training."""
    return mine_training_triples(read_table(spark, data_dir, "embeddings"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform to every document and return digests of the output and restored text."""
    return fill_in_middle(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _vocabulary_path(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
