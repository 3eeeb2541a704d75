"""Topic modeling of reviews, as an alternative to a fixed lexicon."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.functions.text import words
from dinelens.models.dirichlet import fit_topic_words, infer_topic_shares
from dinelens.operators.corpus import Corpus, explode_mentions_with_total
from dinelens.operators.correlation import (
    join_bed_usage,
    pearson,
    compute_term_moments,
    with_bonferroni,
    with_p_values,
)
from dinelens.operators.skew import repartition_small_input
from dinelens.sources.storage import materialize


class Topics(NamedTuple):
    """``descriptions`` is ``(topic, top_words)``; ``shares`` is ``(zip_code, topic, share)``."""

    descriptions: DataFrame
    shares: DataFrame


def fit_topics(
    corpus: Corpus,
    seed: int,
    count: int = 10,
    min_share: float = 1e-4,
    max_share: float = 0.1,
    min_documents: int = 5,
    num_batches: int = 12,
) -> Topics:
    """Fit online latent Dirichlet allocation (LDA) and average the document topic distributions per zip code.

    Every document is used for training, in one of ``num_batches`` mini-batches. Words in more than
    ``max_share`` of the reviews are dropped, which removes stop words in any language without a list.
    Words with a document frequency below ``min_share`` or ``min_documents`` are also dropped, which
    bounds the vocabulary size by the mean number of words per review divided by ``min_share``.
    """
    tokens = repartition_small_input(corpus.reviews).select(
        "business_id", words("text").alias("words")
    )
    doc_freqs = materialize(
        tokens.select(explode_mentions_with_total("words")).groupBy("term").count()
    )
    num_docs = doc_freqs.where("term is null").select("count").scalar()
    filtered_terms = doc_freqs.where(
        F.col("count").between(
            F.greatest(num_docs * min_share, F.lit(min_documents)), num_docs * max_share
        )
    )
    vocabulary = sorted(
        filtered_terms.where("term is not null").toArrow()["term"].to_pylist()
    )
    if not vocabulary:
        empty_df = doc_freqs.limit(0)
        return Topics(
            empty_df.selectExpr("0L as topic", "'' as top_words"),
            empty_df.selectExpr("'' as zip_code", "0L as topic", "0d as share"),
        )

    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features")
    count_vectors = vectorizer.transform(tokens).select(
        "business_id",
        F.unwrap_udt("features").alias("bag"),
        F.pmod(F.xxhash64("words"), F.lit(num_batches)).alias("batch"),
    )
    documents = materialize(count_vectors.sortWithinPartitions("batch"))
    weights = fit_topic_words(documents, count, len(vocabulary), seed)

    top_words = [
        " ".join(vocabulary[i] for i in np.argsort(-topic)[:8]) for topic in weights
    ]
    descriptions = documents.sparkSession.createDataFrame(
        pa.table({"topic": np.arange(count), "top_words": top_words})
    )
    doc_topics = documents.select(
        "business_id", F.posexplode(infer_topic_shares("bag", weights))
    )
    shares = doc_topics.selectExpr(
        "business_id", "bigint(pos) as topic", "col as share"
    )
    totals = corpus.tally(shares, ["zip_code", "topic"], ["share"])
    return Topics(
        descriptions, totals.selectExpr("zip_code", "topic", "share / hits as share")
    )


def screen_topics(topics: Topics, bed_usage: DataFrame) -> DataFrame:
    """Test each topic's share for correlation with bed usage, with Bonferroni correction across topics."""
    scores = topics.shares.selectExpr("zip_code", "topic as term", "share as score")
    totals = scores.where("term = 0").selectExpr("zip_code", "null", "1d")
    moments = compute_term_moments(
        join_bed_usage(scores.union(totals), bed_usage), None
    )
    correlations = topics.descriptions.join(
        moments.withColumnRenamed("term", "topic"), "topic", "left"
    ).select(
        "topic",
        "top_words",
        F.expr("mean_x as mean_share"),
        F.expr("nvl(n, 0) as n"),
        pearson().alias("r"),
    )
    num_tests = topics.descriptions.groupBy().count().scalar()
    return with_bonferroni(with_p_values(correlations), num_tests).drop("t")
