"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Spark's implementation samples mini-batches at random, so it misses about a third of the documents
per epoch. Here the mini-batches partition the corpus, so an epoch reads each document exactly once.
Documents have a bag-of-words column, ``bag``: a struct of word ``indices`` and their counts as ``values``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INFERENCE_STEPS = 25
_DOCUMENTS_AT_ONCE = 500


def fit_topic_words(
    documents: DataFrame, num_topics: int, vocab_size: int, seed: int
) -> np.ndarray:
    """Fit the topic-word Dirichlet parameters on materialized documents with a ``batch`` number column."""
    weights = np.random.default_rng(seed).gamma(10, 0.1, (num_topics, vocab_size))
    sizes = dict(documents.groupBy("batch").count().collect())
    for step, batch in enumerate(sorted(sizes)):
        counts = _expected_counts(documents.where(f"batch = {batch}"), weights)
        step_size = (2 + step) ** -0.6
        weights = (1 - step_size) * weights + step_size * (
            1 / num_topics + counts * sum(sizes.values()) / sizes[batch]
        )
    return weights


def infer_topic_shares(bag_col: str, weights: np.ndarray) -> Column:
    """Infer each document's topic distribution."""
    infer = _make_inference_fn(weights)

    @F.arrow_udf("array<double>")
    def shares(bags: pa.Array) -> pa.Array:
        mixtures = np.hstack([mixture for mixture, _ in infer(bags)])
        mixtures /= mixtures.sum(axis=0)
        return pa.ListArray.from_arrays(
            np.arange(len(bags) + 1) * len(mixtures), mixtures.T.ravel()
        )

    return shares(bag_col)


def _expected_counts(documents: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute the expected topic-word counts, pre-aggregating within each partition."""
    infer = _make_inference_fn(weights)
    shape = weights.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (counts for batch in batches for _, counts in infer(batch["bag"])),
            np.zeros(shape),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "count": total[total != 0]}
        )

    sums = (
        documents.select("bag")
        .mapInArrow(sum_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), weights.size).reshape(
        shape
    )


def _make_inference_fn(
    weights: np.ndarray,
) -> Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Build a function that maps bags of words to topic mixtures and expected counts.

    It is a closure, so executors can run it without this package installed.
    """
    (num_topics, vocab_size), num_steps, chunk_size = (
        weights.shape,
        _INFERENCE_STEPS,
        _DOCUMENTS_AT_ONCE,
    )

    def exp_digamma(x: np.ndarray) -> np.ndarray:
        shifted = x + 4
        return shifted * np.exp(
            -1 / (2 * shifted)
            - 1 / (12 * shifted**2)
            - sum(1 / (x + i) for i in range(4))
        )

    exp_elog_beta = exp_digamma(weights) / exp_digamma(
        weights.sum(axis=1, keepdims=True)
    )

    def infer(bags: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in (
            bags.slice(offset, chunk_size) for offset in range(0, len(bags), chunk_size)
        ):
            word_ids, word_counts = (
                chunk.field(name).flatten().to_numpy() for name in ("indices", "values")
            )
            bag_sizes = chunk.field("indices").value_lengths().to_numpy()
            doc_indices, word_weights = (
                np.repeat(np.arange(len(chunk)), bag_sizes),
                exp_elog_beta[:, word_ids],
            )
            mixture = np.ones((num_topics, len(chunk)))
            for _ in range(num_steps):
                topic_counts = (
                    np.repeat(exp_digamma(mixture), bag_sizes, axis=1) * word_weights
                )
                topic_counts *= word_counts / (topic_counts.sum(axis=0) + 1e-300)
                mixture = 1 / num_topics + np.array(
                    [np.bincount(doc_indices, row, len(chunk)) for row in topic_counts]
                )
            yield mixture, np.array(
                [np.bincount(word_ids, row, vocab_size) for row in topic_counts]
            )

    return infer
