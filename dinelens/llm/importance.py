"""Quality selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted, one on the target corpus and one on the raw corpus.
A document's importance weight is the ratio of its probabilities under them. Adding Gumbel noise to
the log weights and taking the top k samples k documents by weight, without replacement.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.llm.batches import map_texts, struct_array
from dinelens.llm.columns import text_or_empty, with_struct_fields
from dinelens.llm.hashing import (
    PUNCTUATION_SPLIT_TABLE,
    GOLDEN_RATIO_64,
    RollingHash,
    mix64,
)
from dinelens.llm.training import count_buckets, uniform
from dinelens.sources.storage import materialize, release

# Log ratios are rounded to multiples of this step, so that their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-20
_HISTOGRAM_BINS = 4096

# Sentinel lower than the log weight of even the longest possible text.
_LOWEST_SCORE = -(2.0**40)


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each hash bucket of word unigrams and bigrams."""

    log_ratios: np.ndarray


def fit_importance_model(
    raw: DataFrame,
    target: DataFrame,
    buckets: int = 1 << 17,
    smoothing: float = 1.0,
    text: str = "text",
) -> ImportanceModel:
    """Fit the model by counting hashed n-grams over the full texts of both inputs.

    A bucket's ratio is its target count divided by the count expected under the raw model, with
    ``smoothing`` added to both to limit the effect of rare buckets. Null texts are treated as empty, and
    duplicate rows are all counted. If either input has no tokens, all documents get the same weight.
    """
    labelled_df = raw.select(text_or_empty(text), F.lit(0)).union(
        target.select(text_or_empty(text), F.lit(1))
    )
    featurize = partial(hashed_grams, buckets=buckets, hasher=RollingHash())
    raw_counts, target_counts = count_buckets(
        labelled_df.toDF("text", "label"), featurize, buckets
    )
    if not (raw_counts.any() and target_counts.any()):
        return ImportanceModel(np.zeros(buckets))
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return ImportanceModel(
        np.round(
            np.log((target_counts + smoothing) / (expected_counts + smoothing))
            / _QUANTIZATION_STEP
        )
        * _QUANTIZATION_STEP
    )


def add_importance_weights(
    docs: DataFrame, model: ImportanceModel, seed: int = 0, text: str = "text"
) -> DataFrame:
    """Add ``log_weight``, computed over the full text, and ``sample_key``, the log weight plus Gumbel noise.

    The noise is derived from a hash of ``seed``, ``doc_id`` and the text, so task retries are deterministic.
    A text without tokens has log weight 0 but no training value, so its key ranks below all texts with tokens.
    """
    hasher = RollingHash()
    text_expr = text_or_empty(text)

    def compute_log_weights(texts: pa.Array) -> pa.StructArray:
        bucket_ids, text_indices = hashed_grams(texts, len(model.log_ratios), hasher)
        log_weights = np.bincount(
            text_indices, model.log_ratios[bucket_ids], len(texts)
        ).astype(float)
        has_tokens = np.bincount(text_indices, minlength=len(texts)) > 0
        return struct_array(
            log_weight=log_weights,
            sample_key=np.where(has_tokens, log_weights, _LOWEST_SCORE),
        )

    gumbel_noise = -F.log(-F.log(uniform(F.lit(seed), F.col("doc_id"), text_expr)))
    weighted_df = with_struct_fields(
        docs,
        map_texts(
            text_expr, compute_log_weights, "log_weight double, sample_key double"
        ),
    )
    return weighted_df.withColumn("sample_key", F.col("sample_key") + gumbel_noise)


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float,
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """Apply ``add_importance_weights`` and add a ``kept`` flag, true for the top ``ceil(share * rows)`` keys.

    Only the keys are materialized, to find the exact k-th largest. The weights are then recomputed and
    the keys compared with that cutoff, which is cheaper than shuffling the texts to join on selected ids.

    Null and blank texts are sampled last, and a null id is treated like any other id. Rows that tie at
    the cutoff are all kept, so exact duplicates are kept or rejected together. An empty input produces
    no rows. Existing ``log_weight``, ``sample_key`` and ``kept`` columns are replaced.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    weighted_df = add_importance_weights(docs, model, seed, text)
    keys = materialize(weighted_df.select("sample_key"))
    k = math.ceil(round(share * keys.count(), 6))
    cutoff = kth_largest(keys, F.col("sample_key"), k) if k else math.inf
    release(keys)
    return weighted_df.withColumn("kept", F.col("sample_key") >= cutoff)


def kth_largest(df: DataFrame, value: Column, k: int) -> float:
    """Return the exact k-th largest of finite values, refining a histogram iteratively to avoid a sort."""
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        bin_index = F.floor((value - low) / (high - low) * _HISTOGRAM_BINS)
        bins = (
            df.where(value.between(low, high))
            .groupBy(bin_index)
            .agg(F.count("*"), F.min(value), F.max(value))
        )
        for _, count, low, high in sorted(bins.collect(), reverse=True):
            if k <= count:
                break
            k -= count
    return low


def hashed_grams(
    texts: pa.Array, buckets: int, hasher: RollingHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram. Punctuation runs count as tokens."""
    tokens, text_indices = hasher.token_hashes(texts, PUNCTUATION_SPLIT_TABLE)
    same_text = text_indices[1:] == text_indices[:-1]
    ngrams = np.concatenate(
        [tokens, mix64(tokens[:-1] * GOLDEN_RATIO_64 + tokens[1:])[same_text]]
    )
    return ((ngrams >> 32) * np.uint64(buckets) >> 32).view(np.int64), np.concatenate(
        [text_indices, text_indices[1:][same_text]]
    )
